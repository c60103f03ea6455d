"""URL lists against a plain search, and the corpus pipeline on made-up documents with known copies and leaks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillet.llm import decontaminate, simhash, url_lists

DOCS = "doc_id long, text string, source string, lang string, row string"
RANK = {"block": 3, "allow": 2, "none": 1}


def test_lists_match_a_plain_search(spark):
    rng = random.Random(3)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "shop.test", "www.shop.test", "example"]
    paths = ["", "/x", "/x/y", "/x/y/z", "/w"]
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(60))
    entries = [(rng.choice(hosts) + rng.choice(paths), rng.choice(["block", "allow", "none"]), day()) for _ in range(60)]
    captures = [(n, f"https://{rng.choice(hosts[:5] + ['free.test'])}{rng.choice(paths)}?q=1", day()) for n in range(400)] + [(400, None, day()), (401, "", None)]

    def expected(url, when):
        host, *path = (url or "").removeprefix("https://").removesuffix("?q=1").split("/")
        labels = host.split(".")
        keys = ["/".join([host, *path[:n]]) for n in range(len(path), -1, -1)] + [".".join(labels[n:]) for n in range(1, len(labels))]
        for key in keys if url and when else []:
            held = [(since, RANK[verdict], verdict) for entry, verdict, since in entries if entry == key and since <= when]
            if held and max(held)[2] != "none":
                return key, max(held)[2], max(held)[2] != "block"
        return None, None, True

    table = spark.createDataFrame(captures, "row int, url string, fetched_at date")
    lists = spark.createDataFrame(entries, "entry string, verdict string, since date")
    found = {r["row"]: (r["rule"], r["verdict"], r["keep"]) for r in url_lists.filter_captures(table, lists, spread=3).collect()}
    assert found == {n: expected(url, when) for n, url, when in captures}
    assert url_lists.filter_captures(table.limit(0), lists).count() == 0
    assert url_lists.filter_captures(table, lists.limit(0)).where("keep and rule is null").count() == len(captures)


def _prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    words = ["".join(random.Random(w).choices("abdeghiklmnorstu", k=2 + w % 6)) for w in range(500)]
    return " ".join(rng.choices(words, k=n)).capitalize() + "."


ITEM = "A farmer sells 12 boxes of apples to Maria and 7 boxes of pears to Peter, so how many boxes did he sell that morning?"


@pytest.fixture(scope="module")
def corpus(spark):
    """Clean documents, copies, leaks, repeated rows, and rows that lack an id or share one."""
    rows = [(n, _prose(n), f"s{n % 2}", "en", "mine") for n in range(80)]
    rows += [(100, _prose(3), "s0", "en", "copy"), (None, _prose(4), "s1", "en", "copy"), (5, _prose(5), "s1", "en", "copy")]
    rows += [(6, _prose(900), "s1", "en", "same id"), (None, _prose(901), "s1", "en", "no id")]
    rows += [(101, f"{_prose(902)} {ITEM} {_prose(903)}", "s0", "en", "leak"), (None, f"{_prose(904)} {ITEM}", "s0", "en", "leak")]
    return spark.createDataFrame(rows, DOCS).repartition(3).checkpoint()


def test_copies_go_by_row(corpus):
    kept = simhash.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == len(set(texts)) == corpus.select("text").distinct().count()
    assert kept.where("doc_id = 100 or (row = 'copy' and doc_id is null)").count() == 0


def test_leaks_go_by_row(spark, corpus):
    bench = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    kept = decontaminate.drop_leaks(corpus, bench)
    assert kept.columns == corpus.columns and kept.where("row = 'leak'").count() == 0 and kept.count() == corpus.count() - 2


def test_all_stages(spark, corpus, tmp_path):
    """Every clean document gets into the token shards; documents of low quality, copies and leaks do not."""
    poor = [(1000 + n, "BUY!!! $$$ 99 " * (20 + n) + _prose(n, 3), "s0", "en", "poor") for n in range(80)]
    corpus.union(spark.createDataFrame(poor, DOCS)).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, 1) for n in range(80)] + [(r[0], 0) for r in poor]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == corpus.columns, name
    left = docs.groupBy("row").agg(F.count("*").alias("n")).collect()
    found = {r["row"]: r["n"] for r in left}
    assert found.get("mine", 0) + found.get("copy", 0) == 80 and found["same id"] == found["no id"] == 1 and not {"leak", "poor"} & found.keys()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
