"""Price corrections, conversations and the word index on small rows made up for the tests."""

from collections import defaultdict

import pytest

from rillet.operators import corrections, topics
from rillet.plans import tweets as jobs


def test_files_applied_again_change_nothing(spark, tmp_path):
    def lines(*rows):
        return spark.createDataFrame(rows, "source_file string, line_no long, value string")

    first = lines(("daily_price_2020-01-02.csv", 1, "X,AB,2020-01-02,1,2,1,2,10,2"), ("daily_price_2020-01-02.csv", 2, "X,AB,2020-01-02,1,2,1,3,10,3"),
                  ("daily_price_2020-01-02.csv", 3, "broken"))
    later = lines(("daily_price_2020-01-01.csv", 9, "X,AB,2020-01-02,1,2,1,4,10,4\r"), ("daily_price_2020-01-01.csv", 9, "X,AB,2020-01-02,1,2,1,4,10,4\r"))
    path = str(tmp_path / "prices")
    assert [(r["closing_price"], r["versions"]) for r in corrections.apply_price_lines(spark, path, first, 0).collect()] == [(3.0, 2)]
    merged = corrections.apply_price_lines(spark, path, later, 1).collect()
    assert [(r["closing_price"], r["versions"]) for r in merged] == [(4.0, 3)]
    assert corrections.apply_price_lines(spark, path, later.union(first), 2).collect() == merged
    assert spark.read.parquet(f"{path}/lines/batch=0").where("status = 'quarantine'").first()["reason"] == "field_count"


def _conversations(rows):
    """Brute force: per tag the conversations that name it and all their messages."""
    messages = {r["tweet_id"]: r for r in rows}
    label = {i: i for r in messages.values() for i in (r["tweet_id"], r["reply_to_id"]) if i is not None}
    changed = True
    while changed:
        changed = False
        for r in messages.values():
            if r["reply_to_id"] is not None and label[r["tweet_id"]] != label[r["reply_to_id"]]:
                label[r["tweet_id"]] = label[r["reply_to_id"]] = min(label[r["tweet_id"]], label[r["reply_to_id"]])
                changed = True
    sizes, named = defaultdict(int), defaultdict(set)
    for i, r in messages.items():
        sizes[label[i]] += 1
        for tag in r["tags"]:
            named[tag].add(label[i])
    return {(tag, len(found), sum(sizes[c] for c in found)) for tag, found in named.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_conversations_match_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.tweets(spark, data_dir).select("tweet_id", "reply_to_id", topics.hashtags("text").alias("tags")).collect()
    assert {tuple(r) for r in jobs.player_conversations(spark, data_dir).collect()} == _conversations(rows)


def test_search_reads_the_index(spark, tmp_path):
    texts = [(1, "Serve! serve #Ace"), (2, "a serve"), (2, "a serve"), (3, None), (4, "rain")]
    path = str(tmp_path / "index")
    topics.write_search_index(spark.createDataFrame(texts, "tweet_id long, text string"), path)
    assert [(r["tweet_id"], r["occurrences"]) for r in topics.search(spark, path, "SERVE").collect()] == [(1, 2), (2, 1)]


def test_search_index_is_the_same_whatever_the_number_of_tasks(spark, tmp_path):
    rows = [(n, f"common w{n % 7} common") for n in range(40)] + [(1, "common w1 common"), (41, None), (42, "!")]
    tweets = spark.createDataFrame(rows, "tweet_id long, text string")
    found = []
    for name, size in (("one", 1000), ("many", 5)):
        topics.write_search_index(tweets, str(tmp_path / name), task_messages=size)
        found.append(sorted(map(tuple, spark.read.parquet(str(tmp_path / name)).collect())))
    assert found[0] == found[1] and len(found[0]) == 80
    assert all(row[2:] == (2, 0.0) for row in found[0] if row[0] == "COMMON")
    assert len(list((tmp_path / "many").glob("*.parquet"))) > 4
