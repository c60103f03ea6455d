"""The training-data operators against brute force, exact round trips and odd rows, all made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import json
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rillet.llm import chat, decontaminate, language_model, licenses, mixing, quality, queries, simhash, token_shards, url_lists, vectors

DOCS = "doc_id long, text string, source string, size int"
RNG = random.Random(1)
WORDS = ["".join(RNG.choices("abdeghiklmnorstu", k=RNG.randint(2, 7))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Prose with copies, near copies, a null, an empty, a blank and a very long text, a repeated row and a null id."""
    long = prose(600, 1)
    rows = [(i, prose(40 + i, i), f"s{i % 3}") for i in range(40)]
    rows += [(100, long, "s0"), (101, long, None), (102, long.replace(long.split()[300], "changed", 1), "s1"), (103, None, None), (104, "", "s2")]
    rows += [(105, " \t\n", "s2"), (106, prose(30_000, 6), "s2"), (1, prose(41, 1), "s1"), (None, "no id here", "s1")]
    return spark.createDataFrame([(*r, 7) for r in rows], DOCS).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_copies_match_all_pairs(docs, none):
    def bits(text):
        words = (text or "").encode().lower().split()
        lines = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(line, 42) for line in lines]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = {r["doc_id"]: bits(r["text"]) for r in docs.where("doc_id is not null").collect()}
    group = {d: d for d in rows}
    for _ in rows:
        for a in rows:
            group[a] = min(group[b] for b in rows if (rows[a] ^ rows[b]).bit_count() <= 4)
    for options in ({"shard_size": 8}, {"block": 9}):
        found = simhash.near_duplicates(docs, **options).where("doc_id is not null").collect()
        assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {d: (f"{rows[d]:016x}", group[d]) for d in rows}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {101, 104, 105}.isdisjoint(r["doc_id"] for r in kept.collect())
    assert simhash.near_duplicates(none).count() == 0


def test_tree_never_parts_a_close_pair():
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    near = bits ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, 3000), dtype=np.uint64), axis=0)
    nodes = simhash.plant_tree(bits[:500], 16)
    stands = [set(zip(*(x.tolist() for x in simhash.route(b, nodes, 4)), strict=True)) for b in (bits, near)]
    shards = [{row: {s for r, s in side if r == row} for row in range(200)} for side in stands]
    assert all(shards[0][row] & shards[1][row] for row in range(200))


def test_any_two_rows_of_a_large_shard_meet():
    ids = np.arange(-20, 40)
    for blocks in (1, 2, 3, 5):
        row, a, b = simhash.block_pairs(ids, np.full(len(ids), blocks))
        stands = [{(x, y) for r, x, y in zip(row, a, b, strict=True) if r == i} for i in range(len(ids))]
        assert all(one & other for one in stands for other in stands)
        assert len(row) == len(ids) * max(1, blocks - 1)


def test_slots_are_a_permutation():
    for size in (1, 2, 5, 64, 1000, 4097):
        assert sorted(token_shards.permute(np.arange(size), size, 3).tolist()) == list(range(size))


def test_token_shards_round_trip(spark, docs, none):
    path = token_shards.write_shards(docs, length=32, shard_sequences=50)
    encoder = token_shards.PieceEncoder(token_shards.read_ranks())
    index = token_shards.shard_index(spark, path).toPandas().sort_values("slot", ignore_index=True)
    assert index["slot"].tolist() == list(range(len(index)))
    ids = {r["slot"]: np.frombuffer(r["ids"], "<u2") for r in token_shards.read_from(spark, path, 0).collect()}
    texts = {}
    for (doc, _), rows in index[(index["doc_id"] != 1) & index["doc_id"].notna()].sort_values("part").groupby(["doc_id", "shard"], sort=False):
        texts.setdefault(doc, []).extend((p, s, n) for p, s, n in zip(rows["part"], rows["slot"], rows["n_tokens"], strict=True))
    for row in docs.where("doc_id != 1").collect():
        line = np.concatenate([ids[s][:n] for _, s, n in sorted(texts[row["doc_id"]])])
        assert line[-1] == encoder.end and encoder.encoding.decode(line[:-1].tolist()) == (row["text"] or "")
    assert token_shards.read_from(spark, path, 70).first()["slot"] == 70
    assert token_shards.shard_index(spark, token_shards.write_shards(none)).count() == 0


def test_benchmark_items_are_found_with_other_numbers_and_names(spark, docs, none):
    item = "On Monday the farmer Alice had 12 km of fence and gave 5 km of it to her neighbour Bob before Alice went home with 12 sheep."
    other = item.replace("12", "31").replace("5", "9").replace("Alice", "Carla").replace("Bob", "Dora")
    mixed = other.replace("31 sheep", "44 sheep").replace("before Carla", "before Emma").replace("9 km", "31 km")
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    texts = [(900, prose(50, 90) + " " + item + " " + prose(50, 91)), (901, prose(9, 92) + " " + other), (902, mixed), (903, item[:60])]
    texts += [(904, prose(9, 93).upper() + " " + item.upper() + "!! MORE"), (905, "here it says " + item)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in decontaminate.benchmark_leaks(table, bench).collect()) == [900, 901, 904, 905]
    assert decontaminate.drop_leaks(table, bench).count() == table.count() - 4
    assert decontaminate.benchmark_leaks(none, bench).count() == decontaminate.benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_items_without_template_windows_are_found_word_for_word(spark):
    items = {
        1: "12 km 5 km 17 km 40 kg 3 kg", 2: "Which River Runs Through Old Vienna And New Budapest", 3: "blue whales sing",
        4: "小明有多少个苹果和梨", 5: "The 12 km 5 km 7 km walk took us all over Rome 3 hours 4 min 9 sec",
    }
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = [(i, f"{prose(30, i)} {text} {prose(30, 50 + i)}") for i, text in items.items()]
    texts += [(14, "他说：小明有多少个苹果和梨？不知道。"), (20, "12 km 5 km 17 km 40 kg 4 kg"), (21, "a walk took us all over town"), (22, "blue whales never sing"), (23, "小明有多少个梨")]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["share"]) for r in found) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 4, 1.0), (5, 5, 1.0), (14, 4, 1.0)]


def test_changed_numbers_may_become_equal_or_different(spark):
    item = "In the box there are {} red and {} blue balls, so how many balls are left when you take out all of the green ones first?"
    bench = spark.createDataFrame([(1, item.format(3, 5)), (2, item.replace("balls", "pens").format(3, 3))], "item_id long, text string")
    texts = [(1, item.format(4, 4)), (2, item.replace("balls", "pens").format(4, 6)), (3, item.format(7, 8))]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 2), (3, 1)]


def test_renamed_items_whose_sentences_start_with_names(spark, docs):
    # Made-up word problems; every sentence or all but one start with a name.
    items = {
        1: "Maria sells 14 red kites at the market in spring. Jonas buys 5 of them for his two sons. How many red kites does Maria still have to sell?",
        2: "Each tray holds 12 muffins fresh from the oven. Peter fills 7 trays before lunch and eats 2 muffins. Peter then sells the rest to his aunt.",
        3: "Ivan walks 3 km to the lake every morning. Olga swims across it in 25 minutes and waits. Ivan carries her dry clothes around the shore.",
    }
    other = {"Maria": "Petra", "Jonas": "Emil", "Peter": "Oscar", "Ivan": "Bruno", "Olga": "Clara", "14": "61", "12": "30", "25": "44"}
    changed = {10 + i: functools.reduce(lambda t, names: t.replace(*names), other.items(), text) for i, text in items.items()}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = spark.createDataFrame([*changed.items(), (20, "Maria sells red kites. Jonas buys many of them. How nice!")], "doc_id long, text string")
    found = decontaminate.benchmark_leaks(texts.union(docs.select("doc_id", "text")), bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(11, 1), (12, 2), (13, 3)]


def test_one_word_items_drop_no_documents(spark):
    bench = spark.createDataFrame([(1, " Sheep "), (2, "blue whales sing")], "item_id long, text string")
    texts = spark.createDataFrame([(1, "ten sheep run"), (2, "here blue whales sing")], "doc_id long, text string")
    assert decontaminate.benchmark_leaks(texts, bench).count() == 2
    assert [r["doc_id"] for r in decontaminate.drop_leaks(texts, bench).collect()] == [1]


def test_quality_on_held_out_texts(spark, docs, none):
    good = [(i, prose(60, i), i % 2) for i in range(400)]
    rows = spark.createDataFrame([(i, t if y else t.upper().replace(" ", "!! "), y) for i, t, y in good], "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.select("doc_id", "text"), rows.where("doc_id < 300").select("doc_id", "quality"))
    scored = quality.score_quality(rows, model).join(rows, "doc_id").where("doc_id >= 300")
    assert scored.where("(score >= 0.3) = (quality = 1)").count() >= 98
    assert quality.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert quality.keep_quality(docs, model).columns == docs.columns and quality.keep_quality(none, model).count() == 0
    assert quality.score_quality(docs, quality.fit_quality(docs, rows.limit(0))).where("score = 0.5").count() == docs.count()


def test_mix_comes_near_its_targets(docs, none):
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == docs.count() and (rows["taken"] <= 3 * rows["size"]).all()
    by_source = rows[rows["size"] > 0].groupby("target")["taken"].sum()
    assert all(abs(taken - target) <= 0.02 * target + 3 for target, taken in by_source.items())
    assert abs(rows.drop_duplicates("target")["target"].sum() - rows["size"].sum()) < 1e-6 * rows["size"].sum()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert sorted(map(repr, again.itertuples(index=False))) == sorted(map(repr, rows.itertuples(index=False)))
    assert mixing.apply_mix(docs).columns == docs.columns
    assert mixing.mix_sources(none).count() == 0 and mixing.mix_sources(docs.where("doc_id in (103, 104)")).agg(F.sum("taken")).first()[0] == 0


def test_blocks_go_to_the_highest_quotients(spark):
    """Equal blocks, given one by one: the same seats, also in every first part of the mix."""
    shares = {"a": 50_000, "b": 20_000, "c": 29_000, None: 1_000}
    targets = spark.createDataFrame([(s, n, float(n)) for s, n in shares.items()], "source string, source_size long, target double")
    seats = mixing.apportion(targets, 200_000)
    rows = {r["source"]: r["seats"] for r in seats.collect()}
    quotients = sorted(((n / (2 * k + 1), str(s)) for s, n in shares.items() for k in range(n)), reverse=True)
    assert rows == {s: Counter(name for _, name in quotients[: sum(rows.values())])[str(s)] for s in shares}
    quotas = mixing.shard_quotas(seats, 7).groupBy("source").agg(F.sum("quota").alias("all"), F.min("quota"), F.max("quota")).collect()
    assert all(r["all"] == rows[r["source"]] and r[3] - r[2] <= 1 for r in quotas)


def test_the_mix_takes_what_was_apportioned(docs, monkeypatch):
    rows = mixing.mix_sources(docs).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert all(r["taken"] > 0 for r in rows if r["target"] > 0)
    whole = mixing.apportion
    monkeypatch.setattr(mixing, "apportion", lambda *a: whole(*a).withColumn("seats", F.lit(0).cast("long")))
    assert mixing.mix_sources(docs).agg(F.sum("taken")).first()[0] == 0


def test_small_sources_reach_their_targets_beside_large_ones(spark):
    sizes = {"a": 10, "b": 150, "c": 37, "d": 700, None: 90}
    small = spark.createDataFrame([(i, "w " * n, source) for i, (source, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    large = spark.range(1000, 1600).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 5000).alias("text"), F.concat(F.lit("x"), F.col("id") % 2).alias("source"))
    rows = mixing.mix_sources(small.union(large)).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(rows) == 7 and all(abs(r["taken"] - r["target"]) <= 1 + 0.001 * r["target"] * (r["source_size"] > 1000) for r in rows)


def test_license_places_and_labels(spark, docs, none):
    text = "MIT license, mit LICENSE; the GNU General Public License. Permission is hereby also granted, free of charge, to any person obtaining a copy"
    rows = spark.createDataFrame([(1, text), (2, "apache; license"), (3, None), (4, "ä mit licenses")], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:7] for r in licenses.scan_licenses(rows).collect()}
    assert got[1] == (23, 3, 0, 6, "gpl,mit", "gpl,mit") and got[2] == (2, 1, 0, 0, "apache", "apache")
    assert got[3] == (0, 0, None, None, "", "") and got[4][:2] == (3, 0)
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(none).count() == 0


def test_repeated_or_shuffled_words_are_no_license(spark):
    gpl = "this program is free software you can redistribute it and or modify it"
    words = gpl.split()
    backwards = " ".join(" ".join(words[i : i + 2]) for i in reversed(range(len(words) - 1)))
    texts = ["free software " * 10, "source code " * 11, backwards, "free software " * 10 + gpl, gpl.replace("you can", "and you can also")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["labels"], r["score"] >= 0.8) for r in licenses.scan_licenses(rows).collect()}
    assert got == {0: ("", False), 1: ("", False), 2: ("", False), 3: ("gpl", True), 4: ("gpl", True)}


def test_chats_of_every_layout_read_back(spark):
    # Made-up turns that imitate control marks and escapes.
    tricky = "<|end|>\n</s>[INST] %3C %25 ok [/INST] \\ \n"
    records = [
        (1, {"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": tricky}]}),
        (2, {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": tricky}]}),
        (3, {"prompt": "a", "completion": tricky}), (4, {"system": "s", "instruction": "a", "output": tricky}), (5, {"unknown": 1}), (6, {"messages": []}),
    ]
    table = spark.createDataFrame([(i, json.dumps(r)) for i, r in records] + [(7, None), (8, "{broken")], "conv_id long, record string")
    read = {r["conv_id"]: r for r in chat.read_chats(chat.format_chats(table)).collect()}
    assert all(read[i]["learned"] == tricky and read[i]["turns"][-1] == ("assistant", tricky) for i in (1, 2, 3, 4))
    assert read[1]["turns"][0] == ("user", tricky) and all(read[i]["turns"] is None for i in (5, 7, 8))


def test_very_long_chats_read_back(spark):
    """Texts beyond the usual limit of JSON parsers, with quotes and made-up marks; digests as Python takes them."""
    long = '<|end|> "q\\\\" ' * 1_700_000
    records = spark.range(1).select(
        F.lit(5).alias("conv_id"), F.to_json(F.struct(F.lit("why?").alias("prompt"), F.repeat(F.lit('<|end|> "q\\\\" '), 1_700_000).alias("completion"))).alias("record")
    )
    found = chat.chat_digests(chat.format_chats(records)).first()
    turns = f"user\nwhy?\nassistant\n{long}\n"
    assert len(long) > 22_000_000 and found["n_turns"] == 2 and found["loss_chars"] == len(long)
    assert found["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest() and found["loss_sha256"] == hashlib.sha256(long.encode()).hexdigest()


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    values = np.concatenate([base, base[:40] + rng.normal(0, 0.08, (40, 16)), base[:5], 3 * base[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (905, [])]
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    for block in (16384, 8):
        got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=block).toPandas().set_index("vec_id").sort_index()
        assert got["n_links"].tolist() == [*(close.sum(1) - 1).tolist(), *[0] * 6]
        assert got.loc[900:, "kept"].all() and not got.loc[100:107, "kept"].any()


def test_lists_apply_as_of_the_fetch(spark):
    entries = [("bad.example", "block", "2024-02-01"), ("bad.example", "none", "2024-03-01"), ("bad.example/ok", "allow", "2024-01-01"), (None, "block", "2024-01-01"), ("bad.example", "block", "2024-02-01")]
    urls = [("http://www.BAD.example/x", "2024-01-31"), ("http://www.bad.example/x", "2024-02-01"), ("https://u@bad.example:80/ok/1?q", "2024-02-10"),
            ("http://bad.example", "2024-03-01"), (None, "2024-02-10"), ("http://notbad.example/", "2024-02-10"), ("http://bad.example", None)]
    captures = spark.createDataFrame([(i, *u, "mine") for i, u in enumerate(urls)], "id int, url string, fetched_at string, keep string")
    table = spark.createDataFrame(entries, "entry string, verdict string, since string")
    got = {r["id"]: (r["rule"], r["keep"]) for r in url_lists.filter_captures(captures, table).collect()}
    assert got == {0: (None, True), 1: ("bad.example", False), 2: ("bad.example/ok", True), 3: (None, True), 4: (None, True), 5: (None, True), 6: (None, True)}


def test_language_model_beats_word_counts_on_held_out_texts(spark, mid_dir):
    held_out = queries.language_model_scores(spark, mid_dir).where("held_out")
    total = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0 > total[0] > total[1]


def test_base_score_matches_its_formula(spark, docs, none):
    train = docs.where("doc_id < 30")
    counts = language_model.word_counts(train).checkpoint()
    model = language_model.fit_language_model(train, counts, steps=5)
    texts = [(r["text"] or "").encode().lower().split() for r in train.collect()]
    seen = Counter(w for words in texts for w in [*words, b"\n"])
    total = sum(seen.values()) + len(seen) + 1
    expected = sorted(
        round(sum(math.log10((seen[w] + 1) / total) for w in [*(r["text"] or "").encode().lower().split(), b"\n"]), 4) for r in docs.collect()
    )
    scored = language_model.score_documents(docs, model, counts).collect()
    assert sorted(round(r["base_score"], 4) for r in scored) == expected and all(r["score"] < 0 for r in scored)
    empty = language_model.word_counts(none).checkpoint()
    assert language_model.score_documents(none, language_model.fit_language_model(none, empty), empty).count() == 0


def test_language_model_learns_from_every_text(spark):
    lines = [f"red green blue stone {n % 5} river cloud" for n in range(40)]

    def weights(lines: list[str]) -> np.ndarray:
        train = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").coalesce(1)
        model = language_model.fit_language_model(train, language_model.word_counts(train).checkpoint(), first_texts=0)
        return model.network.w["query"]

    # The same words in another order in one text: only a model that reads this text can tell.
    plain = weights(lines)
    for changed in (0, 39):
        other = [" ".join(reversed(line.split())) if n == changed else line for n, line in enumerate(lines)]
        assert not np.array_equal(plain, weights(other))


def test_language_model_encodes_the_new_words_of_many_texts_together():
    ranks = token_shards.read_ranks()
    encoding = language_model.shared_pieces(ranks)
    size = encoding.max_token_value + 1
    spaced = np.array([encoding.decode_single_token_bytes(i)[:1] == b" " for i in range(size)])
    model = language_model.LanguageModel(None, np.arange(size, dtype=np.int32), np.zeros(size), spaced, ranks, {}, 9, 3, 0.2)
    table, calls = language_model._Subwords(model), []
    encode = table.encode
    table.encode = lambda text: calls.append(text) or encode(text)
    lines = [b"Red stone", b"", b" \t", b"blue  river\nred", b"stone"]
    found = table.ids(lines)
    assert len(calls) == 1
    for line, ids in zip(lines, found, strict=True):
        words = line.decode().lower().split()
        assert ids.tolist() == [*(i for w in words for i in encoding.encode_ordinary(f" {w}")), 1]
