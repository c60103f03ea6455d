"""Importance resampling beside a plain version of it, on given and made-up texts."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from rillet.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def _brute(docs, items, longest, buckets=10_000, percent=10, min_words=20):
    def grams(text):
        words = WORD.findall((text or "").translate(LOWER))
        return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def counts(texts):
        found = [0] * buckets
        for text in texts:
            for gram in grams(text)[1]:
                found[zlib.crc32(gram.encode()) % buckets] += 1
        return found

    s, t = counts(text for _, text in docs), counts(items)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t, strict=True)]
    rows, eligible = {}, []
    for doc, text in docs:
        n_words, found = grams(text)
        weight = sum(gain[zlib.crc32(g.encode()) % buckets] for g in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        rows[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if n_words >= min_words:
            eligible.append(doc)
    eligible.sort(key=lambda d: (-rows[d][2], d))
    for place, doc in enumerate(eligible[: len(eligible) * percent // 100], 1):
        rows[doc][3] = place
    return {doc: tuple(row) for doc, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_same_draw_as_a_plain_version(spark, odd_dir, longest):
    docs, items = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    drawn = {r[0]: tuple(r)[1:] for r in resampling.resample(docs, items, longest=longest).collect()}
    assert drawn == _brute([(r["doc_id"], r["text"]) for r in docs.collect()], [r["text"] for r in items.collect()], longest)


def test_words_with_the_same_hash_keep_slots_of_their_own():
    text = b"ab cd ab ef"
    table = resampling.GramTable(np.frombuffer(text, np.uint8), 4, 1000)
    slots = table.intern(np.full(4, 7, np.uint64), np.array([0, 3, 6, 9]), np.full(4, 2))
    assert slots[0] == slots[2] and len(set(slots.tolist())) == 3
    assert table.bucket[slots].tolist() == [zlib.crc32(w) % 1000 for w in text.split()]
    assert table.count[slots].tolist() == [2, 1, 2, 1]


def test_odd_rows(spark):
    long = " ".join(["wort", "Ärger", "x1"] * 100_000)
    rows = [(1, None), (2, ""), (3, "... !"), (3, "... !"), (None, "a b"), (4, long)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int")
    target = spark.createDataFrame([(1, None)], "item_id long, text string")
    found = resampling.resample(docs, target, percent=100, min_words=0).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 7))
    assert {r["doc_id"]: r["n_features"] for r in found} == {1: 0, 2: 0, 3: 0, None: 2, 4: 300_000}
    assert resampling.resample(docs.limit(0), target).collect() == []
