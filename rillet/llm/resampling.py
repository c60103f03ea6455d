"""Importance resampling of documents towards a target text collection.

Every run of words (n-gram) of a text falls into one of a fixed number of
buckets. A bucket's gain compares how common it is in the target texts and in
the corpus; a document's weight is the mean gain of its n-grams. Adding seeded
Gumbel noise and keeping the highest scores draws documents without
replacement, in proportion to the exponential of their weights.

The n-grams of a batch are interned in an open-addressed table: each distinct
one is hashed into a bucket once, and its occurrences only carry its slot.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .words import map_documents, texts

#: Per byte of UTF-8: a lower-case letter, a digit or part of a longer character as it is, an upper-case letter lowered, all else a space.
_FOLD = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_BLOCK = 1 << 21


class GramTable:
    """Distinct byte strings of one block of text, in open-addressed slots.

    A slot is free while its count is 0. The home slot of a string comes from
    its 64-bit hash; a taken slot holds the same string only if hash and bytes
    are equal, otherwise the search moves on to the next slot.
    """

    def __init__(self, text: np.ndarray, expected: int, buckets: int) -> None:
        size = 1 << max(4, (2 * expected).bit_length())
        self.text, self.buckets, self.mask = text, buckets, np.int64(size - 1)
        self.key = np.zeros(size, np.uint64)
        self.start, self.length = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.bucket, self.count = np.zeros(size, np.int64), np.zeros(size, np.int64)

    def _same(self, slot: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether each slot holds exactly the bytes at ``start``; their lengths are equal and above 0."""
        first = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(first, length)
        differs = self.text[np.repeat(self.start[slot], length) + place] != self.text[np.repeat(start, length) + place]
        return ~np.logical_or.reduceat(differs, first) if len(slot) else np.zeros(0, bool)

    def intern(self, key: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The slot of each occurrence; new strings get a slot and their bucket."""
        slots = (key & np.uint64(self.mask)).astype(np.int64)
        looking = np.arange(len(key))
        while len(looking):
            at = slots[looking]
            free = np.flatnonzero(self.count[at] == 0)
            if len(free):  # of several strings that want a free slot, one gets it
                taken, winner = np.unique(at[free], return_index=True)
                new = looking[free[winner]]
                self.key[taken], self.start[taken], self.length[taken], self.count[taken] = key[new], start[new], length[new], 1
                views = (self.text[s : s + n].tobytes() for s, n in zip(start[new].tolist(), length[new].tolist(), strict=True))
                self.bucket[taken] = np.fromiter(map(zlib.crc32, views), np.int64, len(new)) % self.buckets
            alike = (self.key[at] == key[looking]) & (self.length[at] == length[looking])
            alike[alike] = self._same(at[alike], start[looking[alike]], length[looking[alike]])
            looking = looking[~alike]
            slots[looking] = (slots[looking] + 1) & self.mask
        self.count = np.bincount(slots, minlength=len(self.count))
        return slots


def _grams(raw: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded text with single spaces, then the hash, start, length and document of every n-gram, and words per document."""
    words = [text.translate(_FOLD).split() for text in raw]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    flat = [w for line in words for w in line]
    text = b" ".join(flat)
    lengths, doc = np.fromiter(map(len, flat), np.int64, len(flat)), np.repeat(np.arange(len(raw)), n_words)
    start = np.cumsum(lengths + 1) - lengths - 1
    keys, starts, sizes, docs = [np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))], [start], [lengths], [doc]
    for n in range(2, longest + 1):
        whole = np.flatnonzero(doc[n - 1 :] == doc[: len(doc) - n + 1]) if len(doc) >= n else np.zeros(0, np.int64)
        first, end = start[whole], start[whole + n - 1] + lengths[whole + n - 1]
        runs = (text[a:b] for a, b in zip(first.tolist(), end.tolist(), strict=True))
        keys.append(np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64, len(whole)))
        starts.append(first)
        sizes.append(end - first)
        docs.append(doc[whole])
    return np.frombuffer(text, np.uint8), *map(np.concatenate, (keys, starts, sizes, docs)), n_words


def _blocks(raw: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Texts in lists of about two megabytes."""
    held, size = [], 0
    for text in raw:
        held.append(text)
        size += len(text)
        if size > _BLOCK:
            yield held
            held, size = [], 0
    if held:
        yield held


def bucket_counts(docs: DataFrame, *, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. One row per task and bucket is shuffled at most."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for raw in _blocks(texts(batch)):
                text, key, start, length, _, _ = _grams(raw, longest)
                table = GramTable(text, len(key), buckets)
                table.intern(key, start, length)
                np.add.at(total, table.bucket, table.count)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in map_documents(docs, work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its smoothed share in the target over that in the corpus, rounded down."""
    size, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * float(s_all + size) / ((s + 1) * float(t_all + size))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ], np.int64)


def _noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths, rounded down, from a hash of seed and id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, *, longest: int = 1, seed: int = 2024) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every text; weight is 0 without n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            first = 0
            for raw in _blocks(texts(batch)):
                ids = batch.column(0).slice(first, len(raw))
                first += len(raw)
                text, key, start, length, doc, n_words = _grams(raw, longest)
                table = GramTable(text, len(key), len(gains))
                gain = gains[table.bucket[table.intern(key, start, length)]]
                n, total = np.bincount(doc, minlength=len(raw)), np.zeros(len(raw), np.int64)
                np.add.at(total, doc, gain)
                weight = total // np.maximum(n, 1)
                score = weight + np.array([_noise(seed, i) for i in ids.to_pylist()], np.int64)
                yield pa.record_batch([ids, *map(pa.array, (n_words, n, weight, score))], names=["doc_id", "n_words", "n_features", "weight", "score"])

    return map_documents(docs, work, "doc_id long, n_words long, n_features long, weight long, score long")


def draw(scored: DataFrame, *, percent: int, min_words: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the highest scores among texts of ``min_words`` words or more, null for all others.

    Documents with equal scores rank by doc_id, one without an id last. Scores
    are whole thousandths of logarithms, so their counts are a small table even
    for a huge corpus, and the noise spreads equal texts over thousands of them.
    """
    long_enough = F.col("n_words") >= min_words
    counts = scored.where(long_enough).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(W.orderBy(F.desc("score")).rowsBetween(W.unboundedPreceding, -1))
    levels = counts.select("score", F.coalesce(above, F.lit(0)).alias("above"), (F.floor(F.sum("n").over(W.partitionBy()) * percent / 100)).alias("drawn"))
    drawn = levels.where("above < drawn").withColumn("enough", F.lit(True))
    within = F.row_number().over(W.partitionBy("enough", "score").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = scored.withColumn("enough", long_enough).join(drawn, ["enough", "score"], "left")
    chosen = ranked.where("drawn is not null").withColumn("rank", F.col("above") + within)
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).cast("long").alias("rank")
    return chosen.select(*columns, rank).union(ranked.where("drawn is null").select(*columns, F.lit(None).cast("long")))


def resample(
    docs: DataFrame, target: DataFrame, *, longest: int = 1, buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents so that their n-grams resemble those of ``target`` (item_id, text).

    Returns every document: doc_id, n_features (its n-grams of up to
    ``longest`` words), weight, score and rank, which is null where it was not
    drawn. Words are runs of ASCII letters, digits and all non-ASCII
    characters, A-Z lowered. Null and empty texts have no n-grams and weight 0;
    repeated rows are drawn each for themselves.
    """
    checkpoint_root(docs.sparkSession)
    items = target.select(F.lit(0).alias("doc_id"), "text")
    gains = bucket_gains(*(bucket_counts(d, longest=longest, buckets=buckets) for d in (docs, items)))
    return draw(score_documents(docs, gains, longest=longest, seed=seed).checkpoint(), percent=percent, min_words=min_words)
