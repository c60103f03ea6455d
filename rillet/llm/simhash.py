"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

Every document gets a 64-bit fingerprint of its word shingles. A small tree of
vantage points, fitted on a bounded sample, deals the distinct fingerprints
out to shards by Hamming distance. By the triangle inequality two fingerprints
within ``max_bits`` have distances to any vantage point that differ by at most
``max_bits``; so a fingerprint that close to a boundary is also sent across it,
and each shard finds its pairs exactly, among fingerprints that agree in a whole
group of bits. A shard that holds too many
fingerprints, such as those of one very large group, is cut into blocks that
are compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpoint_root
from .components import merge
from .words import map_documents, row_key, texts

_CHUNK = 100_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Bit i is 1 if it is set in over half of the shingles' XXH64 hashes (seed 42); no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    cuts = map(slice, starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, cuts), repeat(42)), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i : i + _CHUNK].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, bits) for every row of ``docs``; ``bits`` is the fingerprint as a signed long."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((simhash(t, shingle_words) for t in texts(batch)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return map_documents(docs, work, "doc_id long, bits long")


def plant_tree(sample: np.ndarray, leaves: int, seed: int = 7) -> list[tuple[int, int, int, int]]:
    """A vantage-point tree as rows (vantage point, radius, inner child, outer child).

    Distances up to the radius, the median of the sample there, lead to the
    inner child. A child below zero is the shard -1 - child.
    """
    rng = np.random.default_rng(seed)
    nodes: list[tuple[int, int, int, int]] = []
    shards = 0

    def grow(points: np.ndarray, want: int) -> int:
        nonlocal shards
        if want > 1 and len(points) > 1:
            centre = rng.choice(points)
            far = np.bitwise_count(points ^ centre)
            radius = int(np.median(far))
            inner = far <= radius
            if not inner.all():
                here = len(nodes)
                nodes.append((0, 0, 0, 0))
                nodes[here] = (int(centre), radius, grow(points[inner], want // 2), grow(points[~inner], want - want // 2))
                return here
        shards += 1
        return -shards

    grow(sample, leaves)
    return nodes


def route(bits: np.ndarray, nodes: list[tuple[int, int, int, int]], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shard) for every shard in which a fingerprint must stand.

    Inner points near a boundary also go to its outer side, which is enough
    for each close pair to meet in one shard at least.
    """
    if not nodes:
        return np.arange(len(bits)), np.zeros(len(bits), np.int64)
    rows, shards, open_ = [], [], [(0, np.arange(len(bits)))]
    while open_:
        node, here = open_.pop()
        if node < 0:
            rows.append(here)
            shards.append(np.full(len(here), -1 - node))
            continue
        centre, radius, inner, outer = nodes[node]
        far = np.bitwise_count(bits[here] ^ np.uint64(centre)).astype(np.int64)
        open_ += [(inner, here[far <= radius]), (outer, here[far > radius - max_bits])]
    return np.concatenate(rows), np.concatenate(shards)


def block_pairs(first: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, a, b) for every pair of blocks in which a row must stand, when its shard has ``blocks`` of them.

    A row's block hangs on ``first``. Any two rows of a shard meet in a pair,
    also two of the same block; a shard in one piece has the pair (0, 0).
    """
    times = np.maximum(blocks - 1, 1)
    row = np.repeat(np.arange(len(first)), times)
    own = ((first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % blocks.astype(np.uint64)).astype(np.int64)[row]
    other = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    other = np.where(blocks[row] > 1, other + (other >= own), 0)
    return row, np.minimum(own, other), np.maximum(own, other)


def close_components(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the smallest index reachable by steps of at most ``max_bits``; no pair list is kept.

    The bits are cut into one group more than may differ, so a close pair
    agrees in a whole group at least; only fingerprints that do are compared.
    """
    root, cuts = np.arange(len(bits)), np.linspace(0, 64, max_bits + 2).astype(np.uint64)
    for low, high in zip(cuts, cuts[1:], strict=False):
        group = (bits << np.uint64(64) - high) >> np.uint64(64) - high + low
        order = np.argsort(group, kind="stable")
        group, here, step = group[order], np.arange(len(bits)), 0
        while len(here):  # each with the one ``step`` places on, as long as their groups agree
            step += 1
            here = here[: np.searchsorted(here, len(bits) - step)]
            here = here[group[here] == group[here + step]]
            a, b = order[here], order[here + step]
            near = (np.bitwise_count(bits[a] ^ bits[b]) <= max_bits) & (root[a] != root[b])
            if near.any():
                root = merge(root, a[near], b[near])
    return root


def near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4, shard_size: int = 8192, sample_size: int = 16384, block: int = 65536
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; component_id is the smallest doc_id reachable. Null and
    empty texts have fingerprint zero and are linked like any other. Rows that
    repeat a doc_id share its component. A row without doc_id gets the
    component of its fingerprint, or null. The tree is fitted on at most
    ``sample_size`` distinct fingerprints; all of them are indexed. A task
    compares about two times ``block`` fingerprints at most.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first")).where("first is not null").checkpoint()
    sample = distinct.orderBy(F.xxhash64("bits"), "bits").limit(sample_size).select("bits").toPandas()["bits"]
    leaves = -(-distinct.count() // shard_size)
    nodes = plant_tree(sample.to_numpy(np.int64).view(np.uint64), min(leaves, max(1, sample_size // 8)))

    def sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, rows = np.unique(route(batch.column(0).to_numpy().view(np.uint64), nodes, max_bits)[1], return_counts=True)
            yield pa.record_batch([pa.array(shard, pa.int64()), pa.array(rows, pa.int64())], names=["shard", "rows"])

    blocks = np.ones(len(nodes) + 1, np.int64)
    for r in distinct.mapInArrow(sizes, "shard long, rows long").groupBy("shard").agg(F.sum("rows").alias("rows")).collect():
        blocks[r["shard"]] = -(-r["rows"] // block)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, shard = route(batch.column(0).to_numpy().view(np.uint64), nodes, max_bits)
            again, a, b = block_pairs(batch.column(1).to_numpy()[row], blocks[shard])
            yield pa.record_batch(
                [pa.array(shard[again]), pa.array(a), pa.array(b), *(c.take(pa.array(row[again])) for c in batch.columns)],
                names=["shard", "a", "b", "bits", "first"],
            )

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("first")
        ids = shard["first"].to_numpy()
        root = close_components(shard["bits"].to_numpy(np.int64).view(np.uint64), max_bits)
        joined = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[joined], "b": ids[root[joined]]})

    dealt = distinct.mapInArrow(deal, "shard long, a long, b long, bits long, first long")
    links = dealt.groupBy("shard", "a", "b").applyInPandas(link, "a long, b long")
    groups = (
        distinct.join(connected_components(links), F.col("first") == F.col("node"), "left")
        .select("bits", F.coalesce("component", "first").alias("component_id"))
    )
    return marked.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` for each group of near copies, the one with the smallest doc_id; columns unchanged.

    Rows are told apart by id and text together, so repeated and missing ids do
    no harm: of equal rows one stays, and a row without an id stays if no other of its group has one.
    """
    keyed = docs.select(row_key().alias("row"), F.struct(*docs.columns).alias("doc"))
    groups = near_duplicates(keyed.select(F.col("row").alias("doc_id"), "doc.text"), **options)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))["row"]
    kept = (
        keyed.select("row", "doc.doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id").distinct(), "row")
        .groupBy("component_id").agg(first.alias("row"))
    )
    return keyed.join(kept.select("row"), "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
