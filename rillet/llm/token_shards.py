"""Token ids of a corpus, written once in training order.

Each document becomes fixed-length sequences of token ids. A keyed Feistel
permutation of the sequence numbers gives every sequence its slot in the
training order without sorting or storing a shuffle. Ranges of slots become
shards: one row each, holding its sequences end to end at a fixed stride, so
a reader resumes at slot s by seeking to (s - first_slot) * stride bytes.
"""

from __future__ import annotations

import array
import base64
import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .words import map_documents, texts

#: How this vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = re.compile(r"\s\s")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file of a byte-level vocabulary; by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class PieceEncoder(dict):
    """Token ids, as 2-byte little-endian numbers, of text cut before its single spaces.

    The vocabulary never merges across such a cut, so each piece is encoded
    once and looked up afterwards. Vocabularies of up to 65,535 ids fit.
    """

    def __init__(self, ranks: bytes, limit: int = 400_000) -> None:
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
        self.end, self.limit = max(ids.values()) + 1, limit

    def whole(self, text: str) -> bytes:
        return array.array("H", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.whole(" " + piece)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, equal to encoding it in one piece."""
        if _SPACES.search(text) or text[:1].isspace() or text[-1:].isspace():
            return self.whole(text)
        if len(self) > self.limit:
            self.clear()
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=1)
def shared_encoder(ranks: bytes) -> PieceEncoder:
    """One encoder per Python worker, so later tasks find the pieces of earlier ones."""
    return PieceEncoder(ranks)


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permute(index: np.ndarray, size: int, seed: int, rounds: int = 4) -> np.ndarray:
    """Where a keyed permutation of 0..size-1 puts each index.

    A balanced Feistel network permutes the next power of four; whoever lands
    beyond ``size`` walks on along its cycle until it is back inside.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    keys = np.random.default_rng(seed).integers(1, 2**63, rounds).tolist()
    mask, shift = np.uint64(2**half - 1), np.uint64(half)
    out, walking = index.astype(np.uint64), np.arange(len(index))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def sequences(docs: DataFrame, ranks: bytes, length: int) -> DataFrame:
    """Fixed-length sequences of every document: (task, place, doc_id, part, n_tokens, ids).

    A document's ids end with the end token; its last sequence is padded with
    it and ``n_tokens`` says how many ids count. ``place`` numbers the
    sequences of one task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, place = shared_encoder(shared.value), TaskContext.get().partitionId(), 0
        end, stride = array.array("H", [encoder.end]).tobytes(), 2 * length
        for batch in batches:
            rows, parts, counts, ids = [], [], [], []
            for row, text in enumerate(texts(batch)):
                line = encoder.encode(text.decode("utf-8", "replace")) + end
                for part, at in enumerate(range(0, len(line), stride)):
                    piece = line[at : at + stride]
                    rows.append(row)
                    parts.append(part)
                    counts.append(len(piece) // 2)
                    ids.append(piece + end * (length - len(piece) // 2))
            places = np.arange(place, place + len(rows))
            place += len(rows)
            yield pa.record_batch(
                [pa.array(np.full(len(rows), task, np.int32)), pa.array(places), batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array(parts, pa.int32()), pa.array(counts, pa.int32()), pa.array(ids, pa.binary())],
                names=["task", "place", "doc_id", "part", "n_tokens", "ids"],
            )

    return map_documents(docs, work, "task int, place long, doc_id long, part int, n_tokens int, ids binary")


def write_shards(
    docs: DataFrame, *, ranks: bytes | None = None, length: int = 512, shard_sequences: int = 16384, seed: int = 11, path: str | None = None
) -> str:
    """Write the corpus in training order and return the folder.

    One Parquet row per shard: shard, first_slot, stride (bytes), payload, and
    per sequence doc_ids, parts and n_tokens. Null and empty texts give one
    sequence holding only the end token; repeated rows are written each. Texts
    are encoded once: the sequences are staged beside the shards, as their
    number must be known before slots can be given.
    """
    spark = docs.sparkSession
    path = path or run_dir(spark, "token-shards")
    sequences(docs, ranks or read_ranks(), length).write.option("compression", "zstd").parquet(f"{path}/staged")
    staged = spark.read.parquet(f"{path}/staged")
    tasks = {r["task"]: r["n"] for r in staged.groupBy("task").agg(F.count("*").alias("n")).collect()}
    total, starts = 0, np.zeros(max(tasks, default=0) + 1, np.int64)
    for task in sorted(tasks):
        starts[task] = total
        total += tasks[task]

    def order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = permute(starts[batch.column(0).to_numpy()] + batch.column(1).to_numpy(), total, seed)
            yield pa.record_batch(
                [pa.array((slot // shard_sequences).astype(np.int32)), pa.array(slot), *batch.columns[2:]],
                names=["shard", "slot", *batch.schema.names[2:]],
            )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "first_slot", "stride", "payload", "doc_ids", "parts", "n_tokens"]

        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            held.clear()
            # The ids stand end to end already: the payload is their buffer, not a copy.
            ids = rows["ids"].combine_chunks()
            first, last = np.frombuffer(ids.buffers()[1], np.int32)[[ids.offset, ids.offset + len(ids)]].tolist()
            payload = pa.Array.from_buffers(pa.binary(), 1, [None, pa.array([0, last - first], pa.int32()).buffers()[1], ids.buffers()[2].slice(first, last - first)])
            return pa.record_batch(
                [rows["shard"][:1].combine_chunks(), rows["slot"][:1].combine_chunks(), pa.array([2 * length], pa.int32()),
                 payload, pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                 pa.array([rows["part"].to_pylist()], pa.list_(pa.int32())), pa.array([rows["n_tokens"].to_pylist()], pa.list_(pa.int32()))],
                names=names,
            )

        # All texts are encoded by now, so their pieces need no memory any more.
        shared_encoder.cache_clear()
        held: list[pa.RecordBatch] = []
        for batch in batches:
            shard = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if held and b > a and held[0].column(0)[0].as_py() != shard[a]:
                    yield packed(held)
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield packed(held)

    (
        staged.mapInArrow(order, "shard int, slot long, doc_id long, part int, n_tokens int, ids binary")
        .repartitionById(max(1, -(-total // shard_sequences)), "shard").sortWithinPartitions("slot")
        .mapInArrow(pack, "shard int, first_slot long, stride int, payload binary, doc_ids array<long>, parts array<int>, n_tokens array<int>")
        .write.option("compression", "zstd").parquet(f"{path}/shards")
    )
    return path


def shard_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each sequence stands: slot, shard, byte_offset, doc_id, part, n_tokens. Payloads are not read."""
    each = F.posexplode(F.arrays_zip("doc_ids", "parts", "n_tokens")).alias("place", "s")
    return spark.read.parquet(f"{path}/shards").select("shard", "first_slot", "stride", each).select(
        (F.col("first_slot") + F.col("place")).alias("slot"), "shard", (F.col("place") * F.col("stride")).alias("byte_offset"),
        F.col("s.doc_ids").alias("doc_id"), F.col("s.parts").alias("part"), F.col("s.n_tokens").alias("n_tokens"),
    )


def read_from(spark: SparkSession, path: str, slot: int) -> DataFrame:
    """The sequences from ``slot`` on, in training order: (slot, ids); for resuming a run."""
    shards = spark.read.parquet(f"{path}/shards")
    row = F.explode(F.sequence(F.lit(0), F.size("doc_ids") - 1)).alias("place")
    return (
        shards.where(F.col("first_slot") + F.size("doc_ids") > slot).select("first_slot", "stride", "payload", row)
        .select((F.col("first_slot") + F.col("place")).alias("slot"), F.expr("substring(payload, place * stride + 1, stride)").alias("ids"))
        .where(F.col("slot") >= slot).orderBy("slot")
    )
