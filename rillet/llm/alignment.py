"""Alignment of two tokenizers over the same texts: which tokens cover the same bytes.

Side A is a byte-level vocabulary, side B a piece vocabulary that puts a space
before each text; both encode a space and the text. Neither ever merges across
a single space between two visible characters, so texts are cut there: each
distinct piece is encoded once, and a text of any length is aligned span by span.

In every batch ``merge_asof``, keyed by document, finds for the start of each
token the token of the other side that covers it. Both directions together
give all overlaps; where a token starts with the one that covers it, both sides
have just ended at the same byte and a new group begins. All tokens of a group
are linked across the sides.

How many documents hold a linked pair of ids is counted over the corpus. The
most frequent pairs, a bounded number, are shared with every task; links of all
other pairs are looked up by a join, in which no key is frequent.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ..session import run_dir
from .words import map_documents, texts

#: A single space between two characters that are certainly not white space or invisible.
_VISIBLE = r"[^\s\x00-\x20\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2060\u3000\ufeff]"
_CUT = re.compile(f"(?<={_VISIBLE}) (?={_VISIBLE})")
#: Bits of a token id; a pair of ids is one number, id A above id B.
_BITS = 20
_SPAN, _ROWS = 1 << 20, 512

_STORED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<long>"
)


def _folder(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible Latin-1 stands for itself, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + place): b for place, b in enumerate(others)}


class PieceTable(dict):
    """Rows of encoded pieces: the ids of both sides, their lengths in bytes, and whether both spell the piece."""

    def __init__(self, a: str, b: bytes, limit: int = 500_000) -> None:
        super().__init__()
        self.a, self.b, self.limit = Tokenizer.from_str(a), SentencePieceProcessor(model_proto=b), limit
        self.a.encode_special_tokens = True
        byte_of = _byte_of()
        size = self.a.get_vocab_size()
        entries = (self.a.id_to_token(i) or "" for i in range(size))
        self.a_bytes = [bytes(map(byte_of.__getitem__, e)) if byte_of.keys() >= set(e) else b"" for e in entries]
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        written = [str(i).encode() for i in range(max(size, len(self.b_bytes)))]
        self.written = np.array(written, "S7"), np.array([len(w) for w in written])
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.right = array("b")
        self.sides = [(array("q", [0]), array("i"), array("i")) for _ in "ab"]  # offsets, ids, lengths

    def _add(self, side: int, ids: list[list[int]], spelled: list[bytes], pieces: list[str]) -> np.ndarray:
        """Store the ids of new pieces on one side; tells which of them their tokens spell."""
        offsets, flat, lengths = self.sides[side]
        new = [i for line in ids for i in line]
        parts = [spelled[i] for i in new]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        offsets.frombytes((ends + len(flat)).tobytes())
        flat.extend(new)
        lengths.extend(map(len, parts))
        if b"".join(parts) == (" " + " ".join(pieces)).encode():
            return np.ones(len(pieces), np.int8)
        cuts = zip([0, *ends.tolist()], ends.tolist(), pieces, strict=False)
        return np.array([b"".join(parts[a:b]) == f" {piece}".encode() for a, b, piece in cuts], np.int8)

    def rows(self, pieces: list[str]) -> np.ndarray:
        """The row of each piece; new ones are encoded together."""
        if len(self) > self.limit:
            self._reset()
        rows = np.fromiter(map(self.get, pieces, repeat(-1)), np.int64, len(pieces))
        absent = np.flatnonzero(rows < 0)
        if len(absent):
            new = list(dict.fromkeys(pieces[i] for i in absent))
            a_ids = [e.ids for e in self.a.encode_batch_fast([" " + p for p in new], add_special_tokens=False)]
            right = self._add(0, a_ids, self.a_bytes, new) & self._add(1, self.b.encode(new, num_threads=1), self.b_bytes, new)
            self.right.frombytes(right.tobytes())
            self.update(zip(new, range(len(self), len(self) + len(new)), strict=True))
            rows[absent] = [self[pieces[i]] for i in absent]
        return rows


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of starts[i], starts[i] + 1, ... (counts[i] numbers), one run after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def _tokens(table: PieceTable, side: int, rows: np.ndarray, doc: np.ndarray) -> pd.DataFrame:
    """(doc, start, id) of one side's tokens, the pieces laid end to end."""
    offsets, ids, lengths = (np.frombuffer(x, x.typecode) for x in table.sides[side])
    counts = offsets[rows + 1] - offsets[rows]
    found = _runs(offsets[rows], counts)
    lengths = lengths[found]
    return pd.DataFrame({"doc": np.repeat(doc, counts), "start": np.cumsum(lengths) - lengths, "id": ids[found].astype(np.int64)})


def cover(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """For each token of ``a``, the place in ``b`` of the token of the same document that covers its start."""
    others = pd.DataFrame({"doc": b["doc"], "start": b["start"], "place": np.arange(len(b))})
    return pd.merge_asof(a[["doc", "start"]], others, on="start", by="doc")["place"].to_numpy(np.int64)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """All pairs of places (in a, in b) whose tokens share a byte, in order."""
    forth = np.column_stack([np.arange(len(a)), cover(a, b)])
    back = np.column_stack([cover(b, a), np.arange(len(b))])
    return np.unique(np.concatenate([forth, back]), axis=0)


def _groups(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group of each token, per side: one begins wherever tokens of both sides start."""
    starts = [x["start"].to_numpy() for x in (a, b)]
    begins = starts[0] == starts[1][cover(a, b)], starts[1] == starts[0][cover(b, a)]
    return tuple(np.cumsum(x) - 1 for x in begins)


def _sums(keys: np.ndarray, values: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, in order, with the sum of their values, or how often they occur."""
    if values is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def _linked(doc: np.ndarray, groups: tuple, ids: tuple, block: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Distinct documents and pairs of ids, as one number, over all links within groups, with the number of links of each."""
    counts = np.bincount(groups[1], minlength=len(doc))
    first, counts = (np.cumsum(counts) - counts)[groups[0]], counts[groups[0]]
    cuts = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum() + block, block))
    found = []
    for low, high in zip(cuts, [*cuts[1:], len(counts)], strict=True):
        if high > low:
            other = ids[1][_runs(first[low:high], counts[low:high])]
            found.append(_sums(np.repeat(doc[groups[0][low:high]] << 2 * _BITS | ids[0][low:high] << _BITS, counts[low:high]) | other))
    return _joined(found)


def _joined(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several results of ``_sums`` as one."""
    if len(found) == 1:
        return found[0]
    keys, values = (np.concatenate([np.empty(0, np.int64), *(f[i] for f in found)]) for i in (0, 1))
    return _sums(keys, values)


def _written(table: PieceTable, doc: np.ndarray, groups: tuple, ids: tuple, n_docs: int) -> tuple[bytes, np.ndarray]:
    """The groups as text, ``a1,a2|b1;...``, and where each document's part ends; every part ends in ``;``."""
    numbers, lengths = table.written
    after = [np.cumsum(np.bincount(g, minlength=len(doc))) for g in groups]
    before_b = np.concatenate([[0], after[1]])
    signs, sizes = np.zeros((len(ids[0]) + len(ids[1]), 8), np.uint8), np.zeros(n_docs)
    for side, (group, own) in enumerate(zip(groups, ids, strict=True)):
        place = np.arange(len(own)) + (after[0][group] if side else before_b[group])
        last = np.diff(group, append=-1) != 0
        signs[place, :7] = numbers[own].view(np.uint8).reshape(-1, 7)
        signs[place, 7] = np.where(last, ord("|;"[side]), ord(","))
        sizes += np.bincount(doc[group], weights=lengths[own] + 1, minlength=n_docs)
    signs = signs.reshape(-1)
    return signs[signs != 0].tobytes(), np.cumsum(sizes).astype(np.int64)


@functools.lru_cache(maxsize=1)
def shared_table(a: str, b: bytes) -> PieceTable:
    """One table per Python worker, so later tasks find the pieces of earlier ones."""
    return PieceTable(a, b)


def _spans(text: str) -> Iterator[str]:
    """The text in spans of about a million characters that tokens never cross."""
    at = 0
    while cut := _CUT.search(text, at + _SPAN):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


class _Batch:
    """Sums over the spans of a few documents."""

    def __init__(self, table: PieceTable, size: int) -> None:
        self.table, self.size = table, size
        self.totals = np.zeros((size, 4), np.int64)
        self.right = np.ones(size, bool)
        self.digests = [hashlib.sha256() for _ in range(size)]
        self.rest: list[bytes] = [b""] * size
        self.links: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, docs: list[int], spans: list[str]) -> None:
        """Align one span of each of the given documents."""
        split = [_CUT.split(s) for s in spans]
        rows = self.table.rows([p for pieces in split for p in pieces])
        doc = np.repeat(np.array(docs, np.int64), [len(pieces) for pieces in split])
        right = np.frombuffer(self.table.right, np.int8)[rows] > 0
        np.logical_and.at(self.right, doc, right)
        rows, doc = rows[self.right[doc]], doc[self.right[doc]]
        if not len(rows):
            return
        a, b = (_tokens(self.table, side, rows, doc) for side in (0, 1))
        groups, ids = _groups(a, b), (a["id"].to_numpy(), b["id"].to_numpy())
        of_group = a["doc"].to_numpy()[np.flatnonzero(np.diff(groups[0], prepend=-1))]
        sizes = [np.bincount(g) for g in groups]
        self.totals += np.column_stack([
            np.bincount(a["doc"], minlength=self.size), np.bincount(b["doc"], minlength=self.size), np.bincount(of_group, minlength=self.size),
            np.bincount(of_group, weights=sizes[0] * sizes[1], minlength=self.size).astype(np.int64),
        ])
        text, ends = _written(self.table, of_group, groups, ids, self.size)
        for d in docs:
            if part := text[ends[d - 1] if d else 0 : ends[d]]:
                self.digests[d].update(self.rest[d] + part[:-1])
                self.rest[d] = b";"
        self.links.append(_linked(of_group, groups, ids))

    def result(self, rows: np.ndarray, doc_ids: pa.Array) -> pa.RecordBatch:
        self.totals[~self.right] = 0
        links, times = _joined(self.links)
        kept = self.right[links >> 2 * _BITS]
        links, times = links[kept], times[kept]
        doc, pairs = links >> 2 * _BITS, links & ((1 << 2 * _BITS) - 1)
        offsets = pa.array(np.searchsorted(doc, np.arange(self.size + 1)), pa.int32())
        hashes = [d.hexdigest() if n else "" for d, n in zip(self.digests, self.totals[:, 0], strict=True)]
        return pa.record_batch(
            [pa.array(rows), doc_ids, *(pa.array(c) for c in self.totals.T), pa.array(hashes, pa.string()),
             pa.ListArray.from_arrays(offsets, pa.array(pairs)), pa.ListArray.from_arrays(offsets, pa.array(times))],
            names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
        )


def _aligned(table: PieceTable, raw: list[bytes]) -> _Batch:
    """Align whole texts, several short ones or one span of a long one at a time."""
    batch, docs, spans, held = _Batch(table, len(raw)), [], [], 0

    def flush() -> None:
        nonlocal held
        if docs:
            batch.add(docs, spans)
        docs.clear(), spans.clear()
        held = 0

    for doc, value in enumerate(raw):
        try:
            text = value.decode()
        except UnicodeDecodeError:
            text = ""
        batch.right[doc] = text != ""
        for span in _spans(text) if text else ():
            if held + len(span) > _SPAN or doc in docs[-1:]:
                flush()
            docs.append(doc)
            spans.append(span)
            held += len(span)
    flush()
    return batch


def align_documents(docs: DataFrame, path: str, *, a: str | None = None, b: str | None = None) -> DataFrame:
    """Align the two tokenizers over every text and store the result under ``path``.

    ``a`` is a tokenizers JSON file and ``b`` a sentencepiece model, by default
    those in TOKENIZER_DIR; they are read on the driver. One row per document:
    row (a number of its own), doc_id, n_a, n_b, n_groups, n_links,
    groups_sha256, and the distinct linked pairs of ids with their number of
    links. Texts that are null, empty or spelled otherwise by a tokenizer have
    no tokens: zeros and an empty hash.
    """
    with open(_folder(a, "byte_bpe_50k.json"), encoding="utf-8") as file_a, open(_folder(b, "piece_bpe_32k.model"), "rb") as file_b:
        models = docs.sparkSession.sparkContext.broadcast((file_a.read(), file_b.read()))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table, row = shared_table(*models.value), TaskContext.get().partitionId() << 40
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                numbers = np.arange(row, row + batch.num_rows)
                row += batch.num_rows
                yield _aligned(table, list(texts(batch))).result(numbers, batch.column(0))

    map_documents(docs, work, _STORED).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _look_up(links: DataFrame, frequent: pd.DataFrame) -> DataFrame:
    """Per document the sums over links of frequent pairs, and its other pairs with their number of links."""
    ordered = frequent.sort_values("pair")
    shared = links.sparkSession.sparkContext.broadcast(tuple(ordered[c].to_numpy(np.int64) for c in ("pair", "docs", "best")))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = shared.value
        for batch in batches:
            offsets = batch.column("pairs").offsets.to_numpy()
            doc = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            own, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            sums = [
                np.bincount(doc[known], weights=(x[at[known]] * times[known]), minlength=batch.num_rows).astype(np.int64) for x in (best, docs)
            ]
            left = pa.array(np.searchsorted(doc[~known], np.arange(batch.num_rows + 1)), pa.int32())
            rest = [pa.ListArray.from_arrays(left, pa.array(x[~known])) for x in (own, times)]
            yield pa.record_batch([batch.column("row"), *map(pa.array, sums), *rest], names=["row", "n_best", "count_sum", "pairs", "times"])

    return links.mapInArrow(work, "row long, n_best long, count_sum long, pairs array<long>, times array<long>")


def align_tokenizers(
    docs: DataFrame, *, a: str | None = None, b: str | None = None, frequent: int = 1_000_000, path: str | None = None
) -> DataFrame:
    """Per document how its tokens align, and how usual its links are in the corpus.

    Beside the columns of ``align_documents``: n_best, the links whose pair of
    ids stands in more documents than any other pair of its A id (ties
    included), and count_sum, the sum over links of the documents that hold
    their pair. Repeated rows and rows without an id are documents of their
    own. At most ``frequent`` pairs are shared with the tasks.
    """
    spark = docs.sparkSession
    path = path or run_dir(spark, "alignment")
    aligned = align_documents(docs, f"{path}/documents", a=a, b=b)
    id_a = F.shiftright("pair", _BITS)
    aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts").withColumn("a", id_a)
    # One row per id of the A vocabulary, however large the corpus is.
    top = F.broadcast(counts.groupBy("a").agg(F.max("docs").alias("top")))
    # Classes of similar frequency: a few hundred at most.
    level = F.floor(F.log2("docs") * 8)
    pairs = counts.join(top, "a").select("pair", "docs", (F.col("docs") == F.col("top")).cast("long").alias("best"), level.alias("level"))
    lowest, held, rare = 0, 0, 0
    for size in sorted(pairs.groupBy("level").count().collect(), reverse=True):
        held += size["count"]
        if held > frequent:
            lowest, rare = size["level"] + 1, 1
            break
    known = pairs.where(F.col("level") >= lowest).select("pair", "docs", "best").toPandas()
    sums = _look_up(aligned.select("row", "pairs", "times"), known)
    if rare:
        sums.write.parquet(f"{path}/sums")
        sums = spark.read.parquet(f"{path}/sums")
        links = sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", F.col("l.pairs").alias("pair"), "l.times")
        others = links.join(pairs.where(F.col("level") < lowest), "pair").select(
            "row", (F.col("best") * F.col("times")).alias("n_best"), (F.col("docs") * F.col("times")).alias("count_sum")
        )
        sums = sums.select("row", "n_best", "count_sum").union(others).groupBy("row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
        )
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.drop("pairs", "times").join(sums.select("row", "n_best", "count_sum"), "row").select(columns)
