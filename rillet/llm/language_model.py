"""Scoring documents with a language model learnt from the corpus.

Words and subwords are counted over all training documents; a small causal
attention model over subword ids is trained on all of them, by tasks whose
weights are averaged. A word's probability is a fixed mixture of its share of the corpus and of the model's prediction in
context, so frequent words profit from the whole corpus and unseen words still
get a sensible score. The model sees a text as its lower-case words.
"""

from __future__ import annotations

import copy
import functools
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .attention import Attention, windows
from .token_shards import PieceEncoder, read_ranks
from .words import map_documents, texts

_END, _RARE, _FIRST = 1, 2, 3
_STOP = b"\n"  # stands for the end of a text among its words, which hold no white space
_COMMON = 2**19


def word_counts(docs: DataFrame) -> DataFrame:
    """(hash, n, word): how often each lower-case word occurs in all of ``docs``, by its XXH64 hash."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(words: Counter) -> pa.RecordBatch:
            keys = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words)).view(np.int64)
            return pa.record_batch([pa.array(keys), pa.array(list(words.values()), pa.int64()), pa.array(list(words), pa.binary())], names=["hash", "n", "word"])

        words: Counter = Counter()
        for batch in batches:
            for text in texts(batch):
                words.update(text.lower().split())
                if len(words) > 500_000:
                    yield counted(words)
                    words = Counter()
        yield counted(words)

    return map_documents(docs, work, "hash long, n long, word binary").groupBy("hash").agg(F.sum("n").alias("n"), F.first("word").alias("word"))


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The attention model with its vocabulary, and the corpus counts it is mixed with."""

    network: Attention
    ids: np.ndarray  # the network's id of every subword
    rare: np.ndarray  # log share of a subword among those that the network sees as one
    spaced: np.ndarray  # whether a subword starts with a space
    ranks: bytes
    common: dict[int, int]  # count by hash of the words that make up over 1 / _COMMON of the corpus
    tokens: int
    documents: int
    prior: float


class _Subwords(dict):
    """Rows of words: where their ids stand in ``flat``, how many, hash, count if common, else -1, and rare share.

    The new words of many texts are encoded together. The table forgets its words
    once it holds more than ``limit`` of them. Row 0 is the end of a text.
    """

    def __init__(self, model: LanguageModel, limit: int = 600_000) -> None:
        super().__init__()
        self.model, self.encode, self.limit = model, shared_pieces(model.ranks).encode_to_numpy, limit
        self.flat, self.used = np.zeros(1 << 20, np.int32), 0
        self.columns = [np.zeros(1 << 16, kind) for kind in (np.int64, np.int64, np.int64, np.int64, np.float64)]
        self._start()

    def _start(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self[_STOP], self.flat[0], self.used = 0, _END, 1
        for column, value in zip(self.columns, (0, 1, 0, self.model.documents, 0.0), strict=True):
            column[0] = value

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        row = self[word] = len(self)
        return row

    def _add(self, words: list[bytes]) -> None:
        """Fill the last rows, which belong to these words."""
        pieces = self.encode(" " + b" ".join(words).decode("utf-8", "replace")).astype(np.int64)
        first = np.flatnonzero(self.model.spaced[pieces])
        if len(first) != len(words):  # odd white space inside words can blur where they start
            each = [self.encode(" " + w.decode("utf-8", "replace")) for w in words]
            pieces, first = np.concatenate(each).astype(np.int64), np.cumsum([0, *map(len, each[:-1])])
        at, end = len(self) - len(words), len(self)
        while end > len(self.columns[0]):
            self.columns = [np.concatenate([c, np.zeros_like(c)]) for c in self.columns]
        while self.used + len(pieces) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used : self.used + len(pieces)] = self.model.ids[pieces]
        keys = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words)).view(np.int64)
        common = self.model.common
        values = (first + self.used, np.diff(first, append=len(pieces)), keys, [common.get(k, -1) for k in keys.tolist()], np.add.reduceat(self.model.rare[pieces], first))
        for column, value in zip(self.columns, values, strict=True):
            column[at:end] = value
        self.used += len(pieces)

    def rows(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self._start()
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            self._add(self.new)
            self.new = []
        return found

    def of(self, lines: list[bytes]) -> tuple[np.ndarray, ...]:
        """All texts in a row, each with its end as a last word: the words per text, the ids, and the words' number of ids, hashes, counts and rare shares."""
        words, sizes = [], np.zeros(len(lines), np.int64)
        for i, line in enumerate(lines):
            before = len(words)
            words += line.lower().split()
            words.append(_STOP)
            sizes[i] = len(words) - before
        rows = self.rows(words)
        start, length, key, count, rare = (c.take(rows) for c in self.columns)
        start -= np.cumsum(length) - length
        ids = np.repeat(start, length)
        ids += np.arange(len(ids))
        return sizes, self.flat.take(ids), length, key, count, rare

    def ids(self, lines: list[bytes]) -> list[np.ndarray]:
        """The ids of each text with the end id."""
        sizes, ids, length, *_ = self.of(lines)
        return _cut(ids, np.add.reduceat(length, np.cumsum(sizes) - sizes)) if lines else []


def _cut(row: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum(sizes).tolist()
    return [row[a:b] for a, b in zip([0, *ends], ends)]


def _portions(batches: Iterable[pa.RecordBatch], size: int = 1_000_000) -> Iterator[list[bytes]]:
    """The texts of all batches in portions of about ``size`` bytes."""
    held, used = [], 0
    for batch in batches:
        for text in texts(batch):
            held.append(text)
            used += len(text)
            if used > size:
                yield held
                held, used = [], 0
    if held:
        yield held


@functools.lru_cache(maxsize=1)
def shared_subwords(model: LanguageModel) -> _Subwords:
    """One word table per Python worker, so later tasks find the words of earlier ones."""
    return _Subwords(model)


@functools.lru_cache(maxsize=1)
def shared_pieces(ranks: bytes):
    """One encoding per Python process."""
    return PieceEncoder(ranks).encoding


def subword_counts(counts: DataFrame, ranks: bytes) -> np.ndarray:
    """How often each subword occurs in the texts behind ``counts``; every distinct word is encoded once."""
    shared = counts.sparkSession.sparkContext.broadcast(ranks)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = shared_pieces(shared.value)
        seen = np.zeros(encoding.max_token_value + 1, np.int64)
        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                for piece in encoding.encode_ordinary(" " + word.decode("utf-8", "replace")):
                    seen[piece] += n
        found = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(found), pa.array(seen[found])], names=["id", "n"])

    seen = np.zeros(shared_pieces(ranks).max_token_value + 1, np.int64)
    for row in counts.select("word", "n").mapInArrow(work, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        seen[row["id"]] = row["n"]
    return seen


def _first_training(docs: DataFrame, model: LanguageModel, steps: int) -> Attention:
    """The network after ``steps`` steps on the texts of ``docs``, by one task: the common start of all others."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, table = copy.deepcopy(shared.value.network), shared_subwords(shared.value)
        lines = [ids for portion in _portions(batches) for ids in table.ids(portion)]
        if lines:
            own.train(*windows(lines, _END)[:3], steps)
            yield _weights(own, 1)

    return _mean_network(map_documents(docs.coalesce(1), work, _WEIGHTS), model.network)


def _trained_on_all(docs: DataFrame, model: LanguageModel) -> Attention:
    """Every task trains a copy of the network on all texts of its part of ``docs``; returns their mean by windows seen."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, table = copy.deepcopy(shared.value.network), shared_subwords(shared.value)

        def portions() -> Iterator[list[np.ndarray]]:
            lines, size = [], 0
            for held in _portions(batches):
                for ids in table.ids(held):
                    lines.append(ids)
                    size += len(ids)
                    if size > 500_000:
                        yield lines
                        lines, size = [], 0
            yield lines

        seen = own.train_on_all(portions(), _END)
        if seen:
            yield _weights(own, seen)

    return _mean_network(map_documents(docs, work, _WEIGHTS), model.network)


_WEIGHTS = "seen long, weights array<float>"


def _weights(network: Attention, seen: int) -> pa.RecordBatch:
    weights = np.concatenate([w.ravel() for w in network.w.values()]).astype(np.float32)
    return pa.record_batch([pa.array([seen], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(weights)], pa.int32()), pa.array(weights))], names=["seen", "weights"])


def _mean_network(copies: DataFrame, network: Attention) -> Attention:
    """``network`` with the mean weights of its trained copies; unchanged where there are none."""
    each = copies.select("seen", F.posexplode("weights").alias("place", "w"))
    mean = each.groupBy("place").agg((F.sum(F.col("w") * F.col("seen")) / F.sum("seen")).alias("w")).toPandas().sort_values("place")["w"]
    network = copy.deepcopy(network)
    if len(mean):
        cuts = np.cumsum([w.size for w in network.w.values()])[:-1]
        parts = np.split(mean.to_numpy(np.float32), cuts)
        network.w = {k: part.reshape(w.shape) for (k, w), part in zip(network.w.items(), parts, strict=True)}
    return network


def fit_language_model(
    docs: DataFrame, counts: DataFrame, *, ranks: bytes | None = None, first_texts: int = 1200,
    vocabulary: int = 2048, steps: int = 400, prior: float = 0.2, seed: int = 9
) -> LanguageModel:
    """Train on ``docs``, whose words are counted in ``counts``.

    Word and subword counts come from all texts. The network tells the
    ``vocabulary`` most frequent subwords apart; the others share one id and are
    told apart by their frequency. It learns from every text: one task gives it
    a start on about ``first_texts`` of them, then each task trains a copy on all
    texts of its part of ``docs``, and the copies are averaged. No text is
    brought to the driver.
    """
    checkpoint_root(docs.sparkSession)
    ranks = ranks or read_ranks()
    encoding, seen = shared_pieces(ranks), subword_counts(counts, ranks)
    documents, total = docs.count(), counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = np.argsort(-seen, kind="stable")[:vocabulary]
    known = known[seen[known] > 0]
    ids = np.full(len(seen), _RARE, np.int32)
    ids[known] = np.arange(_FIRST, _FIRST + len(known))
    others = ids == _RARE
    rare = np.where(others, np.log((seen + 1) / (seen + 1)[others].sum()), 0.0)
    spaced = np.array([encoding.decode_single_token_bytes(i)[:1] == b" " for i in range(len(seen))], np.bool_)
    often = np.concatenate([[0, documents, seen[others].sum()], seen[known]])
    network = Attention(often, np.concatenate([[False, True, False], spaced[known]]))
    common = counts.where(F.col("n") * _COMMON > total + documents).select("hash", "n").toPandas()
    model = LanguageModel(network, ids, rare, spaced, ranks, dict(zip(common["hash"].tolist(), common["n"].tolist(), strict=True)), total + documents, documents, prior)
    start = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, first_texts / max(documents, 1)) * (1 << 30))
    model = replace(model, network=_first_training(docs.where(start), model, steps))
    return replace(model, network=_trained_on_all(docs, model))


def _score_texts(model: LanguageModel, table: _Subwords, lines: list[bytes]) -> tuple[np.ndarray, ...]:
    """Per text: tokens, common ones known, their log count, the score without rare words' counts, and the number of rare words; then those words."""
    sizes, ids, lengths, key, count, rare = table.of(lines)
    last, first = np.cumsum(sizes) - 1, np.cumsum(lengths) - lengths
    texts_at = last + 1 - sizes
    inputs, targets, blocks, where = windows(_cut(ids, np.add.reduceat(lengths, texts_at)), _END)
    log, start = (x.ravel().take(where) for x in model.network.score(inputs, targets, blocks))
    begin = start.take(first).astype(np.float64)
    # A word ends where another or the end of the text may start.
    after = np.append(begin[1:], 0) + rare
    after[last] = 0
    word = np.add.reduceat(log.astype(np.float64), first) - begin + after
    share = np.maximum(count, 0) / max(model.tokens, 1)
    score = np.log10(model.prior * share + (1 - model.prior) * np.exp(np.maximum(word, -600)))
    score = np.where((share > 0) | (word > -600), score, np.log10(1 - model.prior) + word / np.log(10))
    new = np.flatnonzero(count < 0)
    known, logs, scores = (np.add.reduceat(x, texts_at) for x in ((count > 0).astype(np.int64), np.log10(np.maximum(count, 0) + 1.0), score))
    return sizes, known, logs, scores, np.diff(np.searchsorted(new, np.append(texts_at, len(count)))), key[new], word[new]


def score_documents(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words and one end. base_score is the log10 probability under
    smoothed word counts, score the one under the model. Null and empty texts
    hold the end only. Common words' counts travel with the model, whose size
    is bounded; the others are joined.
    """
    checkpoint_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["row", "doc_id", "n_tokens", "n_known", "counts", "score", "rare", "chance"]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, row = shared_subwords(shared.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            found = [_score_texts(shared.value, table, lines) for lines in _portions([batch])]
            if not found:
                continue
            tokens, known, logs, scores, new, rare, chance = map(np.concatenate, zip(*found, strict=True))
            offsets = pa.array(np.append(0, np.cumsum(new)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (rare, chance.astype(np.float32))]
            yield pa.record_batch([pa.array(np.arange(row, row + len(tokens))), batch.column(0), *map(pa.array, (tokens, known, logs, scores)), *lists], names=names)
            row += len(tokens)

    kinds = ("long", "long", "long", "long", "double", "double", "array<long>", "array<float>")
    scored = map_documents(docs, work, ", ".join(map(" ".join, zip(names, kinds, strict=True)))).checkpoint()
    n, prior = max(model.tokens, 1), model.prior
    chance = F.exp(F.greatest(F.col("w.chance").cast("double"), F.lit(-600.0)))
    gain = F.log10(1 + prior * F.col("n") / n / ((1 - prior) * chance))
    joined = (
        scored.select("row", F.explode(F.arrays_zip("rare", "chance")).alias("w")).withColumn("hash", F.col("w.rare")).join(counts.select("hash", "n"), "hash")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.sum(gain).alias("gain"))
    )
    distinct = counts.count() + (model.documents > 0)
    zero = F.lit(0)
    return scored.join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", zero)).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + F.coalesce("logs", zero) - F.col("n_tokens") * float(np.log10(model.tokens + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("gain", zero)).alias("score"),
    )
