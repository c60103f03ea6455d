"""Helpers for per-document work in Arrow batches: word tables and column access."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class WordTable(dict):
    """Maps each word to a row of numpy columns, computed once per distinct word.

    ``describe(word)`` gives one value per column. The table forgets its words
    once it holds more than ``limit`` of them, so its memory stays bounded
    however large the vocabulary of a partition is.
    """

    def __init__(self, describe: Callable, dtypes: Sequence, limit: int = 300_000) -> None:
        super().__init__()
        self.describe, self.limit = describe, limit
        self.columns = [np.zeros(1024, dtype) for dtype in dtypes]

    def __missing__(self, word) -> int:
        row = len(self)
        if row == len(self.columns[0]):
            self.columns = [np.concatenate([c, np.zeros_like(c)]) for c in self.columns]
        for column, value in zip(self.columns, self.describe(word), strict=True):
            column[row] = value
        self[word] = row
        return row

    def rows(self, words: list) -> np.ndarray:
        """The row of each word, in order."""
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def texts(batch: pa.RecordBatch, column: int = 1) -> Iterator[bytes]:
    """The UTF-8 bytes of a text column; a null text counts as empty."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""


def map_documents(docs: DataFrame, work: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``work`` over Arrow batches of (doc_id, text); other columns are not read."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, schema)


def row_key() -> Column:
    """A key that tells rows of (doc_id, text) apart, also where ids repeat or are missing; only equal rows share it."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), F.coalesce(F.col("text").cast("string"), F.lit("")))
