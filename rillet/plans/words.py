"""Text jobs over the ``text_lines`` table (one line of free text per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import words as wd
from rillet.session import checkpoint_root, run_dir
from rillet.sources.sinks import write_sorted_tsv
from rillet.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               files: int | None = None) -> DataFrame:
    """Count every token and publish word<TAB>count files, each sorted by the word's bytes.

    With ``files=1`` the order is total; by default every output partition of
    the aggregation becomes one sorted file. Fails if ``out_dir`` exists.
    """
    target = out_dir or run_dir(spark, "word_count")
    checkpoint_root(spark)
    counts = wd.word_count(text_lines(spark, data_dir)).checkpoint(eager=True)
    write_sorted_tsv(counts, target, ["word"], files=files)
    return counts


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.tokenize(text_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return wd.top_words(text_lines(spark, data_dir), k)


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.word_totals(text_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.approx_distinct_words(text_lines(spark, data_dir))
