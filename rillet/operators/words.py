"""Token counting over text lines.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed, compared exactly (case, punctuation and
Unicode form matter). Counting is a plain keyed aggregation: partial counts
per task before the shuffle keep frequent words from piling up on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from rillet.functions import tokens


def tokenize(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per token occurrence: pos (1-based within its line) and word."""
    return lines.select(F.posexplode(tokens(F.col(column))).alias("_pos", "word")).select(
        (F.col("_pos") + 1).cast("int").alias("pos"), "word"
    )


def words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per token occurrence: word."""
    return lines.select(F.explode(tokens(F.col(column))).alias("word"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """(word, count) for every distinct token."""
    return words(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 100, column: str = "value") -> DataFrame:
    """The k most frequent tokens: rank, word, count; ties broken by the word's UTF-8 bytes.

    Planned as a top-k: each task keeps its best k rows, so only k rows per
    task reach the final ranking.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    best = word_count(lines, column).orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count"
    )


def word_totals(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row: lines read, token occurrences and distinct tokens, from a single scan.

    Each line contributes one marker row (its first token, or a null word when
    it has none), so the line count survives the per-word aggregation.
    """
    exploded = lines.select(F.posexplode_outer(tokens(F.col(column))).alias("_pos", "word"))
    per_word = exploded.groupBy("word").agg(
        F.count("word").alias("_occurrences"),
        F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), F.lit(1))).alias("_lines"),
    )
    return per_word.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_occurrences"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count("word").alias("distinct_words"),
    )


def approx_distinct_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row: the number of distinct tokens, counted exactly (each task drops its own repeats first)."""
    return words(lines, column).select("word").distinct().agg(F.count("word").cast("double").alias("distinct_words_estimate"))
