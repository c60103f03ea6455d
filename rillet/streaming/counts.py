"""Running counts over streams of text lines and score lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.functions import single_precision_mean
from rillet.operators import scores as sc
from rillet.operators import words as wd
from rillet.session import run_dir
from rillet.sources.tables import table_path
from rillet.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    compact_if_due,
    latest,
    read_stream,
    run_update,
)


def running_word_count(lines: DataFrame) -> DataFrame:
    """Streaming (word, count): the same tokens and counts as the batch word count."""
    return wd.word_count(lines)


def running_gender_totals(lines: DataFrame) -> DataFrame:
    """Streaming (gender, total, n) over the lines the per-gender average counts."""
    return sc.parse_score(lines).groupBy("gender").agg(
        F.sum("score").alias("total"), F.count(F.lit(1)).alias("n")
    )


def streaming_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source: str | None = None,
                         max_files: int | None = DEFAULT_FILES_PER_BATCH,
                         state_partitions: int | None = None) -> DataFrame:
    """Keep token counts current over arriving text lines; return the counts so far.

    Each micro-batch's changed counts go to ``<out>/changes``; offsets and
    the count state live in ``<out>/checkpoint``, so calling again with the
    same ``out_dir`` resumes after the last processed file.
    """
    target = out_dir or run_dir(spark, "streaming_word_count")
    path = source or table_path(data_dir, "text_lines")
    schema = spark.read.parquet(path).schema
    counts = running_word_count(read_stream(spark, path, schema, max_files))
    run_update(counts, f"{target}/changes", f"{target}/checkpoint",
               state_partitions=state_partitions)
    compact_if_due(spark, f"{target}/changes", ["word"], counts.schema)
    return latest(spark, f"{target}/changes", ["word"], counts.schema)


def streaming_avg_score_by_gender(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  source: str | None = None,
                                  max_files: int | None = DEFAULT_FILES_PER_BATCH,
                                  state_partitions: int | None = None) -> DataFrame:
    """Keep score sum and count per gender current over arriving score lines; return the averages."""
    target = out_dir or run_dir(spark, "streaming_avg_score_by_gender")
    path = source or table_path(data_dir, "score_lines")
    schema = spark.read.parquet(path).schema
    totals = running_gender_totals(read_stream(spark, path, schema, max_files))
    run_update(totals, f"{target}/changes", f"{target}/checkpoint",
               state_partitions=state_partitions)
    compact_if_due(spark, f"{target}/changes", ["gender"], totals.schema)
    current = latest(spark, f"{target}/changes", ["gender"], totals.schema)
    return current.select("gender", single_precision_mean(F.col("total"), F.col("n")).alias("avg_score"))
