"""Live message stream: de-duplication and hashtag counts.

A message id seen in any earlier batch adds nothing: the stream is
de-duplicated on ``tweet_id`` with state kept across batches (a state-store
entry per id). Counts then run as update-mode aggregations, so late messages
update the hours they were posted in, however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.functions import hashtags
from rillet.operators.tweets import TWEET_COLUMNS, hour_of
from rillet.session import run_dir
from rillet.sources.tables import table_path
from rillet.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    compact_if_due,
    latest,
    read_stream,
    run_append,
    run_update,
)


def _tags_once(stream: DataFrame, *extra: str) -> DataFrame:
    tags = hashtags(F.col("text")).alias("tags")
    return stream.select("tweet_id", *extra, tags).dropDuplicates(["tweet_id"])


def running_player_mentions(stream: DataFrame) -> DataFrame:
    """Streaming (tag, mentions, messages) over first deliveries of each message."""
    per_message = _tags_once(stream)
    per_tag = per_message.select("tags", F.explode(F.array_distinct("tags")).alias("tag")).select(
        "tag", F.size(F.filter("tags", lambda t: t == F.col("tag"))).alias("occurrences")
    )
    return per_tag.groupBy("tag").agg(
        F.sum("occurrences").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("messages")
    )


def running_hourly_mentions(stream: DataFrame) -> DataFrame:
    """Streaming (hour, tag, mentions) over first deliveries, by UTC posting hour."""
    per_message = _tags_once(stream.withColumn("hour", hour_of(F.col("posted_at"))), "hour")
    return (
        per_message.select("hour", F.explode("tags").alias("tag"))
        .groupBy("hour", "tag")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def _source(spark: SparkSession, data_dir: str, source: str | None, max_files: int | None) -> DataFrame:
    path = source or table_path(data_dir, "tweets")
    return read_stream(spark, path, spark.read.parquet(path).schema, max_files)


def streaming_player_mentions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              source: str | None = None,
                              max_files: int | None = DEFAULT_FILES_PER_BATCH,
                              state_partitions: int | None = None) -> DataFrame:
    """Keep hashtag counts current over the message stream; return the counts so far."""
    target = out_dir or run_dir(spark, "streaming_player_mentions")
    counts = running_player_mentions(_source(spark, data_dir, source, max_files))
    run_update(counts, f"{target}/changes", f"{target}/checkpoint",
               state_partitions=state_partitions)
    compact_if_due(spark, f"{target}/changes", ["tag"], counts.schema)
    return latest(spark, f"{target}/changes", ["tag"], counts.schema)


def streaming_hourly_mentions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              source: str | None = None,
                              max_files: int | None = DEFAULT_FILES_PER_BATCH,
                              state_partitions: int | None = None) -> DataFrame:
    """Keep per-hour hashtag counts current, late messages included; return the counts so far."""
    target = out_dir or run_dir(spark, "streaming_hourly_mentions")
    counts = running_hourly_mentions(_source(spark, data_dir, source, max_files))
    run_update(counts, f"{target}/changes", f"{target}/checkpoint",
               state_partitions=state_partitions)
    compact_if_due(spark, f"{target}/changes", ["hour", "tag"], counts.schema)
    return latest(spark, f"{target}/changes", ["hour", "tag"], counts.schema)


def streaming_tweet_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source: str | None = None,
                          max_files: int | None = DEFAULT_FILES_PER_BATCH,
                          state_partitions: int | None = None) -> DataFrame:
    """Append each message to a Parquet table the first time its id arrives; return the table."""
    target = out_dir or run_dir(spark, "streaming_tweet_dedup")
    first = _source(spark, data_dir, source, max_files).dropDuplicates(["tweet_id"]).select(*TWEET_COLUMNS)
    run_append(first, f"{target}/messages", f"{target}/checkpoint",
               state_partitions=state_partitions)
    return spark.read.parquet(f"{target}/messages")
