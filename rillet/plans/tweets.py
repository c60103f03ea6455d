"""Message jobs over the ``tweets`` table (arrival order, re-deliveries included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import influence, topics
from rillet.operators import tweets as tw
from rillet.session import run_dir, unique_name
from rillet.sources.catalog import create_database
from rillet.sources.tables import read_table


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def tweet_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None, db: str | None = None,
                table: str = "messages") -> DataFrame:
    """Store one row per message id as the catalog table ``db.table`` and return the table.

    The table is Parquet, owned by the catalog, in a database located under
    ``out_dir``.
    """
    target = out_dir or run_dir(spark, "tweet_dedup")
    db = db or unique_name("messages_db")
    create_database(spark, db, f"{target}/warehouse")
    tw.dedup_messages(tweets(spark, data_dir)).write.mode("errorifexists").format("parquet").saveAsTable(
        f"{db}.{table}"
    )
    return spark.table(f"{db}.{table}")


def mention_count(spark: SparkSession, data_dir: str, tags: list[str] | None = None) -> DataFrame:
    return tw.mention_count(tweets(spark, data_dir), tags)


def player_mentions(spark: SparkSession, data_dir: str, tags: list[str] | None = None) -> DataFrame:
    return tw.player_mentions(tweets(spark, data_dir), tags)


def hourly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tw.hourly_mentions(tweets(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tw.approx_top_hashtags(tweets(spark, data_dir))


def player_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.player_pairs(tweets(spark, data_dir))


def player_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.player_conversations(tweets(spark, data_dir))


def message_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word index of the messages to ``<out>/index`` and return it."""
    path = f"{out_dir or run_dir(spark, 'message_search_index')}/index"
    topics.write_search_index(tweets(spark, data_dir), path)
    return spark.read.parquet(path)


def influential_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with the answers they drew and their influence."""
    return influence.influential_handles(tweets(spark, data_dir))
