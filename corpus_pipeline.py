"""From raw documents to training-order token shards, in five stages.

Each stage takes (spark, docs, sf_dir), works on all documents that the one
before it kept, and returns a DataFrame; ``run`` writes each result as Parquet
in the shared folder and reads it again, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.llm import decontaminate, mixing, quality, simhash, token_shards
from rillet.session import run_dir
from rillet.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, scores at 0.3 or more."""
    return quality.keep_quality(docs, quality.fit_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents in the mix: each source near its target, a document up to three times."""
    return mixing.apply_mix(docs)


def to_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids written in training order; returns where each sequence stands."""
    return token_shards.shard_index(spark, token_shards.write_shards(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix),
    ("token_shards", to_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the result is the index of the token shards."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
