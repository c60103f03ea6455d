"""Round trips through the text readers and writers.

Each job writes a result of the given tables with one of the library's text
sinks into a fresh folder of the checkpoint root, reads the folder back and
returns what it read, so the returned rows show exactly what the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.operators import ratings as rt
from rillet.operators import scores as sc
from rillet.operators import words as wd
from rillet.plans.stock import dividends, prices, rating_table
from rillet.session import run_dir
from rillet.sources.catalog import RATING_TABLE_SCHEMA
from rillet.sources.sinks import (
    TSV_OPTIONS,
    read_tsv,
    write_band_partitioned,
    write_sorted_tsv,
    write_tsv,
)
from rillet.sources.tables import read_table


def text_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the text lines as a plain text file folder and read it back, one row per line.

    Lines are separated by a line feed only, so carriage returns inside a
    line survive the trip.
    """
    target = out_dir or run_dir(spark, "text_scan")
    read_table(spark, data_dir, "text_lines").select("value").write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(target)
    return spark.read.option("lineSep", "\n").text(target)


def tsv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rating table as headerless tab-separated text and read it back with its schema.

    Null is written as an empty field, so empty fields read back as null.
    """
    target = out_dir or run_dir(spark, "tsv_sink")
    write_tsv(rating_table(spark, data_dir), target)
    return read_tsv(spark, target, RATING_TABLE_SCHEMA)


def keyvalue_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write token counts as key<TAB>value lines with a success marker; read them back as (key, value)."""
    target = out_dir or run_dir(spark, "keyvalue_sink")
    counts = wd.word_count(read_table(spark, data_dir, "text_lines"))
    write_tsv(counts.select(F.col("word").alias("key"), F.col("count").alias("value")), target)
    return read_tsv(spark, target, "key STRING, value BIGINT")


def sharded_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None, files: int = 2) -> DataFrame:
    """Spread the per-gender means over ``files`` range-partitioned files and read them back.

    Returns (shard, gender, avg_score), where shard is the 0-based number of
    the file holding the row; every gender is in exactly one shard and the
    shards are ordered by gender.
    """
    target = out_dir or run_dir(spark, "sharded_sink")
    means = sc.avg_score_by_gender(read_table(spark, data_dir, "score_lines"))
    write_sorted_tsv(means, target, ["gender"], files=files)
    rows = read_tsv(spark, target, "gender STRING, avg_score FLOAT").withColumn("_file", F.input_file_name())
    shard = F.regexp_extract(F.col("_file"), "part-([0-9]+)", 1).cast("int")
    return rows.select(shard.alias("shard"), "gender", "avg_score")


def band_partitioned_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-(band, gender) means into one ``band=N`` folder per band and read them back."""
    target = out_dir or run_dir(spark, "band_partitioned_sink")
    means = sc.avg_score_by_band_struct(read_table(spark, data_dir, "score_lines"))
    write_band_partitioned(means, target, "band", ["gender"])
    opts = dict(TSV_OPTIONS)
    opts.pop("emptyValue")
    return spark.read.schema("gender STRING, avg_score FLOAT, band INT").options(**opts).csv(target).select(
        "band", "gender", "avg_score"
    )


def sorted_output(spark: SparkSession, data_dir: str, out_dir: str | None = None, files: int | None = None) -> DataFrame:
    """Write the token counts in total order of the word's bytes, over ``files`` range-partitioned files, and read them back.

    By default there are as many files as shuffle partitions.
    """
    target = out_dir or run_dir(spark, "sorted_output")
    counts = wd.word_count(read_table(spark, data_dir, "text_lines"))
    write_sorted_tsv(counts, target, ["word"], files=files or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_tsv(spark, target, "word STRING, count BIGINT")


def merge_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matched rating rows with each key taken from whichever side has it; year still text."""
    price_side = rt.price_ratings(prices(spark, data_dir))
    dividend_side = rt.dividend_ratings(dividends(spark, data_dir))
    joined = rt.rating_full_join(price_side, dividend_side)
    return rt.merge_join_keys(joined)
