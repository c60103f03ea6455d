"""Streaming price ingestion and continuously maintained stock ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rillet.functions import dividend_rating, price_rating, year_of
from rillet.operators.ratings import finish_rating_table
from rillet.session import run_dir
from rillet.sources.delimited import PRICE_LAYOUT, classify_lines
from rillet.sources.tables import table_path
from rillet.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    compact_if_due,
    latest,
    read_stream,
    run_update,
    start,
)

KEYS = ["stock_symbol", "year"]


def ingest_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Write one micro-batch of distinct lines, parsed, as loaded or, with a reason, as quarantine.

    Both go in one write to ``lines/batch=<id>/status=...`` with overwrite, so
    a replayed batch replaces its own files.
    """
    status = F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantine"))
    classified = classify_lines(batch, PRICE_LAYOUT).withColumn("status", status)
    classified.write.mode("overwrite").partitionBy("status").parquet(f"{target}/lines/batch={batch_id}")


def streaming_price_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           source: str | None = None,
                           max_files: int | None = DEFAULT_FILES_PER_BATCH,
                           state_partitions: int | None = None) -> DataFrame:
    """Load price file lines as they land: each distinct (file, line) once, rejects to quarantine.

    A re-delivered file adds nothing because lines are de-duplicated on
    (source_file, line_no) with state kept across batches. Returns the loaded
    price table (source_file, line_no and the nine price columns).
    """
    target = out_dir or run_dir(spark, "streaming_price_ingest")
    path = source or table_path(data_dir, "price_lines")
    lines = read_stream(spark, path, spark.read.parquet(path).schema, max_files)
    distinct = lines.dropDuplicates(["source_file", "line_no"])
    writer = (
        distinct.writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, target))
        .option("checkpointLocation", f"{target}/checkpoint")
    )
    start(writer, spark, available_now=True, state_partitions=state_partitions)
    schema = (
        "source_file STRING, line_no BIGINT, xchange STRING, stock_symbol STRING, trade_date STRING, "
        "opening_price FLOAT, high_price FLOAT, low_price FLOAT, closing_price FLOAT, stock_volume BIGINT, "
        "adjusted_close FLOAT"
    )
    try:
        stored = spark.read.schema(schema + ", batch BIGINT, status STRING").parquet(f"{target}/lines")
        return stored.where(F.col("status") == "loaded").drop("batch", "status")
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def _side_rows(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    p = prices.select(
        "stock_symbol", year_of(prices, "trade_date").alias("year"),
        F.col("closing_price").alias("close"), F.lit(None).cast("float").alias("dividend"),
        F.lit(True).alias("is_price"),
    )
    d = dividends.select(
        "stock_symbol", year_of(dividends, "div_date").alias("year"),
        F.lit(None).cast("float").alias("close"), F.col("dividend"), F.lit(False).alias("is_price"),
    )
    return p.unionByName(d)


def running_yearly_totals(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Per (symbol, year), the mergeable state of both ratings from one aggregation of both streams."""
    return _side_rows(prices, dividends).groupBy(*KEYS).agg(
        F.count(F.when(F.col("is_price"), F.lit(1))).alias("price_rows"),
        F.count(F.when(~F.col("is_price"), F.lit(1))).alias("dividend_rows"),
        F.max("close").alias("hi"),
        F.min("close").alias("lo"),
        F.sum(F.col("close").cast("double")).alias("close_total"),
        F.count("close").alias("closes"),
        F.sum(F.col("dividend").cast("double")).alias("final_dividend"),
    )


def ratings_from_totals(totals: DataFrame) -> DataFrame:
    """The rating rows of per-(symbol, year) totals, with the full-outer-join row shape.

    A stock-year with both sides and non-null keys gives one row; otherwise
    each present side gives its own row, as unmatched join rows would.
    """
    mean = F.col("close_total") / F.col("closes")
    variance = (F.col("hi") - F.col("lo")).cast("float")
    per_variance = F.when(mean != F.lit(0.0), variance.cast("double") / mean * F.lit(100.0))
    prating, drating = price_rating(per_variance), dividend_rating(F.col("final_dividend"))
    has_p, has_d = F.col("price_rows") > 0, F.col("dividend_rows") > 0
    matched = has_p & has_d & F.col("stock_symbol").isNotNull() & F.col("year").isNotNull()

    def row(p: Column, d: Column) -> Column:
        return F.struct(p.cast("int").alias("prating"), d.cast("int").alias("drating"))

    none = F.lit(None)
    rows = F.filter(
        F.array(
            F.when(matched, row(prating, drating)),
            F.when(~matched & has_p, row(prating, none)),
            F.when(~matched & has_d, row(none, drating)),
        ),
        lambda r: r.isNotNull(),
    )
    exploded = totals.select(*KEYS, F.explode(rows).alias("_r"))
    return finish_rating_table(exploded.select(*KEYS, "_r.prating", "_r.drating"))


def streaming_stock_rating(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           price_source: str | None = None, dividend_source: str | None = None,
                           max_files: int | None = DEFAULT_FILES_PER_BATCH,
                           state_partitions: int | None = None) -> DataFrame:
    """Keep yearly ratings current while price and dividend rows stream in; return the ratings."""
    target = out_dir or run_dir(spark, "streaming_stock_rating")
    p_path = price_source or table_path(data_dir, "daily_price")
    d_path = dividend_source or table_path(data_dir, "dividends")
    prices = read_stream(spark, p_path, spark.read.parquet(p_path).schema, max_files)
    dividends = read_stream(spark, d_path, spark.read.parquet(d_path).schema, max_files)
    totals = running_yearly_totals(prices, dividends)
    run_update(totals, f"{target}/changes", f"{target}/checkpoint",
               state_partitions=state_partitions)
    compact_if_due(spark, f"{target}/changes", KEYS, totals.schema)
    return ratings_from_totals(latest(spark, f"{target}/changes", KEYS, totals.schema))
