"""Incremental maintenance of a rating table after new price and dividend rows arrive.

The rating table is stored as Parquet partitioned by ``year``. An upsert
recomputes only the stock-years the new rows touch, from the base rows of
those stock-years plus the new rows, and rewrites only the year partitions
that hold them (dynamic partition overwrite). Every other row stays as it
is. Because the recomputation starts from the base rows and not from the
current table, running the same upsert twice leaves the table unchanged.

Null keys: rows whose symbol or year is null never match in the rating join,
but they are still one group per side, so they are matched null-safely when
deciding which stored rows a recomputation replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType

from rillet.functions import year_of, year_text
from rillet.operators import ratings as rt
from rillet.session import checkpoint_root

KEYS = ["stock_symbol", "year"]


def _null_safe(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    cond = (left["stock_symbol"].eqNullSafe(right["_t_symbol"])) & (left["_year_key"].eqNullSafe(right["_t_year"]))
    return left.join(right, cond, how)


def touched_keys(new_prices: DataFrame, new_dividends: DataFrame) -> DataFrame:
    """Distinct (symbol, year text) of the new rows of either side."""
    p = rt.price_year(new_prices).select(*KEYS)
    d = rt.dividend_year(new_dividends).select(*KEYS)
    return p.unionByName(d).distinct().select(
        F.col("stock_symbol").alias("_t_symbol"), F.col("year").alias("_t_year")
    )


def in_years(df: DataFrame, date_col: str, years: list[int | None]) -> Column:
    """A predicate keeping rows whose date falls in one of ``years`` (None: a null date).

    On a DATE column it is a set of date ranges, which Parquet readers use to
    skip row groups and date-partitioned folders; on text dates it compares
    the first four characters.
    """
    known = sorted(y for y in years if y is not None)
    col = F.col(date_col)
    if isinstance(df.schema[date_col].dataType, DateType):
        cond = F.lit(False)
        for y in known:
            if 1 <= y < 9999:
                cond = cond | ((col >= F.lit(dt.date(y, 1, 1))) & (col < F.lit(dt.date(y + 1, 1, 1))))
            else:
                cond = cond | (year_text(col) == F.lit(f"{y:04d}"))
    else:
        cond = year_text(col).isin([f"{y:04d}" for y in known]) if known else F.lit(False)
    if None in years:
        cond = cond | col.isNull()
    return cond


def recompute_touched(base_prices: DataFrame, base_dividends: DataFrame, new_prices: DataFrame,
                      new_dividends: DataFrame, years: list[int | None] | None = None) -> DataFrame:
    """Rating rows of the touched stock-years, from their base rows plus the new rows.

    With ``years`` (the touched years), the base tables are first cut to
    those years by a filter that reaches their scans.
    """
    touched = touched_keys(new_prices, new_dividends)
    cols_p = new_prices.columns
    cols_d = new_dividends.columns
    prices = base_prices.select(*cols_p)
    dividends = base_dividends.select(*cols_d)
    if years is not None:
        prices = prices.where(in_years(prices, "trade_date", years))
        dividends = dividends.where(in_years(dividends, "div_date", years))
    # Every stock of these years is aggregated before the cut to the touched ones: raw rows never
    # leave their task, so a stock with a large share of the trades does not weigh on one task.
    ratings = rt.stock_rating(prices.unionByName(new_prices), dividends.unionByName(new_dividends))
    keys = touched.select("_t_symbol", F.col("_t_year").try_cast("int").alias("_t_year")).distinct()
    return _null_safe(ratings.withColumn("_year_key", F.col("year")), keys, "left_semi").drop("_year_key")


def write_rating_table(ratings: DataFrame, path: str) -> None:
    """Store a rating table as Parquet partitioned by year (fails if ``path`` exists)."""
    ratings.hint("rebalance", "year").write.mode("errorifexists").partitionBy("year").parquet(path)


def read_rating_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("stock_symbol", "year", "prating", "drating")


def upsert_ratings(spark: SparkSession, path: str, base_prices: DataFrame, base_dividends: DataFrame,
                   new_prices: DataFrame, new_dividends: DataFrame) -> None:
    """Replace the rows of the touched stock-years in the table at ``path``; keep all others.

    Only the year partitions containing touched stock-years are read and
    rewritten. The new partition contents are checkpointed before the
    overwrite, since Spark cannot overwrite files it is still reading.
    """
    touched = touched_keys(new_prices, new_dividends).select(
        "_t_symbol", F.col("_t_year").try_cast("int").alias("_t_year")
    )
    # A year is four characters, so at most 10,001 distinct values (null included) come back:
    # a bounded set that becomes a static filter on the stored table and on the base tables.
    years = [r[0] for r in touched.select("_t_year").distinct().collect()]
    recomputed = recompute_touched(base_prices, base_dividends, new_prices, new_dividends, years)
    known = [y for y in years if y is not None]
    in_years = F.col("year").isin(known) if known else F.lit(False)
    if None in years:
        in_years = in_years | F.col("year").isNull()
    current = read_rating_table(spark, path)
    affected = current.where(in_years)
    kept = _null_safe(affected.withColumn("_year_key", F.col("year")), touched, "left_anti").drop("_year_key")
    checkpoint_root(spark)
    rewritten = kept.unionByName(recomputed).checkpoint(eager=True)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rewritten.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
