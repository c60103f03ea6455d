"""Price files that correct earlier ones: current prices, their whole history, and how late corrections come.

The current prices are stored as one snapshot per batch of files, beside the
lines the batch brought. A line is known by its file and number, so files
applied again add nothing. The history keeps what each day's files said about
a price and until when that was the last word; a batch rewrites only the
months of trading that its lines are about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rillet.functions import clean_line, iso_date, price_rating, split_all
from rillet.session import checkpoint_root
from rillet.sources.delimited import PRICE_LAYOUT, classify_lines

LISTING_DAY = ["xchange", "stock_symbol", "trade_date"]
LINE = ["source_file", "line_no"]
_VALUES = [name for name in PRICE_LAYOUT.names if name not in LISTING_DAY]
_HISTORY = (
    "xchange string, stock_symbol string, trade_date date, opening_price float, high_price float, low_price float, closing_price float, "
    "stock_volume long, adjusted_close float, known_from date, known_until date, batch int, month string"
)


def late_price_corrections(lines: DataFrame) -> DataFrame:
    """(file_day, dated_lines, late_lines, oldest_trade_date) per day in the names of the price files.

    Only lines whose third field is a valid date count; late ones are dated
    before the file's day. A line delivered twice counts once.
    """
    trade_date = iso_date(F.get(split_all(clean_line(F.col("value"))), 2))
    dated = lines.select(*LINE, iso_date(F.substring("source_file", 13, 10)).alias("file_day"), trade_date.alias("trade_date"))
    late = F.col("trade_date") < F.col("file_day")
    return dated.where("file_day is not null and trade_date is not null").distinct().groupBy("file_day").agg(
        F.count(F.lit(1)).alias("dated_lines"), F.count_if(late).alias("late_lines"),
        F.min(F.when(late, F.col("trade_date"))).alias("oldest_trade_date"),
    )


def current_prices(spark: SparkSession, path: str, batch: int) -> DataFrame:
    """The prices after ``batch``: the nine price columns and ``versions``, the number of lines behind each."""
    return spark.read.parquet(f"{path}/prices/batch={batch}")


def _load_lines(spark: SparkSession, path: str, lines: DataFrame, batch: int) -> DataFrame:
    """Store the lines that no earlier batch had, checked, under ``lines/batch=N``; return those that pass, parsed."""
    new = lines.select(*LINE, "value").distinct()
    if batch:
        stored_lines = spark.read.schema("source_file string, line_no long, batch int").parquet(f"{path}/lines")
        seen = stored_lines.where(F.col("batch") < batch).select(*LINE)
        new = new.join(seen, LINE, "left_anti")
    status = F.when(F.col("reason").isNull(), "loaded").otherwise("quarantine")
    stored = f"{path}/lines/batch={batch}"
    classified = classify_lines(new, PRICE_LAYOUT).withColumn("status", status)
    classified.write.partitionBy("status").parquet(stored)
    passed = spark.read.schema(classified.schema).parquet(stored).where("status = 'loaded'")
    return passed.withColumn("trade_date", F.col("trade_date").cast("date"))


def apply_price_lines(spark: SparkSession, path: str, lines: DataFrame, batch: int) -> DataFrame:
    """Merge the lines of new files into the prices stored under ``path``; return the current prices.

    Batches are numbered from 0 and later ones win; within a batch the later
    file name, then the later line wins. New lines are kept under
    ``lines/batch=N`` as loaded or, with a reason, as quarantine. Fails if the
    batch exists.
    """
    loaded = _load_lines(spark, path, lines, batch)
    latest = F.max_by(F.struct(*_VALUES), F.struct(*LINE)).alias("latest")
    prices = loaded.groupBy(*LISTING_DAY).agg(latest, F.count(F.lit(1)).alias("versions"))
    if batch:
        before = current_prices(spark, path, batch - 1).select(*LISTING_DAY, F.struct(*_VALUES).alias("latest"), "versions", F.lit(0).alias("new"))
        prices = (
            prices.withColumn("new", F.lit(1)).unionByName(before).groupBy(*LISTING_DAY)
            .agg(F.max_by("latest", "new").alias("latest"), F.sum("versions").alias("versions"))
        )
    prices.select(*LISTING_DAY, "latest.*", "versions").write.parquet(f"{path}/prices/batch={batch}")
    return current_prices(spark, path, batch)


def price_history(spark: SparkSession, path: str, as_of: str | None = None) -> DataFrame:
    """The history under ``path``: the nine price columns, known_from and known_until (null for the last word).

    With ``as_of``, a date, only the prices as they were known on that day.
    """
    history = spark.read.schema(_HISTORY).parquet(f"{path}/history").drop("month", "batch")
    if as_of is None:
        return history
    day = F.lit(as_of).cast("date")
    return history.where((F.col("known_from") <= day) & (F.col("known_until").isNull() | (F.col("known_until") > day)))


def add_to_history(spark: SparkSession, path: str, lines: DataFrame, batch: int) -> DataFrame:
    """Merge the lines of new files into the price history stored under ``path``; return the history.

    The day in a file's name is the day its prices became known; files without
    one don't count. If a day's files state a price several times, the last
    statement counts: that of the later batch, then file name, then line.
    Batches are numbered from 0; files applied again change nothing.
    """
    checkpoint_root(spark)
    known_from = iso_date(F.substring("source_file", 13, 10)).alias("known_from")
    new = (
        _load_lines(spark, path, lines, batch).select("*", known_from).where("known_from is not null")
        .groupBy(*LISTING_DAY, "known_from").agg(F.max_by(F.struct(*_VALUES), F.struct(*LINE)).alias("stated"))
        .withColumns({"month": F.date_format("trade_date", "yyyy-MM"), "batch": F.lit(batch)}).checkpoint()
    )
    # One row per month of trading: a few hundred, however many prices there are.
    months = [r["month"] for r in new.select("month").distinct().collect()]
    if batch:
        stored = spark.read.schema(_HISTORY).parquet(f"{path}/history").where(F.col("month").isin(months))
        new = new.unionByName(stored.withColumn("stated", F.struct(*_VALUES)).select(new.columns))
    following = F.lead("known_from").over(Window.partitionBy(*LISTING_DAY).orderBy("known_from"))
    merged = (
        new.groupBy(*LISTING_DAY, "known_from", "month").agg(F.max_by("stated", "batch").alias("stated"), F.max("batch").alias("batch"))
        .select(*LISTING_DAY, "stated.*", "known_from", following.alias("known_until"), "batch", "month")
    )
    # The months are read and replaced: the new rows are safe before the old ones go.
    merged.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{path}/history")
    return price_history(spark, path)


def rating_revisions(history: DataFrame) -> DataFrame:
    """(file_day, stock_symbol, year, old_prating, new_prating): every change of a yearly price rating as files came in.

    Prices are first reduced to their extremes and sum per span of days on
    which they were known. What remains of a stock-year is bounded by the
    number of file days, not of prices, and is worked off as one array.
    """
    close = F.col("closing_price")
    spans = history.groupBy("stock_symbol", F.year("trade_date").alias("year"), "known_from", "known_until").agg(
        F.max(close).alias("high"), F.min(close).alias("low"), F.sum(close.cast("double")).alias("total"), F.count(close).alias("n")
    )
    stocks = spans.groupBy("stock_symbol", "year").agg(
        F.collect_list(F.struct("known_from", "known_until", "high", "low", "total", "n")).alias("spans"),
        F.array_sort(F.collect_set("known_from")).alias("days"),
    )
    on_day = stocks.select("stock_symbol", "year", "spans", F.explode("days").alias("file_day")).select(
        "stock_symbol", "year", "file_day",
        F.filter("spans", lambda s: (s["known_from"] <= F.col("file_day")) & (s["known_until"].isNull() | (s["known_until"] > F.col("file_day")))).alias("s"),
    )
    add = lambda name: F.aggregate(f"s.{name}", F.lit(0.0), lambda a, b: a + b)
    mean = add("total") / add("n")
    spread = (F.array_max("s.high") - F.array_min("s.low")).cast("double")
    rated = on_day.select("stock_symbol", "year", "file_day", price_rating(F.when(mean != 0, spread / mean * 100)).alias("new_prating"))
    before = F.lag("new_prating").over(Window.partitionBy("stock_symbol", "year").orderBy("file_day"))
    return rated.withColumn("old_prating", before).where(~F.col("old_prating").eqNullSafe(F.col("new_prating"))).select(
        "file_day", "stock_symbol", "year", "old_prating", "new_prating"
    )
