"""Single prices that spoil a stock's yearly price rating.

A price is judged by the rating its stock-year would have without it. Closing
prices repeat, so a stock-year is first reduced to its distinct closes; only
those are put in order, however many rows a much-traded stock has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rillet.functions import price_rating


def _rating(high: Column, low: Column, total: Column, rows: Column) -> Column:
    """The price rating of rows with these extremes and this sum; null without rows or with a mean of 0."""
    mean = total / rows
    return price_rating(F.when((rows > 0) & (mean != 0), (high - low).cast("float").cast("double") / mean * 100)).cast("int")


def suspect_prices(prices: DataFrame, min_gain: int = 2) -> DataFrame:
    """(xchange, stock_symbol, trade_date, closing_price, prating, prating_without): prices that cost ``min_gain`` points or more.

    Rows without symbol or date and closes that are not finite are ignored.
    Repeated rows are one price and are left out together. Stock-years with fewer
    than three prices give no row, since neither of two can be called wrong.
    """
    close = F.col("closing_price")
    entries = (
        prices.where(F.col("stock_symbol").isNotNull() & F.col("trade_date").isNotNull() & (F.abs(close) < float("inf")))
        .groupBy("xchange", "stock_symbol", "trade_date", "closing_price").agg(F.count("*").alias("copies"))
        .withColumn("year", F.year("trade_date"))
    )
    group = Window.partitionBy("stock_symbol", "year")
    up, down = group.orderBy(close), group.orderBy(close.desc())
    amount = close.cast("double") * F.col("rows")
    # The others' sum is added up from both ends: subtracting a huge wrong price from the total would lose the rest.
    beside = lambda order: F.coalesce(F.sum(amount).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    values = (
        entries.groupBy("stock_symbol", "year", "closing_price").agg(F.sum("copies").alias("rows"), F.count("*").alias("prices"))
        .select(
            "stock_symbol", "year", "closing_price", "rows", "prices", (beside(up) + beside(down)).alias("others"),
            F.lag(close).over(up).alias("below"), F.lead(close).over(up).alias("above"), F.min(close).over(group).alias("low"), F.max(close).over(group).alias("high"),
            F.sum("rows").over(group).alias("all_rows"), F.sum("prices").over(group).alias("all_prices"),
        )
        .withColumn("prating", _rating(F.col("high"), F.col("low"), F.col("others") + amount, F.col("all_rows")))
        .where((F.col("all_prices") >= 3) & (F.col("prating") <= 10 - min_gain))
    )
    alone = F.col("prices") == 1
    high = F.when(alone & (close == F.col("high")), F.col("below")).otherwise(F.col("high"))
    low = F.when(alone & (close == F.col("low")), F.col("above")).otherwise(F.col("low"))
    rest = F.col("others") + close.cast("double") * (F.col("rows") - F.col("copies"))
    return (
        entries.join(values, ["stock_symbol", "year", "closing_price"])
        .withColumn("prating_without", _rating(high, low, rest, F.col("all_rows") - F.col("copies")))
        .where(F.col("prating_without") - F.col("prating") >= min_gain)
        .select("xchange", "stock_symbol", "trade_date", "closing_price", "prating", "prating_without")
    )
