"""Yearly returns of stocks, and what ratings said about the year after.

Prices are averaged per stock and day first, with partial aggregation before
the shuffle, so a much-traded stock weighs no more than others afterwards: a
stock-year has 366 days at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

_INFINITE = float("inf")


def stock_total_return(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """(stock_symbol, year, first_price, last_price, dividends, total_return, max_drawdown) per priced stock-year.

    Rows with a null key, a price that is not finite and above 0, or a
    dividend that is not finite are ignored. ``max_drawdown`` is the deepest
    fall from the year's highest price so far, 0 if the price never falls.
    """
    close, paid = F.col("closing_price").cast("double"), F.col("dividend").cast("double")
    # NaN counts as larger than infinity in comparisons, so these filters drop it too.
    days = (
        prices.where(F.col("stock_symbol").isNotNull() & F.col("trade_date").isNotNull() & (close > 0) & (close < _INFINITE))
        .groupBy("stock_symbol", F.year("trade_date").alias("year"), "trade_date").agg(F.avg(close).alias("price"))
    )
    so_far = Window.partitionBy("stock_symbol", "year").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    years = days.withColumn("peak", F.max("price").over(so_far)).groupBy("stock_symbol", "year").agg(
        F.min_by("price", "trade_date").alias("first_price"),
        F.max_by("price", "trade_date").alias("last_price"),
        F.max(1 - F.col("price") / F.col("peak")).alias("max_drawdown"),
    )
    payments = (
        dividends.where(F.col("stock_symbol").isNotNull() & F.col("div_date").isNotNull() & (F.abs(paid) < _INFINITE))
        .groupBy("stock_symbol", F.year("div_date").alias("year")).agg(F.sum(paid).alias("dividends"))
    )
    total = F.coalesce("dividends", F.lit(0.0))
    return years.join(payments, ["stock_symbol", "year"], "left").select(
        "stock_symbol", "year", "first_price", "last_price", total.alias("dividends"),
        ((F.col("last_price") + total) / F.col("first_price") - 1).alias("total_return"), "max_drawdown",
    )


def rating_backtest(ratings: DataFrame, returns: DataFrame) -> DataFrame:
    """Per kind of rating and rating value: stock-years, how many have a next year, and that year's mean return and fall."""
    after = returns.select("stock_symbol", (F.col("year") - 1).alias("year"), "total_return", "max_drawdown")
    kinds = F.array(
        F.struct(F.lit("price").alias("rating_kind"), F.col("prating").alias("rating")),
        F.struct(F.lit("dividend").alias("rating_kind"), F.col("drating").alias("rating")),
    )
    return (
        ratings.where("stock_symbol is not null and year is not null").join(after, ["stock_symbol", "year"], "left")
        .select(F.inline(kinds), "total_return", "max_drawdown").where("rating is not null")
        .groupBy("rating_kind", "rating").agg(
            F.count(F.lit(1)).alias("stock_years"), F.count("total_return").alias("followed"),
            F.avg("total_return").alias("mean_return"), F.avg("max_drawdown").alias("mean_drawdown"),
        )
    )


def day_prices(prices: DataFrame) -> DataFrame:
    """(stock_symbol, day, price): the mean close of each stock and day with a usable one.

    Left out are rows without symbol or date, those of the placeholder date
    1900-01-01, and closes that are not finite and above 0.
    """
    close = F.col("closing_price").cast("double")
    known = F.col("stock_symbol").isNotNull() & (F.col("trade_date") != F.lit("1900-01-01").cast("date"))
    return (
        prices.where(known & (close > 0) & (close < _INFINITE))
        .groupBy("stock_symbol", F.col("trade_date").alias("day")).agg(F.avg(close).alias("price"))
    )


def dividend_yield_at_payment(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Every dividend with the stock's last price before its day, and the dividend as a share of that price.

    The last price is looked up once per stock and payment day, among at most
    one price per day, so a much-traded stock is no heavier than others.
    Without an earlier price price_date, price and dividend_yield are null.
    """
    paid = dividends.where(
        F.col("stock_symbol").isNotNull() & F.col("div_date").isNotNull() & (F.abs(F.col("dividend").cast("double")) < _INFINITE)
    ).select("stock_symbol", "div_date", "dividend")
    quoted = day_prices(prices).select("stock_symbol", "day", F.struct(F.col("day").alias("price_date"), "price").alias("quote"))
    asked = paid.select("stock_symbol", F.col("div_date").alias("day")).distinct().withColumn("asks", F.lit(True))
    before = Window.partitionBy("stock_symbol").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    days = quoted.unionByName(asked, allowMissingColumns=True).withColumn("day", F.datediff("day", F.lit("1970-01-01")))
    last = days.withColumn("last", F.last("quote", ignorenulls=True).over(before)).where("asks").select(
        "stock_symbol", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("div_date"), "last.*"
    )
    return paid.join(last, ["stock_symbol", "div_date"], "left").select(
        "stock_symbol", "div_date", "dividend", "price_date", "price", (F.col("dividend").cast("double") / F.col("price")).alias("dividend_yield")
    )


def trading_gaps(prices: DataFrame) -> DataFrame:
    """(stock_symbol, first_missing, last_missing, missing_days): runs of market days on which a stock has no price.

    A market day is a date with a price of any stock. Only days between a
    stock's first and last price count. The market's calendar has a row per
    date at most, so it is numbered in one task and broadcast.
    """
    close = F.col("closing_price")
    known = F.col("stock_symbol").isNotNull() & (F.col("trade_date") != F.lit("1900-01-01").cast("date")) & close.isNotNull() & ~F.isnan(close)
    days = prices.where(known).select("stock_symbol", F.col("trade_date").alias("day")).distinct()
    by_day = Window.orderBy("day")
    calendar = days.select("day").distinct().select(
        "day", F.row_number().over(by_day).alias("number"), F.lag("day").over(by_day).alias("before"), F.lead("day").over(by_day).alias("after")
    )
    previous = F.lag(F.struct("number", "after")).over(Window.partitionBy("stock_symbol").orderBy("day"))
    missing = F.col("number") - F.col("previous.number") - 1
    return days.join(F.broadcast(calendar), "day").withColumn("previous", previous).where(missing > 0).select(
        "stock_symbol", F.col("previous.after").alias("first_missing"), F.col("before").alias("last_missing"), missing.cast("long").alias("missing_days")
    )
