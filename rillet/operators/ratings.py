"""Yearly price-stability and dividend ratings per stock.

The plan is two keyed aggregations and one full outer join:

    daily_price -> (symbol, year, close) -> max/min/avg per (symbol, year) -> prating
    dividends   -> (symbol, year, amount) -> sum per (symbol, year)        -> drating
    full outer join on (symbol, year), nulls never matching -> merged keys

Both aggregations run partial (map-side) aggregation before their exchange,
so a hot symbol collapses to one row per task before it is shuffled, and the
join reuses the aggregations' hash partitioning on (symbol, year) instead of
shuffling again. Group keys are taken as stored: case and trailing spaces
matter, the exchange is ignored, repeated rows count and null keys form their
own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from rillet.functions import dividend_rating, price_rating, year_of

KEYS = ["stock_symbol", "year"]


def price_year(prices: DataFrame) -> DataFrame:
    """Cut daily prices to (stock_symbol, year text, closing_price); no row dropped."""
    return prices.select(
        F.col("stock_symbol"),
        year_of(prices, "trade_date").alias("year"),
        F.col("closing_price"),
    )


def dividend_year(dividends: DataFrame) -> DataFrame:
    """Cut dividends to (stock_symbol, year text, dividend); no row dropped."""
    return dividends.select(
        F.col("stock_symbol"),
        year_of(dividends, "div_date").alias("year"),
        F.col("dividend"),
    )


def price_stats(prices: DataFrame) -> DataFrame:
    """Per (symbol, year): close range (single precision), double mean, range as % of mean.

    Null closes are skipped; an all-null group has nulls; a zero mean gives a
    null per_variance instead of a division error.
    """
    grouped = price_year(prices).groupBy(*KEYS).agg(
        F.max("closing_price").alias("_hi"),
        F.min("closing_price").alias("_lo"),
        F.avg("closing_price").alias("avg_closing_price"),
    )
    variance = (F.col("_hi") - F.col("_lo")).cast("float")
    mean = F.col("avg_closing_price")
    return grouped.select(
        *KEYS,
        variance.alias("variance"),
        mean.alias("avg_closing_price"),
        F.when(mean != F.lit(0.0), variance.cast("double") / mean * F.lit(100.0)).alias("per_variance"),
    )


def dividend_total(dividends: DataFrame) -> DataFrame:
    """Per (symbol, year): double sum of dividends; repeats count twice, all-null gives null."""
    return (
        dividend_year(dividends)
        .groupBy(*KEYS)
        .agg(F.sum(F.col("dividend").cast("double")).alias("final_dividend"))
    )


def rate_prices(stats: DataFrame) -> DataFrame:
    """(symbol, year, prating) from price_stats rows."""
    return stats.select(*KEYS, price_rating(F.col("per_variance")).alias("prating"))


def rate_dividends(totals: DataFrame) -> DataFrame:
    """(symbol, year, drating) from dividend_total rows."""
    return totals.select(*KEYS, dividend_rating(F.col("final_dividend")).alias("drating"))


def price_ratings(prices: DataFrame) -> DataFrame:
    return rate_prices(price_stats(prices))


def dividend_ratings(dividends: DataFrame) -> DataFrame:
    return rate_dividends(dividend_total(dividends))


def rating_full_join(price_side: DataFrame, dividend_side: DataFrame) -> DataFrame:
    """Full outer equi-join on (symbol, year) keeping both sides' keys as p_* and d_* columns.

    Plain equality is used on purpose: a null symbol or year never matches, so
    such groups stay as separate one-sided rows.
    """
    p = price_side.select(
        F.col("stock_symbol").alias("p_stock_symbol"), F.col("year").alias("p_year"), "prating"
    )
    d = dividend_side.select(
        F.col("stock_symbol").alias("d_stock_symbol"), F.col("year").alias("d_year"), "drating"
    )
    cond = (p["p_stock_symbol"] == d["d_stock_symbol"]) & (p["p_year"] == d["d_year"])
    return p.join(d, cond, "full_outer")


def merge_join_keys(joined: DataFrame) -> DataFrame:
    """Take each key from whichever side has it; year stays text."""
    return joined.select(
        F.coalesce("p_stock_symbol", "d_stock_symbol").alias("stock_symbol"),
        F.coalesce("p_year", "d_year").alias("year"),
        "prating",
        "drating",
    )


def finish_rating_table(merged: DataFrame) -> DataFrame:
    """The published table shape: year cast to int last (unreadable text becomes null)."""
    return merged.select(
        "stock_symbol",
        F.col("year").try_cast("int").alias("year"),
        F.col("prating").cast("int").alias("prating"),
        F.col("drating").cast("int").alias("drating"),
    )


def stock_rating(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Both ratings per stock and year: (stock_symbol, year int, prating, drating)."""
    joined = rating_full_join(price_ratings(prices), dividend_ratings(dividends))
    return finish_rating_table(merge_join_keys(joined))


def _grouped_records(rows: DataFrame, amount: str, name: str) -> DataFrame:
    """Collect only the amounts of each group; symbol and year are the same throughout and join them afterwards."""
    groups = rows.groupBy(*KEYS).agg(F.sort_array(F.collect_list(F.struct(amount))).alias("_amounts"))
    record = F.transform("_amounts", lambda r: F.struct(*KEYS, r[amount].alias(amount)))
    return groups.select(*KEYS, record.alias(name))


def group_prices(prices: DataFrame) -> DataFrame:
    """One row per (symbol, year) with every (symbol, year, close) record, ascending, nulls first.

    For inspection of bounded groups: the whole group becomes one array value.
    """
    rows = price_year(prices)
    return _grouped_records(rows, "closing_price", "prices")


def group_dividends(dividends: DataFrame) -> DataFrame:
    """One row per (symbol, year) with every (symbol, year, dividend) record, ascending, nulls first."""
    rows = dividend_year(dividends)
    return _grouped_records(rows, "dividend", "dividends")


def symbol_exchange_overlap(prices: DataFrame) -> DataFrame:
    """Stock-years whose symbol trades on two or more exchanges, with the exchanges and row count.

    Trades are counted per exchange first, so only one row per exchange is
    collected however many trades a symbol has.
    """
    rows = prices.where(
        F.col("stock_symbol").isNotNull() & F.col("trade_date").isNotNull() & F.col("xchange").isNotNull()
    ).select("stock_symbol", year_of(prices, "trade_date").alias("year"), "xchange")
    counted = rows.groupBy(*KEYS, "xchange").agg(F.count(F.lit(1)).alias("trades"))
    grouped = counted.groupBy(*KEYS).agg(
        F.array_sort(F.collect_list("xchange")).alias("exchanges"),
        F.sum("trades").alias("trades"),
    )
    return grouped.where(F.size("exchanges") >= 2)


def approx_distinct_symbols_by_year(prices: DataFrame) -> DataFrame:
    """Per year (text; null dates form a null year): the number of distinct symbols.

    The count is exact: symbols are made distinct per year before counting,
    which each task starts before the shuffle. Null symbols are not counted,
    so a year of only null symbols gives 0.
    """
    rows = prices.select(year_of(prices, "trade_date").alias("year"), "stock_symbol").distinct()
    return rows.groupBy("year").agg(F.count("stock_symbol").cast("double").alias("symbols_estimate"))


def approx_per_variance_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: exact count and approximate median and 90th percentile of per_variance.

    percentile_approx keeps a bounded, mergeable quantile summary per year
    with rank error at most n / accuracy.
    """
    stats = price_stats(prices).where(F.col("per_variance").isNotNull())
    return stats.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("per_variance", [0.5, 0.9], accuracy).alias("_q"),
    ).select("year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def rating_changes(ratings: DataFrame) -> DataFrame:
    """Year-over-year rating changes per stock, from a rating table.

    For each stock-year with a symbol and a year: the ratings, the stock's
    previous rated year, and the change of each rating since then (null when
    either year lacks that rating). The window runs per symbol over its yearly
    rows only, so it holds at most one row per year of that stock's history.
    """
    keyed = ratings.where(F.col("stock_symbol").isNotNull() & F.col("year").isNotNull())
    w = Window.partitionBy("stock_symbol").orderBy("year")
    return keyed.select(
        "stock_symbol",
        "year",
        "prating",
        "drating",
        F.lag("year").over(w).alias("previous_year"),
        (F.col("prating") - F.lag("prating").over(w)).alias("prating_change"),
        (F.col("drating") - F.lag("drating").over(w)).alias("drating_change"),
    )


def symbol_spelling_variants(prices: DataFrame) -> DataFrame:
    """Stock-years where one symbol is written in several ways (case, surrounding spaces).

    Rows with a null symbol or date are ignored. The canonical form is the
    symbol trimmed of spaces and upper-cased; a group is reported when it has
    two or more distinct stored spellings, since ratings keep them apart. The
    spelling set per group is small however many trades the symbol has.
    """
    rows = prices.where(F.col("stock_symbol").isNotNull() & F.col("trade_date").isNotNull()).select(
        F.upper(F.trim(F.col("stock_symbol"))).alias("canonical_symbol"),
        year_of(prices, "trade_date").alias("year"),
        "stock_symbol",
    )
    counted = rows.groupBy("canonical_symbol", "year", "stock_symbol").agg(F.count(F.lit(1)).alias("trades"))
    grouped = counted.groupBy("canonical_symbol", "year").agg(
        F.array_sort(F.collect_list("stock_symbol")).alias("spellings"),
        F.sum("trades").alias("trades"),
    )
    return grouped.where(F.size("spellings") >= 2)


def exchange_share_by_year(prices: DataFrame) -> DataFrame:
    """Trades per exchange code and year, with the exchange's share of the year's trades.

    Codes compare as stored ('TEST' and 'test' differ); null exchanges and
    null dates form their own groups. The share is computed over the small
    per-(year, exchange) result, one window partition per year.
    """
    counts = prices.select(year_of(prices, "trade_date").alias("year"), "xchange").groupBy("year", "xchange").agg(
        F.count(F.lit(1)).alias("trades")
    )
    total = F.sum("trades").over(Window.partitionBy("year"))
    return counts.select("year", "xchange", "trades", (F.col("trades") / total).alias("share"))
