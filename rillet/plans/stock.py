"""Stock jobs over the ``daily_price`` and ``dividends`` tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the ones
that publish files write under a fresh folder of the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import ratings as rt
from rillet.operators import reports as rp
from rillet.operators import comovement, returns, suspects
from rillet.session import checkpoint_root, run_dir
from rillet.sources.sinks import write_tsv
from rillet.sources.tables import read_table


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_price")


def dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dividends")


def rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating table R computed in-plan from the two source tables."""
    return rt.stock_rating(prices(spark, data_dir), dividends(spark, data_dir))


def publish_stock_rating(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rate every stock per year and publish R as a headerless tab-separated folder.

    Fails if ``out_dir`` exists. R is checkpointed to the shared checkpoint
    folder first, so writing it and returning it do not run the aggregations
    twice and a lost executor does not re-run them either.
    """
    target = out_dir or run_dir(spark, "stock_rating")
    checkpoint_root(spark)
    table = rating_table(spark, data_dir).checkpoint(eager=True)
    write_tsv(table, target)
    return table


def price_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.price_year(prices(spark, data_dir))


def dividend_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.dividend_year(dividends(spark, data_dir))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.price_stats(prices(spark, data_dir))


def dividend_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.dividend_total(dividends(spark, data_dir))


def price_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.price_ratings(prices(spark, data_dir))


def dividend_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.dividend_ratings(dividends(spark, data_dir))


def rating_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rating_full_join(
        rt.price_ratings(prices(spark, data_dir)), rt.dividend_ratings(dividends(spark, data_dir))
    )


def group_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.group_prices(prices(spark, data_dir))


def group_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.group_dividends(dividends(spark, data_dir))


def symbol_exchange_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.symbol_exchange_overlap(prices(spark, data_dir))


def count_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.count_rows(rating_table(spark, data_dir))


def count_price_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.count_rows(rp.rated(rating_table(spark, data_dir), price=True))


def count_dividend_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.count_rows(rp.rated(rating_table(spark, data_dir), dividend=True))


def count_both_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.count_rows(rp.rated(rating_table(spark, data_dir), price=True, dividend=True))


def report_price_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.rated(rating_table(spark, data_dir), price=True)


def report_dividend_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.rated(rating_table(spark, data_dir), dividend=True)


def report_both_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.rated(rating_table(spark, data_dir), price=True, dividend=True)


def rating_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.rating_summary(rating_table(spark, data_dir))


def rating_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.rating_counts_by_year(rating_table(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return rp.preview(rating_table(spark, data_dir), n)


def approx_distinct_symbols_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.approx_distinct_symbols_by_year(prices(spark, data_dir))


def approx_per_variance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.approx_per_variance_quantiles(prices(spark, data_dir))


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rating_changes(rating_table(spark, data_dir))


def symbol_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.symbol_spelling_variants(prices(spark, data_dir))


def exchange_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.exchange_share_by_year(prices(spark, data_dir))


def stock_total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stock returned per year, dividends included, and its deepest fall."""
    return returns.stock_total_return(prices(spark, data_dir), dividends(spark, data_dir))


def rating_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's mean return and fall for every rating value."""
    return returns.rating_backtest(rating_table(spark, data_dir), stock_total_return(spark, data_dir))


def dividend_yield_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dividend as a share of the stock's last price before it."""
    return returns.dividend_yield_at_payment(prices(spark, data_dir), dividends(spark, data_dir))


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of market days on which a stock has no price."""
    return returns.trading_gaps(prices(spark, data_dir))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices without which a stock's yearly price rating would be two or more points higher."""
    return suspects.suspect_prices(prices(spark, data_dir))


def co_moving_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stocks whose daily returns correlate."""
    checkpoint_root(spark)
    return comovement.co_moving_stocks(prices(spark, data_dir))
