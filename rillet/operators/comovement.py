"""Pairs of stocks whose daily returns rise and fall together.

Prices are reduced to one per stock and day first. The stocks are then dealt
into blocks, and each task correlates two blocks by matrix products, so a task
holds two blocks of series, never more than a calendar long, and only the pairs
that qualify leave it. Every series travels once per block, so there are few
blocks, and more only where one would not fit a task. At a correlation of 0.7, hashing into candidates would
keep a seventh of all unrelated pairs for 98 % of the related ones, at more
shuffling than the blocks need; the products are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from .returns import day_prices

_PAIRS = "stock_a string, stock_b string, days long, correlation double"


def _series(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by stock and day, 0 where there is none, and a matrix that marks those there are."""
    value, known = np.zeros((2, len(rows), len(days)))
    for n, (day, change) in enumerate(zip(rows["days"], rows["returns"], strict=True)):
        at = np.searchsorted(days, day)
        value[n, at], known[n, at] = change, 1
    return value, known


def _in_tiles(rows: pd.DataFrame, other: pd.DataFrame, min_correlation: float, min_days: int, tile: int = 256) -> Iterator[pd.DataFrame]:
    """What ``correlated`` finds for ``tile`` stocks of each side at a time, which bounds the matrices."""
    for a in range(0, len(rows), tile):
        for b in range(a if other is rows else 0, len(other), tile):
            found = correlated(rows[a : a + tile], other[b : b + tile], min_correlation, min_days)
            yield found.drop_duplicates(["stock_a", "stock_b"]) if other is rows and a == b else found


def correlated(rows: pd.DataFrame, other: pd.DataFrame, min_correlation: float, min_days: int) -> pd.DataFrame:
    """The pairs of a stock in ``rows`` and a later one in ``other`` that qualify.

    Sums over common days come from matrix products; pairs that they put near
    or above the limit are computed again from their own days, free of rounding.
    """
    days = np.unique(np.concatenate([*rows["days"], *other["days"]]))
    (x, has_x), (y, has_y) = _series(rows, days), _series(other, days)
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    spread = np.sqrt(np.maximum(n * (x * x @ has_y.T) - sum_x**2, 0)) * np.sqrt(np.maximum(n * (has_x @ (y * y).T) - sum_y**2, 0))
    near = (n >= min_days) & (n * (x @ y.T) - sum_x * sum_y >= (min_correlation - 1e-3) * spread)
    names, others, found = rows["stock_symbol"].tolist(), other["stock_symbol"].tolist(), []
    for a, b in np.argwhere(near).tolist():
        if names[a] == others[b]:
            continue
        both = (has_x[a] * has_y[b]) > 0
        one, two = x[a, both], y[b, both]
        if np.ptp(one) and np.ptp(two):
            one, two = one - one.mean(), two - two.mean()
            value = float(one @ two / np.sqrt(one @ one) / np.sqrt(two @ two))
            if value >= min_correlation:
                found.append((*sorted((names[a], others[b])), int(both.sum()), value))
    return pd.DataFrame(found, columns=["stock_a", "stock_b", "days", "correlation"])


def co_moving_stocks(prices: DataFrame, min_correlation: float = 0.7, min_days: int = 60, block: int = 256,
                     blocks: int = 8, block_days: int = 8_000_000) -> DataFrame:
    """(stock_a, stock_b, days, correlation): pairs whose returns correlate over at least ``min_days`` common days.

    A return compares a day's price with the stock's own previous one. Constant
    returns have no correlation. The result is exact. There are ``blocks`` blocks,
    or as many as keep each at about ``block_days`` returns; a task compares
    ``block`` stocks with as many others at a time.
    """
    before = F.lag("price").over(Window.partitionBy("stock_symbol").orderBy("day"))
    changes = day_prices(prices).withColumn("change", F.col("price") / before - 1).where("change is not null")
    series = (
        changes.groupBy("stock_symbol").agg(F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("day"), "change"))).alias("line"))
        .where(F.size("line") >= max(min_days, 2)).select("stock_symbol", F.col("line.day").alias("days"), F.col("line.change").alias("returns")).checkpoint()
    )
    returns = series.agg(F.coalesce(F.sum(F.size("days")), F.lit(0))).first()[0]
    blocks = max(blocks, -(-returns // block_days))
    own = F.pmod(F.xxhash64("stock_symbol"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("own", own).withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("stock_symbol", "days", "returns", "own", F.least("own", "partner").alias("a"), F.greatest("own", "partner").alias("b"))

    def pairs(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (a, b), rows = key, pd.concat(batches, ignore_index=True)
        first = rows[rows["own"] == a]
        yield from _in_tiles(first, first if a == b else rows[rows["own"] == b], min_correlation, min_days, block)

    return dealt.groupBy("a", "b").applyInPandas(pairs, _PAIRS)
