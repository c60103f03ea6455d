"""Rating rules on small hand-made tables: ladders, nulls, join outcomes, reports."""

import math

import pytest
from pyspark.sql import functions as F

from rillet.functions import dividend_rating, price_rating
from rillet.operators import ratings as rt

PRICE_SCHEMA = "xchange string, stock_symbol string, trade_date date, closing_price float"
DIVIDEND_SCHEMA = "xchange string, stock_symbol string, div_date date, dividend float"


def _prices(spark, rows):
    import datetime as dt

    return spark.createDataFrame(
        [("TEST", s, dt.date(2000, 1, 1 + i % 28), c) for i, (s, c) in enumerate(rows)], PRICE_SCHEMA
    )


def _dividends(spark, rows):
    import datetime as dt

    return spark.createDataFrame(
        [("TEST", s, dt.date(2000, 2, 1 + i % 28), v) for i, (s, v) in enumerate(rows)], DIVIDEND_SCHEMA
    )


@pytest.fixture(scope="module")
def table(spark):
    prices = _prices(spark, [
        ("ASP", 15.63), ("ASP", 15.25), ("B5", 97.5), ("B5", 102.5), ("B10", 95.0), ("B10", 105.0),
        ("B50", 75.0), ("B50", 125.0), ("WIDE", 50.0), ("WIDE", 150.0), ("ONE", 42.0), ("ZERO", 0.0),
        ("ZERO", 0.0), ("NUL", None), ("MIX", None), ("MIX", 95.0), ("MIX", 105.0), ("NEG", -1.0),
        ("NEG", -3.0), (None, 10.0),
    ])
    dividends = _dividends(spark, [
        ("ABX", 0.11), ("ABX", 0.11), ("B5", 0.5), ("B5", 0.5), ("B10", 0.9), ("B50", 0.7), ("WIDE", 0.1),
        ("ONE", 0.05), ("ZERO", 0.5), ("NUL", None), (None, 1.0),
    ])
    return rt.stock_rating(prices, dividends)


def test_rating_fixture(table):
    got = sorted((tuple(r) for r in table.collect()), key=lambda r: (r[0] or "", r[2] is None))
    expected = {
        ("ASP", 10, None), ("ABX", None, 2), ("B5", 10, 10), ("B10", 9, 8), ("B50", 1, 6), ("WIDE", 0, 1),
        ("ONE", 10, 0), ("ZERO", None, 5), ("NUL", None, None), ("MIX", 9, None), ("NEG", 10, None),
        (None, 10, None), (None, None, 10),
    }
    assert {(s, p, d) for s, _, p, d in got} == expected
    assert len(got) == 13
    assert all(y == 2000 for _, y, _, _ in got)


def test_price_ladder_edges(spark):
    values = [0.0, 5.0, 5.0000001, 10.0, 10.5, 25.0, 45.0, 49.9, 50.0, 50.0000001, 1000.0, None, -3.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(price_rating(F.col("v"))).collect()]
    assert got == [10, 10, 9, 9, 8, 6, 2, 1, 1, 0, 0, None, 10]


def test_dividend_ladder_edges(spark):
    values = [2.0, 1.0, 0.9999, 0.9, 0.85, 0.7, 0.3, 0.1, 0.0999, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(dividend_rating(F.col("v"))).collect()]
    assert got == [10, 10, 9, 9, 8, 7, 3, 1, 0, 0, None]


def test_single_float_dividends_against_double_thresholds(spark):
    df = spark.createDataFrame([("A", 0.9), ("B", 0.7), ("C", 0.3), ("D", 0.6)], "s string, v float")
    got = dict(df.select("s", dividend_rating(F.col("v").cast("double"))).collect())
    # float 0.9 and 0.7 round down below the double thresholds; 0.3 and 0.6 round up above them.
    assert got == {"A": 8, "B": 6, "C": 3, "D": 6}


def test_price_stats_values(spark):
    prices = _prices(spark, [("ASP", 15.63), ("ASP", 15.25)])
    row = rt.price_stats(prices).first()
    assert row["year"] == "2000"
    assert math.isclose(row["variance"], 0.38, rel_tol=1e-5)
    assert math.isclose(row["avg_closing_price"], 15.44, rel_tol=1e-6)
    assert math.isclose(row["per_variance"], 2.46114, rel_tol=1e-4)


def test_full_join_law(spark, table):
    prices = _prices(spark, [("A", 1.0), ("B", 2.0), (None, 3.0)])
    dividends = _dividends(spark, [("B", 0.5), ("C", 0.5), (None, 0.5)])
    left, right = rt.price_ratings(prices), rt.dividend_ratings(dividends)
    joined = rt.rating_full_join(left, right)
    matched = joined.where(F.col("p_stock_symbol").isNotNull() & F.col("d_stock_symbol").isNotNull()).count()
    assert joined.count() == left.count() + right.count() - matched
    assert matched == 1


def test_dividend_sum_counts_repeats(spark):
    dividends = _dividends(spark, [("ABX", 0.11), ("ABX", 0.11), ("ABX", None)])
    row = rt.dividend_total(dividends).first()
    assert math.isclose(row["final_dividend"], 0.22, rel_tol=1e-6)
    only_null = rt.dividend_total(_dividends(spark, [("Q", None)])).first()
    assert only_null["final_dividend"] is None


def test_both_sides_of_every_threshold(spark):
    import numpy as np

    from rillet.functions.ladders import DIVIDEND_EDGES, PRICE_EDGES

    rows = []
    for rating, edge in zip(range(10, 0, -1), PRICE_EDGES):
        rows.append(("p", edge, rating))
        rows.append(("p", float(np.nextafter(edge, np.inf)), rating - 1))
    for rating, edge in zip(range(10, 0, -1), DIVIDEND_EDGES):
        rows.append(("d", edge, rating))
        rows.append(("d", float(np.nextafter(edge, -np.inf)), rating - 1))
    df = spark.createDataFrame(rows, "side string, v double, expected int")
    got = df.select(
        "side", "v", "expected",
        F.when(F.col("side") == "p", price_rating(F.col("v"))).otherwise(dividend_rating(F.col("v"))).alias("r"),
    ).collect()
    assert len(got) == 40
    assert all(r["r"] == r["expected"] for r in got), [tuple(r) for r in got if r["r"] != r["expected"]]


def test_year_of_date_equals_first_four_characters(spark):
    import datetime as dt

    from rillet.functions import year_of, year_text

    dates = [dt.date(1, 1, 1), dt.date(999, 12, 31), dt.date(1900, 1, 1), dt.date(2020, 2, 29),
             dt.date(9999, 12, 31), None]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = df.select(year_of(df, "d").alias("fast"), year_text(F.col("d")).alias("text")).collect()
    assert [r["fast"] for r in got] == [r["text"] for r in got] == ["0001", "0999", "1900", "2020", "9999", None]
    text = spark.createDataFrame([("2020-01-02",), ("20",), (None,)], "d string")
    assert [r[0] for r in text.select(year_of(text, "d")).collect()] == ["2020", "20", None]
