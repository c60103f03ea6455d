"""Prices that spoil ratings, and stocks that move together, on rows made up for the tests."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from rillet.operators import comovement, suspects

PRICES = "xchange string, stock_symbol string, trade_date date, closing_price float"


def _day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def test_one_wrong_price_is_found(spark):
    good = [("X", "AB", _day(n), 10 + n / 100) for n in range(20)]
    rows = [*good, ("X", "AB", _day(30), 3e38), ("X", "AB", _day(30), 3e38), ("X", "CD", _day(0), 1.0), ("X", "CD", _day(1), 9.0),
            (None, None, _day(0), 0.0), ("X", "AB", None, 0.0), ("X", "AB", _day(2), None), ("X", "AB", _day(3), float("nan"))]
    found = suspects.suspect_prices(spark.createDataFrame(rows, PRICES)).collect()
    assert [(r["trade_date"], r["prating"], r["prating_without"]) for r in found] == [(_day(30), 0, 10)]


def test_two_wrong_prices_of_one_value_hide_each_other(spark):
    rows = [("X", "AB", _day(n), 10.0) for n in range(20)] + [("X", "AB", _day(30), 0.0), ("Y", "AB", _day(30), 0.0)]
    assert suspects.suspect_prices(spark.createDataFrame(rows, PRICES)).collect() == []


@pytest.mark.parametrize("block", [4, 256])
def test_pairs_match_every_pair_compared(spark, block):
    rng = np.random.default_rng(5)
    market, series = rng.normal(0, 0.02, (4, 150)), {}
    for n in range(24):
        returns = market[n % 4] + rng.normal(0, 0.009, 150)
        days = np.flatnonzero(rng.random(150) < (0.95 if n % 5 else 0.5))
        series[f"S{n:02}"] = dict(zip(days.tolist(), (50 * np.cumprod(1 + returns))[days].astype(np.float32).tolist(), strict=True))
    series["FLAT"] = dict.fromkeys(range(150), 5.0)
    changes = {}
    for name, line in series.items():
        days = sorted(line)
        changes[name] = {d: line[d] / line[b] - 1 for b, d in zip(days, days[1:])}
    expected = {}
    for a in series:
        for b in series:
            common = sorted(changes[a].keys() & changes[b].keys())
            if a < b and len(common) >= 60 and "FLAT" not in (a, b):
                value = np.corrcoef([changes[a][d] for d in common], [changes[b][d] for d in common])[0, 1]
                if value >= 0.7:
                    expected[a, b] = (len(common), pytest.approx(value))
    prices = spark.createDataFrame([("X", name, _day(d), p) for name, line in series.items() for d, p in line.items()], PRICES)
    found = comovement.co_moving_stocks(prices, block=block).collect()
    assert len(found) == len(expected) > 10
    assert {(r["stock_a"], r["stock_b"]): (r["days"], r["correlation"]) for r in found} == expected


def test_no_prices(spark):
    none = spark.createDataFrame([], PRICES)
    assert suspects.suspect_prices(none).collect() == comovement.co_moving_stocks(none).collect() == []


def test_pairs_do_not_depend_on_tiles():
    rng = np.random.default_rng(5)
    market = rng.normal(size=80)
    lines = [market + rng.normal(scale=0.1 + n % 3, size=80) for n in range(11)]
    rows = pd.DataFrame({"stock_symbol": [f"S{n:02}" for n in range(11)], "days": [np.arange(80)] * 11, "returns": lines})
    whole, tiled = (
        pd.concat(comovement._in_tiles(rows, rows, 0.5, 60, tile)).sort_values(["stock_a", "stock_b"], ignore_index=True) for tile in (256, 3)
    )
    pd.testing.assert_frame_equal(whole, tiled)
    assert len(whole) > 5 and not whole.duplicated(["stock_a", "stock_b"]).any()
