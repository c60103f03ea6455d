"""Approximate stock queries against exact brute-force answers on the given tables."""

from pyspark.sql import functions as F

from rillet.operators import ratings as rt


def test_distinct_symbols_within_two_percent(spark, odd_dir):
    prices = spark.read.parquet(f"{odd_dir}/daily_price.parquet")
    exact = {
        r["year"]: r["n"]
        for r in prices.select(F.substring(F.col("trade_date").cast("string"), 1, 4).alias("year"), "stock_symbol")
        .groupBy("year").agg(F.count_distinct("stock_symbol").alias("n")).collect()
    }
    got = {r["year"]: r["symbols_estimate"] for r in rt.approx_distinct_symbols_by_year(prices).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.02 * n, year


def _rank_ok(values, v, target, n):
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_per_variance_quantiles_within_rank_bound(spark, odd_dir):
    prices = spark.read.parquet(f"{odd_dir}/daily_price.parquet")
    stats = rt.price_stats(prices).where(F.col("per_variance").isNotNull())
    exact = {
        r["year"]: r["v"]
        for r in stats.groupBy("year").agg(F.sort_array(F.collect_list("per_variance")).alias("v")).collect()
    }
    rows = rt.approx_per_variance_quantiles(prices).collect()
    assert {r["year"] for r in rows} == set(exact)
    for r in rows:
        values = exact[r["year"]]
        n = len(values)
        assert r["n"] == n
        assert _rank_ok(values, r["p50"], 0.5 * n, n)
        assert _rank_ok(values, r["p90"], 0.9 * n, n)
