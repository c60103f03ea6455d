"""Cases that once gave wrong results: skewed, repeated, escaped or already existing input."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from rillet.functions.text import hashtags
from rillet.operators import models, ratings, scores
from rillet.plans import files
from rillet.sources.tables import read_table


def test_distinct_symbols_are_exact_every_year(spark, small_dir):
    big = os.path.join(os.path.dirname(small_dir), "sf0.1")
    got = {r["year"]: r["symbols_estimate"] for r in ratings.approx_distinct_symbols_by_year(read_table(spark, big, "daily_price")).collect()}
    sql = f"SELECT strftime(trade_date, '%Y'), count(DISTINCT stock_symbol) FROM '{big}/daily_price.parquet' GROUP BY 1"
    assert got == {year: float(n) for year, n in duckdb.connect().execute(sql).fetchall()}


def test_equal_ages_have_no_slope(spark):
    lines = spark.range(0, 196, 1, 4).select(F.format_string("f,Ann,1,%d", F.col("id") % 97).alias("value"))
    assert scores.score_trend_by_age(lines).first()["slope"] is None


def test_greek_tag_is_upper_cased(spark):
    text = spark.createDataFrame([("#ᾳx #ᾀ #straße",)], "text string")
    assert text.select(hashtags(F.col("text"))).first()[0] == ["#ᾼX", "#ᾈ", "#STRAßE"]


def test_language_model_serves_every_language(spark, mid_dir):
    messages = read_table(spark, mid_dir, "tweets").select("tweet_id", "text", "lang").distinct()
    metrics = models.train_language_model(messages).metrics
    assert metrics["holdout_accuracy"] >= 0.9
    assert min(v for k, v in metrics.items() if k.startswith("holdout_accuracy_")) >= 0.8
