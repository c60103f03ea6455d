"""Model jobs: train, report held-out quality, save the model, return the predictions.

Each job writes ``<out>/model`` (the fitted model) and ``<out>/metrics``
(one row of quality figures) under a fresh folder of the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import models as md
from rillet.plans.stock import dividends, prices
from rillet.session import run_dir
from rillet.sources.tables import read_table


def _publish(spark: SparkSession, trained: md.Trained, target: str) -> None:
    md.save_model(trained.model, f"{target}/model")
    spark.createDataFrame([trained.metrics]).write.mode("errorifexists").parquet(f"{target}/metrics")


def tweet_lang_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn message language from labelled messages; predict it for every unlabelled message id."""
    target = out_dir or run_dir(spark, "tweet_lang_model")
    messages = read_table(spark, data_dir, "tweets").select("tweet_id", "text", "lang").distinct()
    trained = md.train_language_model(messages)
    _publish(spark, trained, target)
    return trained.predictions


def stock_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 4) -> DataFrame:
    """Cluster stock-years by price stability and dividend payout with k-means."""
    target = out_dir or run_dir(spark, "stock_clusters")
    features = md.stock_year_features(prices(spark, data_dir), dividends(spark, data_dir))
    trained = md.cluster_stock_years(features, k=k)
    _publish(spark, trained, target)
    return trained.predictions


def rating_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict next year's price and dividend ratings of every stock from its recent years."""
    target = out_dir or run_dir(spark, "rating_forecast")
    rows = md.forecast_rows(prices(spark, data_dir), dividends(spark, data_dir))
    trained = md.forecast_ratings(rows)
    _publish(spark, trained, target)
    return trained.predictions
