"""Model quality on held-out rows, and the physical plans the jobs compile to."""

from pyspark.sql import functions as F

from rillet.operators import models as md
from rillet.operators import tweets as tw
from rillet.plans import files, scores, stock, tweets, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_model_accuracy_and_coverage(spark, mid_dir):
    messages = tw.dedup_messages(spark.read.parquet(f"{mid_dir}/tweets.parquet")).select("tweet_id", "text", "lang")
    trained = md.train_language_model(messages)
    assert trained.metrics["holdout_accuracy"] >= 0.9
    predicted = trained.predictions
    unlabelled = messages.where(F.col("lang").isNull())
    assert predicted.count() == unlabelled.count() == predicted.select("tweet_id").distinct().count()
    assert {r[0] for r in predicted.select("lang_predicted").distinct().collect()} <= set(md.LANGUAGES)


def test_clusters_cover_every_stock_year(spark, small_dir):
    prices = spark.read.parquet(f"{small_dir}/daily_price.parquet")
    dividends = spark.read.parquet(f"{small_dir}/dividends.parquet")
    features = md.stock_year_features(prices, dividends)
    trained = md.cluster_stock_years(features, k=3)
    assert trained.predictions.count() == features.count()
    assert trained.predictions.where(F.col("cluster").isNull()).count() == 0


def test_forecast_one_row_per_symbol(spark, mid_dir):
    prices = spark.read.parquet(f"{mid_dir}/daily_price.parquet")
    dividends = spark.read.parquet(f"{mid_dir}/dividends.parquet")
    rows = md.forecast_rows(prices, dividends)
    predicted = md.forecast_ratings(rows).predictions
    assert predicted.count() == rows.where("is_latest").count() == predicted.select("stock_symbol").distinct().count()


def test_forecast_beats_repeating_this_years_rating(spark, large_dir):
    prices = spark.read.parquet(f"{large_dir}/daily_price.parquet")
    dividends = spark.read.parquet(f"{large_dir}/dividends.parquet")
    metrics = md.forecast_ratings(md.forecast_rows(prices, dividends)).metrics
    for rating in ("prating", "drating"):
        assert metrics[f"{rating}_holdout_accuracy"] > metrics[f"{rating}_same_as_this_year"]


def test_no_python_evaluation_in_plans(spark, small_dir):
    for df in [stock.rating_table(spark, small_dir), words.word_totals(spark, small_dir),
               tweets.player_mentions(spark, small_dir), files.delimited_scan_prices(spark, small_dir),
               scores.score_validation_report(spark, small_dir)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_extract_plan_has_no_exchange(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/score_lines.parquet")
    from rillet.operators import scores as sc

    assert "Exchange" not in _plan(sc.extract_records(lines))


def test_rating_plan_shuffles_each_side_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(stock.rating_table(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(stock.price_stats(spark, small_dir))
    assert "ReadSchema: struct<stock_symbol:string,trade_date:date,closing_price:float>" in plan
    overlap = _plan(stock.symbol_exchange_overlap(spark, small_dir))
    assert "PushedFilters: [IsNotNull(stock_symbol), IsNotNull(trade_date), IsNotNull(xchange)]" in overlap


def test_message_dedup_is_a_hash_aggregation(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/tweets.parquet")
    for df in [tweets.player_mentions(spark, small_dir), tweets.hourly_mentions(spark, small_dir),
               tw.dedup_messages(raw)]:
        assert "SortAggregate" not in _plan(df)


def test_counts_aggregate_partially_before_the_shuffle(spark, small_dir):
    from rillet.operators import scores as sc
    from rillet.operators import words as wd

    text = spark.read.parquet(f"{small_dir}/text_lines.parquet")
    score_lines = spark.read.parquet(f"{small_dir}/score_lines.parquet")
    for df in [wd.word_count(text), stock.price_stats(spark, small_dir), sc.avg_score_by_band_struct(score_lines)]:
        plan = _plan(df)
        assert "partial_" in plan and "Exchange hashpartitioning" in plan


def test_trigrams_of_messages(spark):
    rows = spark.createDataFrame([("Ab 1c!",), ("",), (None,), ("é",)], "text string")
    assert [r["_trigrams"] for r in md._with_text(rows).collect()] == [[" ab", "ab ", "b c", " c ", "c  "], ["  "], ["  "], [" é "]]
