"""Models trained with Spark ML on the project's own tables.

* message language: hashed character trigrams and logistic regression in
  which every language weighs the same;
* stock-year clusters: k-means over standardised price stability and
  dividend payout, iterated until the centres move less than ``tol``;
* next-year ratings: random forests over a stock-year's ratings and
  statistics, those of the year before and the stock's history so far.

Models score with the fit that was measured on the held-out rows, so each
model is trained once.

All three train on DataFrames the rating and message plans already produce,
so their work grows with the tables. Held-out quality is returned alongside
the predictions: on a random split of the messages, and on the latest year
whose next ratings are known.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Window, functions as F

from rillet.functions import dividend_rating, price_rating
from rillet.operators import ratings as rt
from rillet.session import checkpoint_root

LANGUAGES = ["en", "es", "fr", "de"]


@dataclass
class Trained:
    """A fitted model, the rows it scored and its held-out quality."""

    model: object
    predictions: DataFrame
    metrics: dict[str, float]


def language_pipeline() -> Pipeline:
    """Hashed character trigrams -> logistic regression over the four labels.

    Endings and short words mark a language in every message, also in one
    whose words were never seen; no feature is dropped.
    """
    label = StringIndexer(inputCol="lang", outputCol="_label", stringOrderType="alphabetAsc")
    scaled = IDF(inputCol="_counts", outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", regParam=0.01, maxIter=60)
    return Pipeline(stages=[label, scaled, model])


def _with_text(messages: DataFrame) -> DataFrame:
    """Messages with the trigrams of their lower-case text, a space at both ends; marks and digits count as spaces."""
    letters = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[@#]\S+|[^\p{L}]+", " ")
    # At each letter the two after it are looked at too; a text of two spaces is one short trigram.
    trigrams = F.regexp_extract_all(F.concat(F.lit(" "), letters, F.lit(" ")), F.lit("(?=(.{3}|^.{2}$))."), F.lit(1))
    return messages.withColumn("_trigrams", trigrams)


def train_language_model(messages: DataFrame, holdout: float = 0.2, seed: int = 42, features: int = 1 << 14) -> Trained:
    """Fit on labelled messages minus a held-out fraction, measure accuracy there, predict the unlabelled.

    ``messages`` holds one row per message id (tweet_id, text, lang). The
    model that scores the unlabelled messages is the one whose accuracy is
    reported: it never saw the held-out rows.
    """
    # The split, the fits and the scoring all read the hashed trigrams: they are made once.
    checkpoint_root(messages.sparkSession)
    hashing = HashingTF(inputCol="_trigrams", outputCol="_counts", numFeatures=features, binary=True)
    rows = hashing.transform(_with_text(messages)).select("tweet_id", "lang", "_counts").checkpoint()
    labelled = rows.where(F.col("lang").isin(LANGUAGES))
    # A split sorts its rows whenever it is read, so its parts are kept.
    train, test = (part.checkpoint() for part in labelled.randomSplit([1.0 - holdout, holdout], seed))
    # Each language weighs the same in the fit, however few messages it has.
    counts = {r["lang"]: r["count"] for r in train.groupBy("lang").count().collect()}
    weight = F.lit(1.0)
    for lang, n in counts.items():
        weight = F.when(F.col("lang") == lang, sum(counts.values()) / (len(counts) * n)).otherwise(weight)
    model = language_pipeline().fit(train.withColumn("_weight", weight))
    labels = model.stages[0].labels
    right = F.avg((F.col("_label") == F.col("prediction")).cast("double")).alias("accuracy")
    scored = model.transform(test)
    accuracy = scored.agg(right).first()[0]
    by_language = {f"holdout_accuracy_{r['lang']}": r["accuracy"] for r in scored.groupBy("lang").agg(right).collect()}
    to_lang = IndexToString(inputCol="prediction", outputCol="lang_predicted", labels=labels)
    unlabelled = rows.where(F.col("lang").isNull()).withColumn("lang", F.lit(labels[0]))
    predicted = to_lang.transform(model.transform(unlabelled)).select("tweet_id", "lang_predicted")
    metrics = {"holdout_accuracy": accuracy, "holdout_rows": float(test.count())} | by_language
    return Trained(PipelineModel([hashing, *model.stages]), predicted, metrics)


def stock_year_features(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Per stock-year with a price statistic: per_variance, final_dividend (0 when none), ratings."""
    stats = rt.price_stats(prices).where(F.col("per_variance").isNotNull())
    totals = rt.dividend_total(dividends)
    joined = stats.join(totals, ["stock_symbol", "year"], "left")
    return joined.select(
        "stock_symbol",
        F.col("year").try_cast("int").alias("year"),
        "per_variance",
        F.coalesce(F.col("final_dividend"), F.lit(0.0)).alias("final_dividend"),
        price_rating(F.col("per_variance")).alias("prating"),
        dividend_rating(F.col("final_dividend")).alias("drating"),
    )


def cluster_stock_years(features: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 100,
                        tol: float = 1e-6) -> Trained:
    """k-means clusters of stock-years by price stability and dividend payout.

    The features (one row per stock-year) are checkpointed once and read by
    the scaler and every k-means pass.
    """
    checkpoint_root(features.sparkSession)
    features = features.checkpoint(eager=True)
    assemble = VectorAssembler(inputCols=["per_variance", "final_dividend"], outputCol="_raw")
    scale = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter, tol=tol)
    model = Pipeline(stages=[assemble, scale, kmeans]).fit(features)
    clustered = model.transform(features).select(
        "stock_symbol", "year", "per_variance", "final_dividend", "prating", "drating",
        F.col("cluster").cast("int").alias("cluster"),
    )
    summary = model.stages[-1].summary
    return Trained(model, clustered, {"iterations": float(summary.numIter), "cost": float(summary.trainingCost)})


def forecast_rows(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Stock-year rows with the year before's values as features and the next year's ratings as labels.

    Windows run per symbol over its yearly rows (one row per year), so a
    symbol's window holds at most one row per year of history.
    """
    stats = rt.price_stats(prices)
    totals = rt.dividend_total(dividends)
    yearly = (
        stats.join(totals, ["stock_symbol", "year"], "full_outer")
        .where(F.col("stock_symbol").isNotNull())
        .select(
            "stock_symbol",
            F.col("year").try_cast("int").alias("year"),
            F.coalesce("per_variance", F.lit(-1.0)).alias("per_variance"),
            F.coalesce("final_dividend", F.lit(0.0)).alias("final_dividend"),
            F.coalesce(price_rating(F.col("per_variance")), F.lit(-1)).alias("prating"),
            F.coalesce(dividend_rating(F.col("final_dividend")), F.lit(-1)).alias("drating"),
        )
        .where(F.col("year").isNotNull())
    )
    w = Window.partitionBy("stock_symbol").orderBy("year")
    prev_ok = F.lag("year").over(w) == F.col("year") - 1
    next_ok = F.lead("year").over(w) == F.col("year") + 1
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)

    def history(rating: str, value: str) -> Column:
        """Mean of ``value`` over the stock's rated years up to this one; -1 before the first."""
        return F.coalesce(F.avg(F.when(F.col(rating) >= 0, F.col(value))).over(so_far), F.lit(-1.0))

    return yearly.select(
        "stock_symbol", "year", "per_variance", "final_dividend", "prating", "drating",
        F.when(prev_ok, F.lag("prating").over(w)).otherwise(F.lit(-1)).alias("prev_prating"),
        F.when(prev_ok, F.lag("drating").over(w)).otherwise(F.lit(-1)).alias("prev_drating"),
        F.when(prev_ok, F.lag("per_variance").over(w)).otherwise(F.lit(-1.0)).alias("prev_per_variance"),
        F.when(prev_ok, F.lag("final_dividend").over(w)).otherwise(F.lit(0.0)).alias("prev_final_dividend"),
        F.when(next_ok, F.lead("prating").over(w)).alias("next_prating"),
        F.when(next_ok, F.lead("drating").over(w)).alias("next_drating"),
        history("prating", "per_variance").alias("mean_per_variance"),
        history("prating", "prating").alias("mean_prating"),
        F.avg((F.col("prating") < 0).cast("double")).over(so_far).alias("unrated_prating"),
        history("drating", "final_dividend").alias("mean_final_dividend"),
        history("drating", "drating").alias("mean_drating"),
        F.avg((F.col("drating") < 0).cast("double")).over(so_far).alias("unrated_drating"),
        (F.lead("year").over(w).isNull()).alias("is_latest"),
    )


FORECAST_FEATURES = {
    "prating": ["per_variance", "prating", "prev_prating", "mean_per_variance", "mean_prating", "unrated_prating"],
    "drating": ["final_dividend", "drating", "prev_final_dividend", "prev_drating", "mean_final_dividend", "mean_drating",
                "unrated_drating"],
}


def forecast_ratings(rows: DataFrame, seed: int = 42) -> Trained:
    """Random forests predicting next year's prating and drating; each symbol's latest year is scored.

    A rating of -1 in the features stands for "no rating that year"; the
    classes are the ratings shifted by one, so a predicted "no rating" comes
    back as null. The latest year with known next ratings is held out, as a
    forecast sees no later year either; its accuracy is reported beside that
    of "same rating as this year". The forests measured there also score.
    """
    # One row per stock-year: small next to the price table, and read by every pass.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    shifted = rows.withColumn("_prating_label", (F.col("next_prating") + 1).cast("double")).withColumn(
        "_drating_label", (F.col("next_drating") + 1).cast("double")
    )
    labelled = shifted.where(F.col("next_prating").isNotNull())
    models, metrics, out = {}, {}, shifted.where(F.col("is_latest"))
    last = F.lit(labelled.agg(F.max("year")).first()[0])
    train, test = labelled.where(F.col("year") < last), labelled.where(F.col("year") == last)
    for target, features in FORECAST_FEATURES.items():
        label = f"_{target}_label"
        assemble = VectorAssembler(inputCols=features, outputCol=f"_{target}_features")
        forest = RandomForestClassifier(
            featuresCol=f"_{target}_features", labelCol=label, predictionCol=f"_{target}", numTrees=60, maxDepth=5,
            minInstancesPerNode=4, seed=seed, probabilityCol=f"_{target}_p", rawPredictionCol=f"_{target}_r",
        )
        models[target] = Pipeline(stages=[assemble, forest]).fit(train)
        right = F.avg((F.col(label) == F.col(f"_{target}")).cast("double"))
        same = F.avg((F.col(target) == F.col(f"next_{target}")).cast("double"))
        measured = models[target].transform(test).agg(right, same).first()
        metrics[f"{target}_holdout_accuracy"], metrics[f"{target}_same_as_this_year"] = measured
        out = models[target].transform(out)

    def unshift(c: str):
        return F.when(F.col(c) > 0, (F.col(c) - 1).cast("int"))

    predicted = out.select(
        "stock_symbol",
        (F.col("year") + 1).alias("year"),
        unshift("_prating").alias("prating_predicted"),
        unshift("_drating").alias("drating_predicted"),
    )
    return Trained(models, predicted, metrics)


def save_model(model, path: str) -> None:
    """Save a fitted pipeline model (or a dict of them, one sub-folder each)."""
    if isinstance(model, dict):
        for name, m in model.items():
            m.write().save(f"{path}/{name}")
    else:
        model.write().save(path)


def load_language_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
