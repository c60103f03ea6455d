"""Score records ``gender,name,age,score``: parsing profiles, rejects and averages.

A record's fields are the line split at each comma with trailing empty fields
dropped; the first field is the gender, kept exactly. Three profiles decide
which lines count:

* ``score_only`` - at least four fields and a strict 32-bit integer score;
  name and age are not looked at.
* ``trimmed`` - at least four fields; age and score are trimmed of control
  characters and spaces. A score that is not a 64-bit integer marks its whole
  (band, gender) group as unusable; an unreadable age falls into band 0.
* ``strict`` - at least four fields and strict 32-bit integer age and score,
  no surrounding spaces allowed. This is the default.

Every line gets a ``reason`` column (null when the line is accepted), so the
accepted rows flow on to aggregation while the rejected ones can be written
aside from the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rillet.functions import (
    age_band,
    control_trim,
    field,
    is_strict_int,
    single_precision_mean,
    split_fields,
    strict_int,
)
from rillet.functions.fields import with_columns_once
from rillet.sources.text import keyvalue_split

PROFILES = ("score_only", "trimmed", "strict")

TOO_FEW_FIELDS = "too_few_fields"
BAD_AGE = "bad_age"
BAD_SCORE = "bad_score"
KEPT = "kept"


def _reason(fields: Column, profile: str) -> Column:
    short = F.size(fields) < F.lit(4)
    age_text, score_text = field(fields, 3), field(fields, 4)
    if profile == "score_only":
        return F.when(short, TOO_FEW_FIELDS).when(~is_strict_int(score_text), BAD_SCORE)
    if profile == "trimmed":
        return F.when(short, TOO_FEW_FIELDS).when(
            ~is_strict_int(control_trim(score_text), "bigint"), BAD_SCORE
        )
    if profile == "strict":
        return (
            F.when(short, TOO_FEW_FIELDS)
            .when(~is_strict_int(age_text), BAD_AGE)
            .when(~is_strict_int(score_text), BAD_SCORE)
        )
    raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def classify_lines(lines: DataFrame, profile: str = "strict", column: str = "value") -> DataFrame:
    """Every line with its parse under ``profile``: line, gender, age, score, band, reason.

    ``reason`` is null for accepted lines. Under ``trimmed`` the score is a
    64-bit integer and an unreadable age gives band 0; elsewhere age and score
    are 32-bit integers and only accepted lines carry them.
    """
    base = with_columns_once(lines.select(F.col(column).alias("line")), _f=split_fields(F.col("line")))
    f = F.col("_f")
    if profile == "trimmed":
        age = strict_int(control_trim(field(f, 3)))
        score = strict_int(control_trim(field(f, 4)), "bigint")
        band = F.coalesce(age_band(age), F.lit(0))
    else:
        age = strict_int(field(f, 3))
        score = strict_int(field(f, 4))
        band = age_band(age)
    return base.select(
        "line",
        field(f, 1).alias("gender"),
        age.alias("age"),
        score.alias("score"),
        band.alias("band"),
        _reason(f, profile).alias("reason"),
    )


def accepted(lines: DataFrame, profile: str = "strict", column: str = "value") -> DataFrame:
    return classify_lines(lines, profile, column).where(F.col("reason").isNull())


def malformed_records(lines: DataFrame, profile: str = "strict", column: str = "value") -> DataFrame:
    """Rejected lines, unchanged, with the first failed check as the reason."""
    return classify_lines(lines, profile, column).where(F.col("reason").isNotNull()).select("line", "reason")


def parse_score_pairs(pairs: DataFrame) -> DataFrame:
    """(gender, score int) from (key, value) pairs split at the first comma.

    The key is the gender; the value's fields are name, age, score and any
    extras. A pair counts when the value has at least three fields and the
    third is a strict 32-bit integer - the same lines as the ``score_only``
    profile of the whole line.
    """
    vf = split_fields(F.col("value"))
    score = strict_int(field(vf, 3))
    return pairs.select(F.col("key").alias("gender"), score.alias("score"), F.size(vf).alias("_n")).where(
        (F.col("_n") >= 3) & F.col("score").isNotNull()
    ).select("gender", "score")


def parse_score(lines: DataFrame, column: str = "value") -> DataFrame:
    """(gender, score int) for each line counted by the ``score_only`` profile."""
    return parse_score_pairs(keyvalue_split(lines, ",", column))


def parse_age_score_text(lines: DataFrame, column: str = "value") -> DataFrame:
    """(gender, 'age,score') with both parts control-trimmed and unchecked, for lines of 4+ fields."""
    rows = with_columns_once(lines.select(column), _f=split_fields(F.col(column))).where(F.size("_f") >= 4)
    text = F.concat(control_trim(field(F.col("_f"), 3)), F.lit(","), control_trim(field(F.col("_f"), 4)))
    return rows.select(field(F.col("_f"), 1).alias("gender"), text.alias("age_score"))


def parse_age_score_struct(lines: DataFrame, column: str = "value") -> DataFrame:
    """(gender, {age, score}) for each line valid under ``strict``."""
    return accepted(lines, "strict", column).select(
        "gender", F.struct(F.col("age").alias("age"), F.col("score").alias("score")).alias("value")
    )


def age_band_records(lines: DataFrame, column: str = "value") -> DataFrame:
    """(gender, age, score, band) for each line valid under ``strict``."""
    return accepted(lines, "strict", column).select("gender", "age", "score", "band")


def extract_records(lines: DataFrame, column: str = "value") -> DataFrame:
    """(gender, age, score) for each valid line, in input order; a narrow plan with no shuffle."""
    return accepted(lines, "strict", column).select("gender", "age", "score")


def avg_score_by_gender(lines: DataFrame, column: str = "value") -> DataFrame:
    """Mean score per gender over ``score_only`` lines: long sum / count in single precision."""
    agg = parse_score(lines, column).groupBy("gender").agg(
        F.sum("score").alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select("gender", single_precision_mean(F.col("_total"), F.col("_n")).alias("avg_score"))


def avg_score_by_band(lines: DataFrame, column: str = "value") -> DataFrame:
    """Mean score per (band, gender) over ``trimmed`` text fields.

    A group containing any line whose score text is not a 64-bit integer gives
    no row. Sums are exact (decimal) before the single-precision division.
    """
    classified = classify_lines(lines, "trimmed", column)
    rows = classified.where(F.col("reason").isNull() | (F.col("reason") == BAD_SCORE))
    agg = rows.groupBy("band", "gender").agg(
        F.sum(F.col("score").cast("decimal(20,0)")).alias("_total"),
        F.count(F.lit(1)).alias("_n"),
        F.count("score").alias("_valid"),
    )
    return agg.where(F.col("_valid") == F.col("_n")).select(
        "band", "gender", single_precision_mean(F.col("_total"), F.col("_n")).alias("avg_score")
    )


def avg_score_by_band_struct(lines: DataFrame, column: str = "value") -> DataFrame:
    """Mean score per (band, gender) over ``strict`` records of integer age and score."""
    rows = parse_age_score_struct(lines, column).select(
        "gender", age_band(F.col("value.age")).alias("band"), F.col("value.score").alias("score")
    )
    agg = rows.groupBy("band", "gender").agg(F.sum("score").alias("_total"), F.count(F.lit(1)).alias("_n"))
    return agg.select("band", "gender", single_precision_mean(F.col("_total"), F.col("_n")).alias("avg_score"))


def validation_report(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines per (profile, outcome) for all three profiles, from one scan of the lines."""
    fields = split_fields(F.col(column))
    outcomes = F.array(
        *[
            F.struct(F.lit(p).alias("profile"), F.coalesce(_reason(F.col("_f"), p), F.lit(KEPT)).alias("outcome"))
            for p in PROFILES
        ]
    )
    exploded = with_columns_once(lines.select(column), _f=fields).select(F.inline(outcomes))
    return exploded.groupBy("profile", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def approx_median_score_by_band(lines: DataFrame, column: str = "value", accuracy: int = 10000) -> DataFrame:
    """Exact n and an approximate median score per (band, gender) of ``strict`` records.

    percentile_approx keeps a bounded quantile summary per group, merged
    across tasks, with rank error at most n / accuracy.
    """
    rows = age_band_records(lines, column)
    return rows.groupBy("band", "gender").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", 0.5, accuracy).cast("double").alias("median_score"),
    )


def score_trend_by_age(lines: DataFrame, column: str = "value") -> DataFrame:
    """Least-squares line score = intercept + slope * age per gender over ``strict`` records.

    Uses the mergeable co-moment aggregates; when every age of a gender is the
    same the slope is null and the intercept is the mean score.
    """
    rows = age_band_records(lines, column).select(
        "gender", F.col("age").cast("double").alias("x"), F.col("score").cast("double").alias("y")
    )
    agg = rows.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
        (F.min("x") < F.max("x")).alias("_ages_differ"),
    )
    slope = F.when(F.col("_ages_differ"), F.col("_cxy") / F.col("_vx"))
    intercept = F.coalesce(F.col("_my") - slope * F.col("_mx"), F.col("_my"))
    return agg.select("gender", "n", slope.alias("slope"), intercept.alias("intercept"))


def score_standings(lines: DataFrame, column: str = "value") -> DataFrame:
    """Every valid record with its place by score within age band and gender, and the group's size.

    Equal scores share a place and the places after them are skipped. A group
    may hold most records, so places come from counting each group's scores,
    of which there are few, and not from sorting its records.
    """
    name = field(split_fields(F.col("line")), 2).alias("name")
    people = accepted(lines, "strict", column).select("band", "gender", name, "age", "score")
    counts = people.groupBy("band", "gender", "score").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("band", "gender")
    higher = F.sum("n").over(group.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    places = counts.select("band", "gender", "score", (F.coalesce(higher, F.lit(0)) + 1).alias("place"), F.sum("n").over(group).alias("group_size"))
    return people.join(places, ["band", "gender", "score"]).select("band", "gender", "name", "age", "score", "place", "group_size")
