"""Score parsing profiles on a dirty hand-made file, and laws on the given tables."""

import math

import pytest
from pyspark.sql import functions as F

from rillet.operators import scores as sc
from rillet.sources.text import keyvalue_split

# Made up for the test: fourteen score records with typical defects.
DIRTY = [
    "m,a,20,90", "m,b,21,80", "m,c,30,70", "m,d,31,60", "f,e,25, 50", "f,g,old,40", "f,h,35,30",
    "f,i,36,bad", "m,j,22,", "nocomma", "m,k,-1,+10,extra", "x,l,40,2147483648", "y,n,40, ", "y,o,41,20",
]


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame([(v,) for v in DIRTY], "value string")


def _means(df, *keys):
    return {tuple(r[k] for k in keys): r["avg_score"] for r in df.collect()}


def test_score_only_profile(dirty):
    assert _means(sc.avg_score_by_gender(dirty), "gender") == {("f",): 35.0, ("m",): 62.0, ("y",): 20.0}


def test_trimmed_profile_drops_groups_with_bad_scores(dirty):
    got = _means(sc.avg_score_by_band(dirty), "band", "gender")
    assert got == {(0, "f"): 40.0, (1, "f"): 50.0, (0, "m"): 50.0, (1, "m"): 75.0, (2, "m"): 60.0,
                   (2, "x"): 2147483648.0}


def test_strict_profile(dirty):
    got = _means(sc.avg_score_by_band_struct(dirty), "band", "gender")
    assert got == {(2, "f"): 30.0, (0, "m"): 50.0, (1, "m"): 75.0, (2, "m"): 60.0, (2, "y"): 20.0}
    assert sc.extract_records(dirty).count() == 7


def test_reject_reasons(dirty):
    got = {r["line"]: r["reason"] for r in sc.malformed_records(dirty, "strict").collect()}
    assert got == {
        "f,e,25, 50": "bad_score", "f,g,old,40": "bad_age", "f,i,36,bad": "bad_score",
        "m,j,22,": "too_few_fields", "nocomma": "too_few_fields", "x,l,40,2147483648": "bad_score",
        "y,n,40, ": "bad_score",
    }
    trimmed = {r["line"]: r["reason"] for r in sc.malformed_records(dirty, "trimmed").collect()}
    assert trimmed == {"f,i,36,bad": "bad_score", "m,j,22,": "too_few_fields", "nocomma": "too_few_fields",
                       "y,n,40, ": "bad_score"}


def test_validation_report_counts_every_line_per_profile(dirty):
    rows = sc.validation_report(dirty).collect()
    for profile in sc.PROFILES:
        assert sum(r["lines"] for r in rows if r["profile"] == profile) == len(DIRTY)


def test_age_score_text_is_trimmed_but_unchecked(dirty):
    got = {r["age_score"] for r in sc.parse_age_score_text(dirty).collect()}
    assert {"old,40", "25,50", "40,", "-1,+10"} <= got


def test_keyvalue_split(spark):
    # Made up for the test: lines with several, one and no separators.
    lines = spark.createDataFrame([("a,b,c",), ("abc",), ("",), (",x",)], "value string")
    got = [tuple(r) for r in keyvalue_split(lines).collect()]
    assert got == [("a", "b,c"), ("abc", ""), ("", ""), ("", "x")]


def test_integer_rules(spark):
    # Made up for the test: ages with spaces, a sign, Arabic-Indic digits and an overflow.
    lines = spark.createDataFrame(
        [("m,a,20,77",), ("m,a, 20,77",), ("m,a,+20,77",), ("m,a,٢٠,77",), ("m,a,99999999999,77",)],
        "value string",
    )
    assert sc.age_band_records(lines).count() == 2


def test_approx_median_within_rank_bound(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/score_lines.parquet")
    exact = {}
    for r in sc.age_band_records(lines).groupBy("band", "gender").agg(
        F.sort_array(F.collect_list("score")).alias("s")
    ).collect():
        exact[(r["band"], r["gender"])] = r["s"]
    for r in sc.approx_median_score_by_band(lines).collect():
        scores = exact[(r["band"], r["gender"])]
        n = len(scores)
        assert r["n"] == n
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(scores) if v == r["median_score"]]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= tol


def test_trend_matches_least_squares(spark):
    lines = spark.createDataFrame(
        [("m,a,20,50",), ("m,b,30,70",), ("m,c,40,90",), ("f,d,25,60",), ("f,e,25,80",)], "value string"
    )
    got = {r["gender"]: r for r in sc.score_trend_by_age(lines).collect()}
    assert math.isclose(got["m"]["slope"], 2.0) and math.isclose(got["m"]["intercept"], 10.0, abs_tol=1e-9)
    assert got["f"]["slope"] is None and got["f"]["intercept"] == 70.0 and got["f"]["n"] == 2


def test_sample_records(spark):
    # The three sample records of the score walkthrough (third name changed).
    lines = spark.createDataFrame([("m,Albert,31,77",), ("f,Jessica,33,89",), ("m,Sam,20,99",)], "value string")
    assert _means(sc.avg_score_by_gender(lines), "gender") == {("m",): 88.0, ("f",): 89.0}
    expected = {(0, "m"): 99.0, (2, "f"): 89.0, (2, "m"): 77.0}
    assert _means(sc.avg_score_by_band(lines), "band", "gender") == expected
    assert _means(sc.avg_score_by_band_struct(lines), "band", "gender") == expected


def test_trimmed_equals_strict_on_clean_lines(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/score_lines.parquet")
    clean = sc.accepted(lines, "strict").select("line").withColumnRenamed("line", "value")
    trimmed = _means(sc.avg_score_by_band(clean), "band", "gender")
    strict = _means(sc.avg_score_by_band_struct(clean), "band", "gender")
    assert trimmed == strict and len(strict) > 0
