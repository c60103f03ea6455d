"""Token and hashtag rules, laws between the text jobs, and approximate answers against exact ones."""

import datetime as dt

from pyspark.sql import functions as F

from rillet.operators import tweets as tw
from rillet.operators import words as wd


def test_token_separators(spark):
    # Made up for the test: tokens joined by vertical tab and no-break space, runs of separators.
    lines = spark.createDataFrame([(" a\tb  c\x0bd e\xa0f A,",), ("   ",), ("\f\r\n",)], "value string")
    assert [r["word"] for r in wd.tokenize(lines).collect()] == ["a", "b", "c\x0bd", "e\xa0f", "A,"]
    assert [r["pos"] for r in wd.tokenize(lines).collect()] == [1, 2, 3, 4, 5]


def test_countries_sample(spark):
    line = "Brazil Spain Argentina Germany Italy England Netherlands Uruguay Chile Peru France"
    counts = wd.word_count(spark.createDataFrame([(line,)], "value string")).collect()
    assert len(counts) == 11 and all(r["count"] == 1 for r in counts)


def test_word_laws(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/text_lines.parquet")
    counts = wd.word_count(lines)
    totals = wd.word_totals(lines).first()
    agg = counts.agg(F.count(F.lit(1)).alias("n"), F.sum("count").alias("s")).first()
    assert totals["distinct_words"] == agg["n"]
    assert totals["tokens"] == agg["s"] == wd.tokenize(lines).count()
    assert totals["lines"] == lines.count()
    assert counts.where(F.col("word").rlike("[ \\t\\n\\r\\f]") | (F.col("word") == "")).count() == 0
    estimate = wd.approx_distinct_words(lines).first()[0]
    assert abs(estimate - agg["n"]) <= 0.02 * agg["n"]


def test_top_words_order(spark):
    lines = spark.createDataFrame([("b a c b a z",), ("a",)], "value string")
    got = [tuple(r) for r in wd.top_words(lines, 3).collect()]
    assert got == [(1, "a", 3), (2, "b", 2), (3, "c", 1)]


def test_empty_text_totals(spark):
    lines = spark.createDataFrame([("  ",), ("",)], "value string")
    assert tuple(wd.word_totals(lines).first()) == (2, 0, 0)
    assert wd.approx_distinct_words(lines).first()[0] == 0.0


def _tweets(spark, rows):
    schema = "tweet_id bigint, posted_at timestamp, handle string, lang string, reply_to_id bigint, text string"
    return spark.createDataFrame(rows, schema)


def test_hashtags_and_copies(spark):
    t0 = dt.datetime(2024, 1, 14, 10, 5)
    # Made up for the test: messages with tag spellings and one re-delivered copy.
    rows = [
        (1, t0, "@a", "en", None, "#Valdrin wins (#VALDRIN) #VALDRIN's day"),
        (1, t0, "@a", "en", None, "#Valdrin wins (#VALDRIN) #VALDRIN's day"),
        (2, t0 + dt.timedelta(hours=1), "@b", None, 1, "go #valdrin, #Okorafe!"),
        (3, t0, "@c", "fr", None, None),
    ]
    df = _tweets(spark, rows)
    got = {r["tag"]: (r["mentions"], r["messages"]) for r in tw.player_mentions(df).collect()}
    assert got == {"#VALDRIN": (4, 2), "#OKORAFE": (1, 1)}
    exact = {r["tag"]: r["mentions"] for r in tw.mention_count(df).collect()}
    # Exact tokens: '(#VALDRIN)' does not start with '#', so it is not a tag here.
    assert exact == {"#Valdrin": 1, "#VALDRIN's": 1, "#valdrin,": 1, "#Okorafe!": 1}
    hourly = {(r["hour"].hour, r["tag"]): r["mentions"] for r in tw.hourly_mentions(df).collect()}
    assert hourly == {(10, "#VALDRIN"): 3, (11, "#VALDRIN"): 1, (11, "#OKORAFE"): 1}
    assert tw.dedup_messages(df).count() == 3
    limited = {r["tag"] for r in tw.player_mentions(df, ["#okorafe"]).collect()}
    assert limited == {"#OKORAFE"}


def test_top_hashtags_bounds(spark, mid_dir):
    df = spark.read.parquet(f"{mid_dir}/tweets.parquet")
    exact = {r["tag"]: r["mentions"] for r in tw.player_mentions(df).collect()}
    total = sum(exact.values())
    got = {r["tag"]: r["mentions_estimate"] for r in tw.approx_top_hashtags(df).collect()}
    for tag, m in exact.items():
        if m >= 0.02 * total:
            assert tag in got
        if m < 0.005 * total:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.01 * exact[tag]


def test_tags_upper_case_one_character_at_a_time(spark):
    t0 = dt.datetime(2024, 1, 20, 9, 0)
    # Made up for the test: tags with letters whose full upper-case form is longer.
    df = _tweets(spark, [(9, t0, "@x", "de", None, "#Straße #straße #éTé #𐐨a")])
    got = {r["tag"]: r["mentions"] for r in tw.player_mentions(df).collect()}
    assert got == {"#STRAßE": 2, "#ÉTÉ": 1, "#𐐀A": 1}
