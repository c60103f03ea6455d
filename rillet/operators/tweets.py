"""Message de-duplication and hashtag counts.

Re-delivered messages repeat the whole row under the same ``tweet_id``, so
one distinct row per id is the same as one row per id. Each count first
reduces a message to the few columns it needs (id, hour, tags) and keeps the
distinct rows - a hash aggregation whose shuffle carries ids and short tag
arrays, not message text - and then aggregates per tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from rillet.functions import hashtags, normalise_tag, tokens

TWEET_COLUMNS = ["tweet_id", "posted_at", "handle", "lang", "reply_to_id", "text"]


def dedup_messages(tweets: DataFrame) -> DataFrame:
    """One row per tweet_id: the distinct rows, since copies are equal in every column.

    Grouping on every column is a hash aggregation; keeping the first row per
    id would need a sort-based aggregation to carry the text along.
    """
    return tweets.select(*TWEET_COLUMNS).distinct()


def hour_of(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def _tag_filter(tags: Sequence[str] | None, normalise: bool) -> Column | None:
    if tags is None:
        return None
    return F.array(*[normalise_tag(F.lit(t)) if normalise else F.lit(t) for t in tags])


def mention_count(tweets: DataFrame, tags: Sequence[str] | None = None) -> DataFrame:
    """(tag, mentions): exact token matches of each tag over distinct messages.

    Tokens are split as in the word count; by default every token starting
    with '#' and having more characters is a tag.
    """
    toks = tokens(F.coalesce(F.col("text"), F.lit("")))
    wanted = _tag_filter(tags, normalise=False)
    if wanted is None:
        keep = F.filter(toks, lambda t: t.startswith("#") & (F.length(t) > 1))
    else:
        keep = F.filter(toks, lambda t: F.array_contains(wanted, t))
    per_message = tweets.select("tweet_id", keep.alias("tags")).where(F.size("tags") > 0).distinct()
    return (
        per_message.select(F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def _message_tags(tweets: DataFrame, tags: Sequence[str] | None, *extra: str) -> DataFrame:
    found = hashtags(F.col("text"))
    wanted = _tag_filter(tags, normalise=True)
    if wanted is not None:
        found = F.filter(found, lambda t: F.array_contains(wanted, t))
    cols = [F.col(c) for c in extra]
    return tweets.select("tweet_id", *cols, found.alias("tags")).where(F.size("tags") > 0).distinct()


def _distinct_tag_occurrences(per_message: DataFrame, *keys: str) -> DataFrame:
    """One row per (message, distinct tag) with the tag's occurrences in that message."""
    return per_message.select(
        *keys,
        F.col("tags"),
        F.explode(F.array_distinct("tags")).alias("tag"),
    ).select(*keys, "tag", F.size(F.filter("tags", lambda t: t == F.col("tag"))).alias("occurrences"))


def player_mentions(tweets: DataFrame, tags: Sequence[str] | None = None) -> DataFrame:
    """(tag, mentions, messages) per case-insensitive hashtag over distinct messages."""
    per_tag = _distinct_tag_occurrences(_message_tags(tweets, tags))
    return per_tag.groupBy("tag").agg(
        F.sum("occurrences").cast("bigint").alias("mentions"),
        F.count(F.lit(1)).alias("messages"),
    )


def hourly_mentions(tweets: DataFrame, tags: Sequence[str] | None = None) -> DataFrame:
    """(hour, tag, mentions): hashtag mentions per UTC posting hour over distinct messages."""
    per_message = _message_tags(tweets.withColumn("hour", hour_of(F.col("posted_at"))), tags, "hour")
    return (
        per_message.select("hour", F.explode("tags").alias("tag"))
        .groupBy("hour", "tag")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def approx_top_hashtags(tweets: DataFrame, share: float = 0.01) -> DataFrame:
    """Hashtags holding at least ``share`` of all mentions, with their mention counts.

    One keyed aggregation (partial counts per task, spilling if needed) gives
    every tag's count; the grand total is a scalar subquery over that small
    result, so no row ever gathers on one task. With the default share of 1%
    every tag above 2% of mentions is kept and none below 0.5%.
    """
    counts = player_mentions(tweets).select("tag", F.col("mentions").cast("double").alias("mentions_estimate"))
    total = counts.select(F.sum("mentions_estimate")).scalar()
    return counts.where(F.col("mentions_estimate") >= total * F.lit(share))
