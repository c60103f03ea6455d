"""Influence of authors by the answers they draw, weighted by the influence of those who answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rillet.session import checkpoint_root


def answers(messages: DataFrame) -> DataFrame:
    """(source, target, n): how often one author answered another; re-delivered messages count once.

    Answers are counted per message and author before the answered message is
    looked up, so a message with very many answers is one row per author.
    """
    posts = messages.select("tweet_id", "handle", "reply_to_id").distinct()
    replies = posts.where("handle is not null and reply_to_id is not null").groupBy(F.col("reply_to_id").alias("tweet_id"), F.col("handle").alias("source"))
    posted = posts.where("handle is not null").select("tweet_id", F.col("handle").alias("target"))
    found = replies.agg(F.count(F.lit(1)).alias("n")).join(posted, "tweet_id").where("source <> target")
    return found.groupBy("source", "target").agg(F.sum("n").alias("n"))


def influential_handles(messages: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, steps: int = 5) -> DataFrame:
    """(handle, answers_received, score) per author.

    An author passes ``damping`` of the own score to those they answered, in
    proportion to the answers, or evenly to all authors if they answered
    nobody; the rest is dealt out evenly. The even parts only scale the
    result, so the scores are found by following answers alone: everyone starts
    with 1 and, step by step, gains what is passed along longer chains of
    answers, until no author gains more than ``tolerance`` of their score.
    Scores then sum to 1. Every ``steps`` steps the state is checkpointed.
    """
    checkpoint_root(messages.sparkSession)
    links = answers(messages).checkpoint()
    given = links.groupBy("source").agg(F.sum("n").alias("given"))
    shares = links.join(given, "source").select("source", "target", (F.col("n") / F.col("given") * damping).alias("share")).checkpoint()
    received = links.groupBy(F.col("target").alias("handle")).agg(F.sum("n").alias("answers_received"))
    authors = messages.where("handle is not null").select("handle").distinct()
    start = authors.join(received, "handle", "left").select("handle", F.coalesce("answers_received", F.lit(0)).alias("answers_received"))
    state = start.withColumns({"gain": F.lit(1.0), "score": F.lit(1.0)}).checkpoint()
    while True:
        for _ in range(steps):
            passed = shares.join(state.select(F.col("handle").alias("source"), "gain").where("gain > 0"), "source")
            gains = passed.groupBy(F.col("target").alias("handle")).agg(F.sum(F.col("share") * F.col("gain")).alias("gain"))
            state = state.drop("gain").join(gains, "handle", "left").select(
                "handle", "answers_received", F.coalesce("gain", F.lit(0.0)).alias("gain"), (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score")
            )
        state = state.checkpoint()
        total, largest = state.agg(F.sum("score"), F.max(F.col("gain") / F.col("score"))).first()
        if not largest or largest < tolerance:
            return state.select("handle", "answers_received", (F.col("score") / (total or 1.0)).alias("score"))
