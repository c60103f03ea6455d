"""What messages are about: tags named together, whole conversations, and a word index for search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.functions import hashtags
from rillet.functions.text import simple_upper
from rillet.operators.components import connected_components
from rillet.session import run_dir

#: A word of the index: a maximal run of Unicode letters, decimal digits and '_'.
WORD = "[\\p{L}\\p{Nd}_]+"


def _message_tag_sets(tweets: DataFrame) -> DataFrame:
    """(tweet_id, tags): the different tags of each message that has any, in byte order."""
    tags = F.array_sort(F.array_distinct(hashtags(F.col("text"))))
    return tweets.select("tweet_id", tags.alias("tags")).where(F.size("tags") > 0).distinct()


def player_pairs(tweets: DataFrame) -> DataFrame:
    """(tag_a, tag_b, messages, lift) for tags that stand in one message.

    ``lift`` is how much more often they do so than if tags were drawn
    independently. Only pairs within a message are formed.
    """
    messages = _message_tag_sets(tweets)
    counts = messages.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        messages.select("tags", F.posexplode("tags").alias("place", "tag_a"))
        .select("tag_a", F.explode(F.slice("tags", F.col("place") + 2, F.size("tags"))).alias("tag_b"))
        .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("messages"))
    )
    total = messages.select(F.count(F.lit(1))).scalar()
    lift = F.col("messages").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return (
        pairs.join(counts.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
        .join(counts.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
        .select("tag_a", "tag_b", "messages", lift.alias("lift"))
    )


def player_conversations(tweets: DataFrame) -> DataFrame:
    """(tag, conversations, messages): conversations that name a tag anywhere, and all their messages.

    A conversation is everything joined by replies, in both directions;
    messages that answer the same missing message belong together.
    """
    members = connected_components(tweets.select(F.col("tweet_id").alias("a"), F.col("reply_to_id").alias("b")))

    def placed(messages: DataFrame) -> DataFrame:
        joined = messages.join(members, F.col("tweet_id") == F.col("node"), "left")
        return joined.withColumn("conversation", F.coalesce("component", "tweet_id"))

    sizes = placed(tweets.select("tweet_id").distinct()).groupBy("conversation").agg(F.count(F.lit(1)).alias("size"))
    named = placed(_message_tag_sets(tweets)).select("conversation", F.explode("tags").alias("tag")).distinct()
    return named.join(sizes, "conversation").groupBy("tag").agg(
        F.count(F.lit(1)).alias("conversations"), F.sum("size").alias("messages")
    )


def write_search_index(tweets: DataFrame, path: str, task_messages: int = 50_000) -> None:
    """Store (word, tweet_id, occurrences, weight) ordered by word; fails if ``path`` exists.

    ``weight`` is occurrences x ln(messages with words / messages with this
    word). Files hold ranges of words and their row groups are ordered, so a
    filter on ``word`` skips nearly all of them; a frequent word is spread over
    several files. Words are taken from the texts once. The counts of words in
    over a thousandth of the messages, of which there can be few, go to every
    task, so no task has to hold all messages of a frequent word. There is a
    task per ``task_messages`` rows, so a task's memory does not grow with them.
    """
    spark = tweets.sparkSession
    found = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    tasks = -(-tweets.count() // task_messages) or 1
    messages = tweets.select("tweet_id", "text").repartition(tasks, "tweet_id").select("tweet_id", found.alias("words")).where(F.size("words") > 0).distinct()
    staged = run_dir(spark, "postings")
    (
        messages.select("tweet_id", F.posexplode("words").alias("place", "word")).select("tweet_id", "place", simple_upper(F.col("word")).alias("word"))
        .groupBy("word", "tweet_id").agg(F.count(F.lit(1)).alias("occurrences"), F.count_if(F.col("place") == 0).alias("begun")).write.parquet(staged)
    )
    postings = spark.read.parquet(staged)
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Every message begins with one of its words.
    total = postings.agg(F.coalesce(F.sum("begun"), F.lit(0))).first()[0]
    frequent = F.broadcast(spread.where(F.col("n") * 1000 > total))
    rare = postings.join(frequent, "word", "left_anti").join(spread.where(F.col("n") * 1000 <= total), "word")
    weight = F.col("occurrences") * F.ln(F.lit(total) / F.col("n"))
    (
        postings.join(frequent, "word").unionByName(rare).select("word", "tweet_id", "occurrences", weight.alias("weight"))
        .repartitionByRange(tasks, "word", "tweet_id").sortWithinPartitions("word", "tweet_id").write.parquet(path)
    )


def search(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The messages holding ``word``, heaviest first: (tweet_id, occurrences, weight)."""
    wanted = spark.range(1).select(simple_upper(F.lit(word))).first()[0]
    return spark.read.parquet(path).where(F.col("word") == wanted).select("tweet_id", "occurrences", "weight").orderBy(F.desc("weight"), "tweet_id")
