"""URL filtering by dated lists: what the lists said when a page was fetched.

List entries name a domain (with all below it) or the start of a path on a
host, and carry a date from which their verdict holds. Each entry's dates
become validity intervals; an as-of join looks every capture up in the
intervals that were open at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

_BUCKETS = 2**20


def url_keys(url: Column) -> Column:
    """The list keys a URL answers to, most specific first: its path prefixes on the host, the host, its parent domains."""
    plain = F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    host = F.regexp_extract(F.lower(F.regexp_extract(plain, r"^[^/?#]*", 0)), r"^(?:.*@)?(.*?)\.?(?::\d*)?$", 1)
    path = F.filter(F.split(F.regexp_extract(plain, r"^[^/?#]*(/[^?#]*)", 1), "/"), lambda part: part != "")
    labels = F.split(host, r"\.")
    # A path prefix or parent domain for each place; the deepest stands first.
    paths = F.transform(F.sequence(F.size(path), F.lit(0), F.lit(-1)), lambda n: F.concat_ws("/", host, F.slice(path, F.lit(1), n)))
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    return F.when(host != "", F.array_distinct(F.concat(paths, domains)))


def validity(entries: DataFrame) -> DataFrame:
    """(entry, history): for each entry its verdicts with the dates from and until which they hold.

    ``entries`` has entry, verdict and since (a date). The verdict ``none``
    ends a listing. Of several verdicts on one day ``block`` wins over
    ``allow`` and both over ``none``. Rows with a null are left out, repeated
    ones count once. An entry's history has one item a day at most.
    """
    rank = F.expr("case verdict when 'block' then 3 when 'allow' then 2 when 'none' then 1 end")
    daily = (
        entries.select(url_keys(F.col("entry"))[0].alias("entry"), rank.alias("rank"), F.col("since").cast("date").alias("since"))
        .where("entry is not null and rank is not null and since is not null").groupBy("entry", "since").agg(F.max("rank").alias("rank"))
    )
    days = F.array_sort(F.collect_list(F.struct("since", "rank")))
    spans = F.transform("days", lambda day, n: F.struct(
        day["since"].alias("since"), F.get("days", n + 1)["since"].alias("until"), F.element_at(F.array(F.lit("none"), F.lit("allow"), F.lit("block")), day["rank"]).alias("verdict")
    ))
    return daily.groupBy("entry").agg(days.alias("days")).select("entry", spans.alias("history"))


def filter_captures(captures: DataFrame, entries: DataFrame, spread: int = 16) -> DataFrame:
    """``captures`` (url, fetched_at and any other columns) with the columns rule, verdict and keep.

    The most specific entry that was listed at fetch time decides; an entry
    whose listing had ended says nothing. ``keep`` is false for ``block``.
    Captures without a rule, a usable URL or a fetch time are kept with null
    rule and verdict. Columns of ``captures`` named rule, verdict or keep are replaced.

    Keys that no list can hold, such as most top-level domains, are dropped
    before any shuffle, by the hashes of the listed ones (``_BUCKETS`` at most).
    The others travel without the capture, and the captures of one listed
    domain are dealt over ``spread`` tasks.
    """
    checkpoint_root(captures.sparkSession)
    own = [c for c in captures.columns if c not in ("rule", "verdict", "keep")]
    numbered = captures.select(F.monotonically_increasing_id().alias("row"), F.struct(*own).alias("capture")).checkpoint()
    lists = validity(entries).withColumn("bucket", F.pmod(F.xxhash64("entry"), F.lit(_BUCKETS)).cast("int")).checkpoint()
    asked = (
        numbered.select("row", F.to_date("capture.fetched_at").alias("day"), F.posexplode(url_keys(F.col("capture.url"))).alias("depth", "entry"))
        .withColumn("bucket", F.pmod(F.xxhash64("entry"), F.lit(_BUCKETS)).cast("int"))
        .join(F.broadcast(lists.select("bucket").distinct()), "bucket", "left_semi").withColumn("part", F.pmod("row", F.lit(spread)))
    )
    copies = lists.select("entry", "history", F.explode(F.expr(f"sequence(0L, {spread - 1}L)")).alias("part"))
    now = F.filter("history", lambda h: (h["since"] <= F.col("day")) & (h["until"].isNull() | (h["until"] > F.col("day"))))
    decided = (
        asked.join(copies, ["entry", "part"]).withColumn("verdict", F.get(now, F.lit(0))["verdict"]).where("verdict != 'none'")
        .groupBy("row").agg(F.min(F.struct("depth", F.col("entry").alias("rule"), "verdict")).alias("found"))
    )
    return numbered.join(decided, "row", "left").select(
        "capture.*", "found.rule", "found.verdict", (F.coalesce("found.verdict", F.lit("allow")) != "block").alias("keep")
    )
