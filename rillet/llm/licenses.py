"""License statements in documents, found by diagonal voting.

Every pair of neighbouring words is hashed and joined with the pairs of short
license templates. A hit at word p of a document and word t of a template
votes for the diagonal p - t. Votes of neighbouring diagonals are merged, so a
few added or missing words do no harm. A statement counts if enough of the
template's pairs, each once and in the template's order, voted for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that must stand word for word, with the license each names.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Longer statements, found also when a few words differ.
STATEMENTS = (
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("this program is free software you can redistribute it and or modify it", "gpl"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by", "cc-by"),
    ("licensed under a creative commons attribution", "cc-by"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
)
_WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = 2


def _template_pairs(docs: DataFrame) -> DataFrame:
    """The word pairs of all templates: pair hash, template, place, pairs in the template, label, exact."""
    rows = [
        (number, place, words[place], words[place + 1], len(words) - 1, label, exact)
        for number, (text, label, exact) in enumerate([(*p, True) for p in PHRASES] + [(*s, False) for s in STATEMENTS])
        for words in [text.split()] for place in range(len(words) - 1)
    ]
    table = docs.sparkSession.createDataFrame(rows, "template int, at int, one string, two string, pairs int, label string, exact boolean")
    return F.broadcast(table.select(F.xxhash64("one", "two").alias("hash"), "template", "at", "pairs", "label", "exact"))


def _longest_chain(votes: Column) -> Column:
    """Most votes (place, at) that rise in both, each at most _GAP diagonals from the one before."""

    def link(chains: Column, vote: Column) -> Column:
        shift = vote["place"] - vote["at"]
        before = F.filter(chains, lambda c: (c["at"] < vote["at"]) & (c["place"] < vote["place"]) & (F.abs(shift - c["place"] + c["at"]) <= _GAP))
        length = F.coalesce(F.array_max(F.transform(before, lambda c: c["length"])), F.lit(0)) + 1
        return F.array_append(chains, F.struct(vote["place"].alias("place"), vote["at"].alias("at"), length.alias("length")))

    none = F.array().cast("array<struct<place: int, at: int, length: int>>")
    return F.aggregate(F.array_sort(votes), none, link, lambda chains: F.array_max(F.transform(chains, lambda c: c["length"])))


def scan_licenses(docs: DataFrame, min_share: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of PHRASES, first_word and last_word are their
    smallest and largest start; base_labels names their licenses, ``labels``
    those of STATEMENTS as well (sorted, comma-joined). score is the best
    share of a template's pairs in one statement, 0 without any. Null and empty
    texts have no words. The text is split once; only hits and each text's
    first word are shuffled.
    """
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.regexp_extract_all(F.lower("text"), F.lit(_WORDS), F.lit(0)).alias("words")
    )
    hits = (
        words.select("row", "doc_id", "words", F.posexplode_outer("words").alias("place", "word"))
        .select("row", "doc_id", "place", F.greatest(F.size("words"), F.lit(0)).cast("long").alias("n"), F.xxhash64("word", F.get("words", F.col("place") + 1)).alias("hash"))
        .join(_template_pairs(docs), "hash", "left").where("template is not null or coalesce(place, 0) = 0")
    )
    # A chain is shorter than a stretch of (1 + _GAP) * pairs words, so it lies within one of the overlapping double stretches.
    line, stretch = F.col("place") - F.col("at"), F.floor(F.col("place") / ((1 + _GAP) * F.col("pairs"))).cast("int")
    spans = (
        hits.withColumn("span", F.explode(F.when(F.col("exact"), F.array(line)).when(~F.col("exact"), F.array(stretch - 1, stretch)).otherwise(F.array(F.lit(0)))))
        .groupBy("row", "doc_id", "n", "template", "pairs", "label", "exact", "span")
        .agg(F.min(line).cast("long").alias("start"), F.collect_set(F.struct("place", "at")).alias("votes"))
        .withColumn("places", F.size(F.array_distinct("votes.at")))
        .withColumn("share", F.when(F.col("exact"), F.col("places")).when(F.col("places") >= min_share * F.col("pairs"), _longest_chain(F.col("votes"))) / F.col("pairs"))
    )
    base = F.col("exact") & (F.col("share") == 1)
    found = base | (~F.col("exact") & (F.col("share") >= min_share))
    names = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("row", "doc_id").agg(
        F.max("n").alias("n_words"), F.count_if(F.coalesce(base, F.lit(False))).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        names(base).alias("base_labels"), names(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def _windows(texts: DataFrame, keep: list[str], width: int) -> DataFrame:
    """``keep``, size, place and hash for every window of ``width`` words in the column text."""
    words = texts.select(*keep, F.regexp_extract_all(F.lower("text"), F.lit(_WORDS), F.lit(0)).alias("words"))
    line = [F.get("words", F.col("place") + n) for n in range(width)]
    return words.select(*keep, "words", F.posexplode("words").alias("place", "word")).where(F.col("place") + width <= F.size("words")).select(
        *keep, F.size("words").alias("size"), "place", F.xxhash64(*line).alias("hash")
    )


def find_license_texts(docs: DataFrame, templates: DataFrame, *, min_share: float = 0.8, width: int = 5, shift: int = 20) -> DataFrame:
    """Whole license texts in documents: (doc_id, label, first_word, last_word, share), one row per place.

    ``templates`` has label and text, in any number and length. Every window of
    ``width`` words that a document shares with a template votes for the diagonal
    of their two places. Diagonals at most ``shift`` apart are one span: that is what
    added and missing words cause. ``share`` is the part of the template's
    windows, each counted once, that the span holds; spans under
    ``min_share`` or much longer than the template give no row. Of one label's overlapping
    places the best stays. Nulls and texts of fewer than ``width`` words hold nothing.
    """
    sought = _windows(templates.where("label is not null").select("label", "text").distinct().withColumn("template", F.xxhash64("label", "text")), ["template", "label"], width)
    sought = sought.select("template", "label", "hash", F.col("place").alias("at"), (F.col("size") - width + 1).alias("windows"))
    asked = _windows(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), ["row", "doc_id"], width).drop("size")
    one = ["row", "doc_id", "template", "label", "windows"]
    diagonals = (
        asked.join(sought, "hash").groupBy(*one, (F.col("place") - F.col("at")).alias("line"))
        .agg(F.min("place").alias("first"), F.max("place").alias("last"), F.collect_set("at").alias("places"))
    )
    by_line = Window.partitionBy("row", "template").orderBy("line")
    apart = F.coalesce((F.col("line") - F.lag("line").over(by_line) > shift).cast("int"), F.lit(0))
    spans = (
        diagonals.withColumn("apart", apart).withColumn("span", F.sum("apart").over(by_line)).groupBy(*one, "span")
        .agg(F.min("first").alias("first_word"), (F.max("last") + width - 1).alias("last_word"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
        .withColumn("share", F.col("found") / F.col("windows"))
        .where((F.col("share") >= min_share) & (F.col("last_word") - F.col("first_word") < 2 * (F.col("windows") + width)))
    )
    by_place = Window.partitionBy("row", "label").orderBy("first_word", F.desc("last_word"))
    reach = F.max("last_word").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    place = F.sum(F.coalesce((F.col("first_word") > F.col("reach")).cast("int"), F.lit(0))).over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    best = F.max(F.struct("share", -F.col("first_word"), "last_word", "first_word")).alias("best")
    return spans.withColumn("reach", reach).withColumn("place", place).groupBy("row", "doc_id", "label", "place").agg(best).select(
        "doc_id", "label", F.col("best.first_word").cast("long").alias("first_word"), F.col("best.last_word").cast("long").alias("last_word"), "best.share"
    )
