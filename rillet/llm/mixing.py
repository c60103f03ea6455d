"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of blocks of equal word counts, given to sources like seats to
parties: the next block goes to the source with the highest quotient
target / (2 * blocks so far + 1). For a block size this has a closed form, the
target in blocks rounded to the nearest whole number, also for any first part of
the mix; so every shard has a whole quota of each source. Small sources use
finer blocks, halved until their target is a thousand blocks or a block is a word.

A source's documents, in seeded order, form one stream of words that is cut into
blocks. All are taken equally often, but for a seeded, evenly spread choice that
is taken once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

_BUCKETS = 4096
#: Blocks in the target of every source, at least, unless they would be less than a word.
_FINE = 1024


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    words = F.split(F.trim(F.translate(text, "\t\n\x0b\f\r", "     ")), " +")
    return F.coalesce(F.size(F.filter(words, lambda w: w != "")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target): shares of the total size by weight.

    Sources in code-point order, null last, take the weights in turn. A target
    stops at ``max_repeats`` times its source; the excess is shared again by
    weight. In order of capacity per weight the capped sources come first, so
    one pass of running sums finds the final rate. One row per source.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int") + 1)
    by_need = W.orderBy("need", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(W.unboundedPreceding, -1)
    here_on = by_need.rowsBetween(0, W.unboundedFollowing)
    rate = (F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(here_on)
    rows = (
        sizes.withColumn("weight", weight).withColumn("most", max_repeats * F.col("source_size"))
        .withColumn("need", F.col("most") / F.col("weight")).withColumn("rate", rate)
    )
    final = F.min(F.when(F.col("need") > F.col("rate"), F.struct("need", "rate"))).over(W.partitionBy())["rate"]
    return rows.select("source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(final, F.lit(0.0)) * F.col("weight")).alias("target"))


def apportion(targets: DataFrame, blocks: int) -> DataFrame:
    """Add ``own_blocks``, the blocks that a source is cut into, and ``seats``, how many the mix takes, repeats included.

    The largest block is the ``blocks``-th part of all words.
    """
    largest = F.greatest(F.sum("source_size").over(W.partitionBy()) / blocks, F.lit(1.0))
    halvings = F.greatest(F.ceil(F.log2(largest * _FINE / F.greatest("target", F.lit(1.0)))), F.lit(0))
    own = F.greatest(F.round(F.col("source_size") / F.greatest(largest / F.pow(F.lit(2.0), halvings), F.lit(1.0))), F.lit(1.0)).cast("long")
    seats = F.floor(F.col("target") * F.col("own_blocks") / F.greatest("source_size", F.lit(1)) + 0.5).cast("long")
    return targets.withColumn("own_blocks", own).withColumn("seats", seats)


def shard_quotas(seats: DataFrame, shards: int) -> DataFrame:
    """(source, shard, quota): the blocks of each source in each shard of the mix."""
    upto = lambda shard: F.floor(F.col("seats") * shard / shards + 0.5).cast("long")
    each = seats.select("source", "seats", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    return each.select("source", "shard", (upto(F.col("shard") + 1) - upto(F.col("shard"))).alias("quota"))


def _taken_before(at: Column, phase: Column) -> Column:
    """Words that the mix takes from the first ``at`` words of a source."""
    place = at * F.col("own_blocks") / F.col("source_size")
    block, more = F.floor(place), F.col("seats") % F.col("own_blocks") / F.col("own_blocks")
    chosen = lambda blocks: F.floor(blocks * more + phase)
    extra = chosen(block) + (place - block) * (chosen(block + 1) - chosen(block))
    return F.floor(F.expr("seats div own_blocks") * at + extra * F.col("source_size") / F.col("own_blocks") + 1e-6).cast("long")


def mix_sources(
    docs: DataFrame, *, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, blocks: int = 16384, shards: int = 64, seed: int = 17
) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target, taken, copies, shard.

    ``taken`` counts the document's words in the taken blocks, repeats
    included; ``copies`` rounds taken / size to whole documents by a seeded
    draw. ``shard`` is the one whose quota of the source holds the first word
    taken from the document, null if none is. Documents without words take
    nothing. A null source is a source of its own. Order and choice hang on the
    seed and doc_id only, ties on the text's hash.
    """
    sized = docs.select(
        "doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw"), F.xxhash64("text").alias("tie")
    ).withColumn("bucket", F.pmod("draw", F.lit(_BUCKETS)))
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = apportion(source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats), blocks)
    before = F.sum("words").over(W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1))
    streams = (
        buckets.withColumn("offset", F.coalesce(before, F.lit(0))).alias("b").join(sources.alias("s"), F.expr("b.source <=> s.source"))
        .select("b.source", "bucket", "offset", "source_size", "target", "own_blocks", "seats")
    )
    along = W.partitionBy("source", "bucket").orderBy("draw", "doc_id", "tie").rowsBetween(W.unboundedPreceding, 0)
    placed = (
        sized.withColumn("end", F.sum("size").over(along)).alias("d")
        .join(streams.alias("s"), F.expr("d.source <=> s.source and d.bucket = s.bucket"))
        .select("doc_id", "d.source", "size", "draw", "tie", (F.col("offset") + F.col("end")).alias("end"), "source_size", "target", "own_blocks", "seats")
    )
    share = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) / float(1 << 20)
    phase = share("source", F.lit(seed))
    first, last = _taken_before(F.col("end") - F.col("size"), phase), _taken_before(F.col("end"), phase)
    block = F.floor(F.col("first") * F.col("own_blocks") / F.col("source_size"))
    shard = F.least(F.ceil((block + 0.5) * shards / F.col("seats")) - 1, F.lit(shards - 1)).cast("int")
    return placed.withColumn("first", first).withColumn("taken", F.when(F.col("size") > 0, F.least(last - F.col("first"), F.col("size") * max_repeats)).otherwise(0)).select(
        "doc_id", "size", F.col("source_size").cast("long"), "target", F.col("taken").cast("long"),
        F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + share("draw", "tie"))).otherwise(0).cast("int").alias("copies"),
        F.when(F.col("taken") > 0, shard).alias("shard"),
    )


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as mixed: each document stands as many times as its ``copies``; columns unchanged.

    Rows that share a doc_id, or have none, take the largest number of copies among them.
    """
    copies = mix_sources(docs, **options).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("times"))
    both = docs.alias("d").join(copies.alias("m"), F.expr("d.doc_id <=> m.doc_id"))
    return both.select("d.*", F.explode(F.sequence(F.lit(1), F.col("m.times"))).alias("__copy")).drop("__copy")
