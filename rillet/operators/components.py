"""Connected components of links between ids, by repeated keyed aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rillet.session import checkpoint_root


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with the smallest id among u and all its v."""
    least = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return pairs.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Alternates two star contractions until the links stop changing: every node
    hands its larger neighbours to its smallest one, then every node hands
    over its smaller ones. The number of rounds grows with the logarithm of
    the longest chain. Links with a null end or from an id to itself are
    ignored. Each round is checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and u > v").distinct().checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        large = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _lowest(large)
        edges = (
            small.select(F.explode(F.array(F.struct("v", "low"), F.struct(F.col("u").alias("v"), "low"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.low").alias("v")).where("u > v").distinct().checkpoint()
        )
