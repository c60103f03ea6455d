"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest reference points, in order. Inverted
lists hold the vectors that name a reference point; two vectors of a list are
candidates if they share at least two of their points, and candidates are
verified by their exact cosine. Long lists are cut into blocks that are
compared block by block, so no task holds a whole list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpoint_root
from .components import merge

PREFIX, SHARED = 8, 2


def reference_points(count: int, dimensions: int, seed: int = 29) -> np.ndarray:
    """Random unit vectors; any table and any number of dimensions can use them without fitting."""
    points = np.random.default_rng((seed, dimensions)).normal(size=(count, dimensions)).astype(np.float32)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def nearest_points(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Each vector's PREFIX nearest reference points, nearest first."""
    near = vectors.astype(np.float32) @ points.T
    top = np.argpartition(near, -PREFIX, axis=1)[:, -PREFIX:]
    order = np.argsort(-np.take_along_axis(near, top, axis=1), axis=1, kind="stable")
    return np.take_along_axis(top, order, axis=1).astype(np.int32)


def _index(count: int, blocks: dict[int, int]):
    """Deal unit vectors out to (point, a, b): the block pairs of each list they stand in."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, lines = batch.column("first").to_numpy(), batch.column("unit").to_pylist()
            widths = np.array([len(line) for line in lines], np.int64) // 8
            for width in np.unique(widths).tolist():
                here = np.flatnonzero(widths == width)
                if width not in points:
                    points[width] = reference_points(count, width)
                near = nearest_points(np.frombuffer(b"".join(lines[i] for i in here), np.float64).reshape(-1, width), points[width])
                rows, lists, left, right = [], [], [], []
                for i, named in zip(here.tolist(), near.tolist(), strict=True):
                    for point in named:
                        n = blocks.get(point, 1)
                        own = int(ids[i]) * 0x9E3779B1 % 2**32 * n >> 32
                        for other in range(n):
                            rows.append(i)
                            lists.append(point)
                            left.append(min(own, other))
                            right.append(max(own, other))
                at = pa.array(rows, pa.int64())
                named = pa.array(list(near[np.searchsorted(here, rows)]), pa.list_(pa.int32()))
                yield pa.record_batch(
                    [pa.array(lists, pa.int32()), pa.array(np.full(len(rows), width, np.int32)), pa.array(left, pa.int32()), pa.array(right, pa.int32()),
                     batch.column("first").take(at), batch.column("copies").take(at), batch.column("unit").take(at), named],
                    names=["point", "width", "a", "b", "first", "copies", "unit", "named"],
                )

    return work


_INDEX = "point int, width int, a int, b int, first long, copies long, unit binary, named array<int>"


def _compare(min_cosine: float, blocks: dict[int, int]):
    """Verify the candidates of one list, or of two of its blocks; a pair counts only in the first list it shares."""

    def work(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first", ignore_index=True)
        point, a, b = (int(group[c].iloc[0]) for c in ("point", "a", "b"))
        ids, copies, n = group["first"].to_numpy(), group["copies"].to_numpy(), len(group)
        unit = np.frombuffer(b"".join(group["unit"]), np.float64).reshape(n, -1)
        named = np.sort(np.stack(group["named"]), axis=1)
        own = ids.astype(object) * 0x9E3779B1 % 2**32 * blocks.get(point, 1) // 2**32 if a != b else None
        marks = np.bitwise_or.reduce(np.uint64(1) << (named % 64).astype(np.uint64), axis=1)
        links, root, step = np.zeros(n, np.int64), np.arange(n), max(1, 250_000 // n)
        for i in range(0, n, step):
            maybe = np.flatnonzero(np.bitwise_count(marks[i : i + step, None] & marks[None, i:]) >= SHARED)
            x, y = np.divmod(maybe, n - i)
            x, y = x[x < y] + i, y[x < y] + i
            if own is not None:
                x, y = x[own[x] != own[y]], y[own[x] != own[y]]
            for j in range(0, len(x), 100_000):
                p, q = x[j : j + 100_000], y[j : j + 100_000]
                close = np.einsum("ij,ij->i", unit[p], unit[q]) >= min_cosine
                p, q = p[close], q[close]
                both = (named[p][:, :, None] == named[q][:, None, :]).any(axis=2)
                first = named[p][np.arange(len(p)), both.argmax(axis=1)] == point
                real = first & (both.sum(axis=1) >= SHARED)
                np.add.at(links, p[real], copies[q[real]])
                np.add.at(links, q[real], copies[p[real]])
                root = merge(root, p[real], q[real])
        some = links > 0
        return pd.DataFrame({"node": ids[some], "links": links[some], "root": ids[root[some]]})

    return work


def near_duplicate_vectors(vectors: DataFrame, *, min_cosine: float = 0.95, block: int = 16384) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors are linked when their cosine, in double precision, is at least
    ``min_cosine``; n_links counts the other vectors linked directly,
    component_id is the smallest vec_id reachable, and kept marks that one.
    Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, nor do vectors of different lengths or
    rows without vec_id. Equal vectors are compared once and counted with
    their number. The number of reference points grows with the table.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    values = F.col("embedding").cast("array<double>")
    sound = F.coalesce(
        (F.size("v") > 0) & F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )
    rows = vectors.select(F.col("vec_id").cast("long"), values.alias("v")).withColumn("v", F.when(sound & F.col("vec_id").isNotNull(), F.col("v")))
    distinct = rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))

    def units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for v in batch.column("v"):
                line = np.asarray(v.values, np.float64)
                line = line / np.abs(line).max()
                lines.append((line / np.sqrt(line @ line)).tobytes())
            yield pa.record_batch([batch.column("first"), batch.column("copies"), pa.array(lines, pa.binary())], names=["first", "copies", "unit"])

    ready = distinct.mapInArrow(units, "first long, copies long, unit binary").checkpoint()
    total = ready.count()
    count = int(min(4096, max(128, 2 ** int(np.ceil(np.log2(max(total, 1) / 64))))))
    sizes = ready.mapInArrow(_index(count, {}), _INDEX).groupBy("point").count().collect()
    blocks = {r["point"]: -(-r["count"] // block) for r in sizes if r["count"] > block}
    found = (
        ready.mapInArrow(_index(count, blocks), _INDEX).groupBy("point", "width", "a", "b")
        .applyInPandas(_compare(min_cosine, blocks), "node long, links long, root long").checkpoint()
    )
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (
        distinct.join(linked, F.col("first") == F.col("node"), "left").drop("node")
        .join(components, F.col("first") == F.col("node"), "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    return rows.join(groups, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
