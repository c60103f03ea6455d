"""Plumbing shared by the streaming jobs: sources, idempotent sinks and run-to-end.

Aggregating streams run in update mode and hand each micro-batch's changed
rows to a *changelog*: ``<path>/batch=<id>`` folders written with overwrite,
so a batch replayed after a failure replaces its own output instead of
adding to it. The current result is the latest row per key across batches,
read from the newest compacted snapshot plus the batches after it.
Appending streams use Spark's file sink, whose metadata log makes each batch
visible exactly once. Every query keeps its offsets and state in its own
checkpoint folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

# Files per micro-batch by default: a backlog is worked off in bounded batches
# instead of one batch holding every file that has landed.
DEFAULT_FILES_PER_BATCH = 1000


def source_path(path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    if path.endswith("/") or "*" in path or "[" in path or "." not in path.rsplit("/", 1)[-1]:
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream, optionally ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path(path))


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch's rows to ``<path>/batch=<id>`` (replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has consumed its input; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def settings_for_new_queries(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Keep the state of queries started inside the block in RocksDB, over ``partitions`` partitions.

    RocksDB holds state on disk, so it may outgrow the executors' memory; it
    replaces only Spark's in-memory default, not another store the session
    names. A stream fixes both settings in its checkpoint when it first
    starts, so they only matter for new checkpoints; the session's own are
    restored afterwards. None keeps the session's number of shuffle partitions.
    """
    wanted = {} if partitions is None else {"spark.sql.shuffle.partitions": str(partitions)}
    if spark.conf.get(STATE_STORE) == _IN_MEMORY:
        wanted[STATE_STORE] = _ROCKSDB
    previous = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def start(writer, spark: SparkSession, available_now: bool = True,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start a configured stream writer; with ``available_now`` run it until its input is consumed."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    with settings_for_new_queries(spark, state_partitions):
        query = writer.start()
        if available_now:
            run_to_end(query)
    return query


def run_update(stream: DataFrame, changelog: str, checkpoint: str, available_now: bool = True,
               state_partitions: int | None = None) -> StreamingQuery:
    """Start an update-mode query feeding a changelog; with ``available_now`` run it to the end."""
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(changelog))
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, stream.sparkSession, available_now, state_partitions)


def run_append(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
               state_partitions: int | None = None) -> StreamingQuery:
    """Start an append-mode query into a Parquet file sink; with ``available_now`` run it to the end."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    return start(writer, stream.sparkSession, available_now, state_partitions)


def _missing(error: Exception) -> bool:
    text = str(error)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def _read_or_none(spark: SparkSession, schema: StructType, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:
        if not _missing(error):
            raise
        return None


def snapshot_root(changelog: str) -> str:
    """Where compacted snapshots of a changelog are kept: ``<changelog>_snapshots/upto=<batch>``."""
    return changelog.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, changelog: str, schema: StructType) -> tuple[DataFrame | None, int]:
    with_upto = StructType(list(schema.fields) + [StructField("upto", LongType())])
    snaps = _read_or_none(spark, with_upto, snapshot_root(changelog))
    if snaps is None:
        return None, -1
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snaps.where(F.col("upto") == upto).drop("upto"), int(upto)


def _current_rows(spark: SparkSession, changelog: str, keys: list[str], schema: StructType) -> DataFrame | None:
    """Every key's latest row with the batch it came from, starting from the newest snapshot."""
    values = [f.name for f in schema.fields if f.name not in keys]
    with_batch = StructType(list(schema.fields) + [StructField("batch", LongType())])
    snapshot, upto = _latest_snapshot(spark, changelog, schema)
    rows = _read_or_none(spark, with_batch, changelog)
    if rows is not None:
        rows = rows.where(F.col("batch") > upto)
    if snapshot is not None:
        snapshot = snapshot.withColumn("batch", F.lit(upto).cast("long"))
        rows = snapshot if rows is None else snapshot.unionByName(rows)
    if rows is None:
        return None
    # A batch has one row per key, so the columns picked one by one belong together; single numbers aggregate by hash.
    return rows.groupBy(*keys).agg(*[F.max_by(v, "batch").alias(v) for v in values], F.max("batch").alias("batch"))


def latest(spark: SparkSession, changelog: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current row of every key: its row in the latest batch that changed it.

    Reads the newest snapshot (see ``compact_changelog``) and only the batch
    folders after it; the batch folders it skips are pruned from the scan by
    their ``batch`` value. Null keys form one group each, like the streaming
    aggregation's own keys.
    """
    current = _current_rows(spark, changelog, keys, schema)
    if current is None:  # no batch has produced output yet
        return spark.createDataFrame([], schema)
    return current.drop("batch")


def compact_changelog(spark: SparkSession, changelog: str, keys: list[str], schema: StructType) -> int | None:
    """Fold every batch so far into a snapshot ``upto=<last batch>``; return that batch number.

    Later reads start from the snapshot, so their cost no longer grows with
    the number of batches. The batch folders themselves are left in place.
    Returns None when there is nothing to compact yet.
    """
    current = _current_rows(spark, changelog, keys, schema)
    if current is None:
        return None
    upto = current.agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    target = f"{snapshot_root(changelog)}/upto={int(upto)}"
    existing = _read_or_none(spark, schema, target)
    if existing is None:
        current.drop("batch").write.mode("errorifexists").parquet(target)
    return int(upto)


# Batches a changelog may gather beyond its newest snapshot before a job compacts it.
COMPACT_EVERY = 100


def compact_if_due(spark: SparkSession, changelog: str, keys: list[str], schema: StructType,
                   every: int = COMPACT_EVERY) -> int | None:
    """Compact the changelog when ``every`` or more batches follow its newest snapshot."""
    _, upto = _latest_snapshot(spark, changelog, schema)
    with_batch = StructType(list(schema.fields) + [StructField("batch", LongType())])
    rows = _read_or_none(spark, with_batch, changelog)
    if rows is None:
        return None
    pending = rows.where(F.col("batch") > upto).select("batch").distinct().count()
    if pending < every:
        return None
    return compact_changelog(spark, changelog, keys, schema)
