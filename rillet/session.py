"""Session-level helpers: where jobs keep the files they write.

Jobs that publish files, tables or checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. On a local master with
no such setting, a fresh temporary folder is created and registered as the
checkpoint directory; on a cluster the setting is required, because a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                "before running jobs that write files"
            )
        configured = tempfile.mkdtemp(prefix="rillet-")
    sc.setCheckpointDir(configured)
    # SparkContext appends a unique subfolder; use the resolved path.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, unique to this call, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe name unique to this call (databases, tables, JDBC schemas)."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
