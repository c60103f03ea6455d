"""Text result writers: tab-separated rows, key/value files, sharded and banded folders.

All writers refuse to replace an existing folder and leave Spark's success
marker when the job completes. Text is written unquoted with null as an empty
field and whitespace kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

TSV_OPTIONS = {
    "sep": "\t",
    "quote": "",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
}


def write_tsv(df: DataFrame, path: str) -> None:
    """Headerless tab-separated rows; fails if ``path`` exists."""
    df.write.mode("errorifexists").options(**TSV_OPTIONS).csv(path)


def read_tsv(spark, path: str, schema: str) -> DataFrame:
    """Read a folder written by ``write_tsv`` back with a fixed schema (empty field -> null)."""
    opts = dict(TSV_OPTIONS)
    opts.pop("emptyValue")
    return spark.read.schema(schema).options(**opts).csv(path)


def write_sorted_tsv(df: DataFrame, path: str, sort_cols: list[str], files: int | None = None) -> None:
    """Tab-separated rows sorted by ``sort_cols`` within each file.

    With ``files`` given, rows are range-partitioned into that many files so
    every key lands in exactly one file and the files are ordered among
    themselves; with one file the order is total. Without it, the existing
    partitioning is kept and only each file is sorted.
    """
    out = df
    if files is not None:
        out = out.repartitionByRange(files, *[F.col(c).asc_nulls_first() for c in sort_cols])
    out = out.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in sort_cols])
    write_tsv(out, path)


def write_band_partitioned(df: DataFrame, path: str, band_col: str, sort_cols: list[str]) -> None:
    """One sub-folder per band value (``band=N``), rows sorted within each file; no folder for an empty band."""
    out = df.repartition(band_col).sortWithinPartitions(
        band_col, *[F.col(c).asc_nulls_first() for c in sort_cols]
    )
    out.write.mode("errorifexists").partitionBy(band_col).options(**TSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Parquet folder (exact round trip for any text); fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
