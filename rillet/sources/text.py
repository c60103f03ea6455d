"""Plain text inputs: one row per line, optionally split into key and value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: column ``value``."""
    return spark.read.text(path)


def key_value(line: Column, sep: str = ",") -> tuple[Column, Column]:
    """Key before the first separator and the value after it; no separator gives (line, '')."""
    parts = F.split(line, "\\Q" + sep + "\\E", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def keyvalue_split(lines: DataFrame, sep: str = ",", column: str = "value") -> DataFrame:
    """(key, value) per line, split at the first separator; nothing is trimmed."""
    key, value = key_value(F.col(column), sep)
    return lines.select(key.alias("key"), value.alias("value"))
