"""Score jobs over the ``score_lines`` table (one comma-separated record per row).

Jobs that publish results write text under a fresh folder of the checkpoint
root and set the lines they skip aside as Parquet (lines may hold tabs, so an
unquoted text file could not carry them back exactly).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import scores as sc
from rillet.session import checkpoint_root, run_dir
from rillet.sources.sinks import write_band_partitioned, write_parquet, write_sorted_tsv, write_tsv
from rillet.sources.tables import read_table
from rillet.sources.text import keyvalue_split


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_lines")


def keyvalue_scan(spark: SparkSession, data_dir: str, sep: str = ",") -> DataFrame:
    return keyvalue_split(score_lines(spark, data_dir), sep)


def parse_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.parse_score(score_lines(spark, data_dir))


def parse_age_score_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.parse_age_score_text(score_lines(spark, data_dir))


def parse_age_score_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.parse_age_score_struct(score_lines(spark, data_dir))


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.age_band_records(score_lines(spark, data_dir))


def score_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.validation_report(score_lines(spark, data_dir))


def approx_median_score_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.approx_median_score_by_band(score_lines(spark, data_dir))


def score_trend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.score_trend_by_age(score_lines(spark, data_dir))


def malformed_records(
    spark: SparkSession, data_dir: str, profile: str = "strict", out_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines ``profile`` rejects and publish the average of the accepted ones.

    Writes ``<out>/rejects`` (Parquet: line, reason) and ``<out>/result``
    (the profile's per-group averages as text); returns the quarantined rows.
    """
    target = out_dir or run_dir(spark, "malformed_records")
    lines = score_lines(spark, data_dir)
    write_parquet(sc.malformed_records(lines, profile), f"{target}/rejects")
    averages = {
        "score_only": sc.avg_score_by_gender,
        "trimmed": sc.avg_score_by_band,
        "strict": sc.avg_score_by_band_struct,
    }[profile](lines)
    write_tsv(averages, f"{target}/result")
    return spark.read.parquet(f"{target}/rejects")


def avg_score_by_gender(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        files: int = 2) -> DataFrame:
    """Mean score per gender, published as gender<TAB>avg_score in ``files`` range-sharded files.

    Each gender lands in exactly one file and each file is sorted by gender;
    skipped lines go to ``<out>/skipped``.
    """
    target = out_dir or run_dir(spark, "avg_score_by_gender")
    lines = score_lines(spark, data_dir)
    checkpoint_root(spark)
    result = sc.avg_score_by_gender(lines).checkpoint(eager=True)
    write_sorted_tsv(result, f"{target}/result", ["gender"], files=files)
    write_parquet(sc.malformed_records(lines, "score_only"), f"{target}/skipped")
    return result


def avg_score_by_band(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean score per (band, gender) over trimmed text; one folder per band, sorted by gender."""
    target = out_dir or run_dir(spark, "avg_score_by_band")
    lines = score_lines(spark, data_dir)
    checkpoint_root(spark)
    result = sc.avg_score_by_band(lines).checkpoint(eager=True)
    write_band_partitioned(result, f"{target}/result", "band", ["gender"])
    write_parquet(sc.malformed_records(lines, "trimmed"), f"{target}/skipped")
    return result


def avg_score_by_band_struct(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean score per (band, gender) over typed records; one folder per band, sorted by gender."""
    target = out_dir or run_dir(spark, "avg_score_by_band_struct")
    lines = score_lines(spark, data_dir)
    checkpoint_root(spark)
    result = sc.avg_score_by_band_struct(lines).checkpoint(eager=True)
    write_band_partitioned(result, f"{target}/result", "band", ["gender"])
    write_parquet(sc.malformed_records(lines, "strict"), f"{target}/skipped")
    return result


def map_only_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every valid record as gender<TAB>age<TAB>score, file by file in input order.

    The plan is scan -> filter -> write with no exchange; skipped lines go to
    ``<out>/skipped``. Returns the extracted records.
    """
    target = out_dir or run_dir(spark, "map_only_extract")
    lines = score_lines(spark, data_dir)
    records = sc.extract_records(lines)
    write_tsv(records, f"{target}/result")
    write_parquet(sc.malformed_records(lines, "strict"), f"{target}/skipped")
    return records


def score_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone's place by score within their age band and gender."""
    return sc.score_standings(score_lines(spark, data_dir))
