"""The training-data operators with production parameters, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import read_table
from . import alignment, decontaminate, language_model, licenses, mixing, quality, resampling, simhash, token_shards, vectors, warc


def _held_out(parts: int, part: int) -> Column:
    """Whether a document falls into the part that training must not see, by the CRC-32 of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out of the training."""
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), _held_out(7, 2)
    checkpoint_root(spark)
    training = docs.where(~held_out)
    counts = language_model.word_counts(training).checkpoint()
    scores = language_model.score_documents(docs, language_model.fit_language_model(training, counts), counts)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order; returns where each sequence stands."""
    return token_shards.shard_index(spark, token_shards.write_shards(read_table(spark, data_dir, "documents")))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of the training."""
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), _held_out(5, 0)
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, also with changed numbers or names."""
    return decontaminate.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives; returns the records read back from them."""
    return warc.read_archives(spark, warc.write_archives(read_table(spark, data_dir, "pages"))).drop("url")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"))
