"""From raw documents to training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. All stages except the
last preserve their input columns, regardless of column names. The first stage drops null and blank texts and the
second drops duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.llm import jobs
from bookwarden.llm.decontamination import drop_leaks
from bookwarden.llm.jaccard_join import drop_near_duplicates
from bookwarden.llm.pii import redact_pii
from bookwarden.llm.quality import filter_by_quality
from bookwarden.llm.tables import read, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return filter_by_quality(
        docs,
        jobs.train_quality_model(docs, read(spark, sf_dir, "labels")),
        jobs.QUALITY_THRESHOLD,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into token ID sequences with power-of-two lengths."""
    return jobs.training_sequences(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
