"""Jobs that run the operators with production settings, given a Spark session and a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.llm.decontamination import find_leaks
from bookwarden.llm.extraction import extract_main_text
from bookwarden.llm.jaccard_join import similarity_groups
from bookwarden.llm.language import fit_language_model, identify_language
from bookwarden.llm.packing import pack_documents
from bookwarden.llm.pii import find_pii
from bookwarden.llm.pii_patterns import STANDARD_KINDS
from bookwarden.llm.quality import QualityModel, fit_quality_model, score_quality
from bookwarden.llm.tables import assign_fold, read, get_tokenizer_path
from bookwarden.llm.token_counts import count_tokens

QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 4096
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching items."""
    leaks_df = find_leaks(
        read(spark, source_dir, "documents").select("doc_id", "text"),
        read(spark, source_dir, "benchmark"),
    )
    evidence = F.transform(
        "leaks",
        lambda leak: F.concat_ws(":", leak.item_id, leak.start, leak.end, leak.edits),
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(evidence, ",").alias("evidence"),
    )


def _is_quality_holdout() -> Column:
    return assign_fold("doc_id", 5) == 0


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, holding out 20% of the labels for evaluation."""
    return fit_quality_model(docs, labels.filter(~_is_quality_holdout()))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, train_quality_model(docs, read(spark, source_dir, "labels"))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def pii_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the standard-format spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(standard_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    standard_spans = F.filter("pii", lambda span: span.is_standard)
    return find_pii(
        read(spark, source_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, STANDARD_KINDS),
        F.sha2(format_spans(standard_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read(spark, source_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    counts = count_tokens(
        docs, get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read(spark, source_dir, "documents").select(
        "doc_id", "text", "lang", (assign_fold("doc_id", 4) == 2).alias("held_out")
    )
    predictions = identify_language(
        docs.drop("lang"), fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.drop("text")


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences with token ids and their checksum. Each piece is its own sequence, at offset 0."""
    pieces = pack_documents(
        docs,
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LENGTH,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "token_ids",
    )


def packing_manifest(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return a manifest mapping each sequence to its document and token range."""
    return training_sequences(read(spark, source_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return similarity_groups(read(spark, source_dir, "documents"))
