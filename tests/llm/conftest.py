from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from bookwarden.sources.book import create_literal_df


@pytest.fixture
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition document DataFrames. IDs are sequential from 0 unless provided."""

    def create_docs_df(
        texts: Sequence[str | None], ids: Sequence[int | None] | None = None
    ) -> DataFrame:
        return create_literal_df(
            spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
        ).repartition(3)

    return create_docs_df


@pytest.fixture(scope="session")
def sample_texts(sample_book: str) -> list[str]:
    return (
        pq.read_table(f"{sample_book}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
