"""Populate a warehouse with a synthetic book, for testing the checks and reports without real data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.operators.stacking import row_counts
from bookwarden.plans.quality.scorecard import RESULTS_TABLE
from bookwarden.plans.testbook import generators
from bookwarden.plans.testbook.defects import plant_defects
from bookwarden.sources.book import read_table, create_literal_df, store_book
from bookwarden.sources.dictionary import BOOK_SCHEMAS, RULE_RESULTS
from bookwarden.sources.warehouse import Warehouse


def generate_book(
    spark: SparkSession, customers: int, policies: int, seed: int
) -> dict[str, DataFrame]:
    """Generate the four related book tables, with every row passing all rules."""
    clean_policies = generators.generate_policies(spark, policies, customers, seed)
    return {
        "customers": generators.generate_customers(spark, customers, seed),
        "policies": clean_policies,
        "premiums": generators.generate_premiums(clean_policies, seed),
        "claims": generators.generate_claims(clean_policies, seed),
    }


def generate_warehouse(
    spark: SparkSession,
    target: str | None,
    customers: int = 4_000,
    policies: int = 5_000,
    seed: int = generators.DEFAULT_SEED,
) -> DataFrame:
    """Write a test book of the given size with injected defects to ``dw``, reset ``dq.results`` and return row counts.

    Premiums and claims are derived from the policies before injection; ``source_policies`` counts the policies used.
    """
    warehouse = Warehouse(spark, target)
    clean_book = generate_book(spark, customers, policies, seed)
    corrupted_book = {
        table: df.to(BOOK_SCHEMAS[table])
        for table, df in plant_defects(clean_book, seed).items()
    }
    stored = store_book(warehouse, corrupted_book)
    warehouse.replace(RESULTS_TABLE, create_literal_df(spark, [], RULE_RESULTS.toDDL()))
    policy_counts = clean_book["policies"].agg(
        F.count_if(generators.pays_premiums()).alias("premiums"),
        F.count_if(generators.has_claim()).alias("claims"),
    )
    return row_counts(stored).join(
        policy_counts.unpivot([], None, "table_name", "source_policies"),
        "table_name",
        "left",
    )


def book_generate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seed: int = generators.DEFAULT_SEED,
) -> DataFrame:
    """Populate a warehouse with a test book that matches the source's customer and policy row counts."""
    customer_count, policy_count = (
        read_table(spark, source, table).count() for table in ("customers", "policies")
    )
    return generate_warehouse(spark, target, customer_count, policy_count, seed)
