"""One defect per standard rule, and jobs that inject them into copies of a book. The source is never modified."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.money import WIDE_MONEY
from bookwarden.operators.corruption import (
    INJECTED_DEFECTS_COLUMN,
    Addition,
    Defect,
    Duplication,
    Edit,
    inject_defects,
)
from bookwarden.operators.stacking import union_with_source
from bookwarden.plans.testbook.generators import DEFAULT_SEED
from bookwarden.session import run_concurrently
from bookwarden.sources.book import Book, read_book, store_book
from bookwarden.sources.dictionary import AMOUNT_COLUMNS, PRIMARY_KEYS
from bookwarden.sources.warehouse import Warehouse

DAMAGED_NAMESPACE = "damaged"

# Invalid values to inject, and orphan policies that reference a nonexistent customer.
FUTURE_START = date(2027, 3, 1)
FUTURE_BIRTH = date(2030, 1, 1)
INVALID_PROVINCES = ("Unknown", "XX", "Gautng", "Cape Town")
CLAIM_INFLATION = 3
PAYMENT_EXCESS = 250
ORPHAN_POLICIES = [
    (
        f"P{n}",
        "C99999",
        "Life Cover",
        "Broker",
        "In-Force",
        date(2023, 6, 1),
        Decimal(500_000),
        Decimal(350),
        "Monthly",
    )
    for n in range(900_001, 900_013)
]

# Each defect is labelled with the id of the rule that should detect it.
DEFECTS: dict[str, list[Defect]] = {
    "customers": [
        Edit("DQ02", 20, "gender", lambda *_: F.lit(None)),
        Edit("DQ05", 15, "date_of_birth", lambda *_: F.lit(FUTURE_BIRTH)),
        Edit(
            "DQ08",
            18,
            "province",
            lambda _, rng: rng.choice("wrong province", INVALID_PROVINCES),
        ),
    ],
    "policies": [
        Edit("DQ01", 15, "sum_assured", lambda *_: F.lit(None)),
        Edit(
            "DQ03",
            18,
            "monthly_premium",
            lambda premium, _: -F.abs(premium),
            among="status = 'Cancelled'",
        ),
        Edit("DQ04", 10, "start_date", lambda *_: F.lit(FUTURE_START)),
        Duplication("DQ06"),
        Addition("DQ07", ORPHAN_POLICIES),
    ],
    "premiums": [
        Edit(
            "DQ10",
            30,
            "amount",
            lambda amount, _: (amount + PAYMENT_EXCESS).cast(WIDE_MONEY),
            among="status = 'Paid'",
        ),
    ],
    "claims": [
        Edit(
            "DQ09",
            8,
            "claim_amount",
            lambda amount, _: (amount * CLAIM_INFLATION).cast(WIDE_MONEY),
        ),
    ],
}


def plant_defects(book: Book, seed: int = DEFAULT_SEED) -> Book:
    """Inject all defects defined for the given tables, recording each row's defects in the ``planted`` column."""
    spark = next(iter(book.values())).sparkSession
    return run_concurrently(
        spark, lambda table: inject_defects(book[table], DEFECTS[table], seed), book
    )


def _store_book_with_defects(book: Book, warehouse: Warehouse, seed: int) -> Book:
    return store_book(warehouse, plant_defects(book, seed), DAMAGED_NAMESPACE)


def inject_policy_defects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a copy of the policies with null cover, negative premiums, future start dates, a duplicate and orphans."""
    return _store_book_with_defects(
        read_book(spark, source, "policies"), Warehouse(spark, target), seed
    )["policies"]


def inject_customer_defects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a copy of the customers with null genders, future birth dates and invalid provinces."""
    return _store_book_with_defects(
        read_book(spark, source, "customers"), Warehouse(spark, target), seed
    )["customers"]


def inject_amount_defects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write copies with inflated claims and mismatched payments, and return the old and new amount of every record."""
    book = read_book(spark, source, "claims", "premiums")
    with_old_amounts = {
        table: df.withColumn("old_amount", F.col(AMOUNT_COLUMNS[table]))
        for table, df in book.items()
    }
    corrupted_book = _store_book_with_defects(
        with_old_amounts, Warehouse(spark, target), seed
    )
    amounts_by_table = {}
    for table, df in corrupted_book.items():
        renamed_df = df.withColumnsRenamed(
            {PRIMARY_KEYS[table]: "record_id", AMOUNT_COLUMNS[table]: "new_amount"}
        )
        amounts_by_table[table] = renamed_df.select(
            "record_id", "old_amount", "new_amount", INJECTED_DEFECTS_COLUMN
        )
    return union_with_source(amounts_by_table)
