"""Parse lines from collectors' payment files into premium transactions.

Each line holds the five columns of ``premiums``, comma-separated and unquoted. Parsing is strict: a line with a date
or amount in an unexpected format is quarantined for manual review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import any_of, first_matching_label
from bookwarden.functions.dates import parse_iso_date
from bookwarden.functions.money import MONEY
from bookwarden.plans.loading.book_tables import exceeds_max_length
from bookwarden.sources.book import read_table
from bookwarden.sources.dictionary import PAYMENT_LINES, PREMIUMS
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse

STAGING_TABLE = "staging.premiums"
REGISTER_TABLE = "staging.payment_line_register"
QUARANTINE_TABLE = "quarantine.payment_lines"

_AMOUNT_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]{1,2})?\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome`` and, if that is ``loaded``, its five typed fields. Supports streaming DataFrames."""
    fields = {
        name: F.nullif(F.trim(F.get("_fields", position)), F.lit(""))
        for position, name in enumerate(PREMIUMS.names)
    }
    typed_columns = {
        "_day": parse_iso_date(F.col("payment_date")),
        "_money": F.when(
            F.col("amount").rlike(_AMOUNT_PATTERN), F.col("amount").try_cast(MONEY)
        ),
    }
    reject_conditions = {
        "blank": F.isnull("raw_line") | (F.trim("raw_line") == ""),
        "header": F.col("payment_id") == PREMIUMS.names[0],
        "field_count": F.size("_fields") != len(PREMIUMS),
        "no_id": F.isnull("payment_id"),
        "too_long": any_of(exceeds_max_length("premiums").values()),
        "bad_date": F.isnotnull("payment_date") & F.isnull("_day"),
        "bad_amount": F.isnotnull("amount") & F.isnull("_money"),
    }
    values = {name: F.col(name) for name in fields} | {
        "payment_date": F.col("_day"),
        "amount": F.col("_money"),
    }
    return (
        lines.withColumn("_fields", F.split("raw_line", ","))
        .withColumns(fields)
        .withColumns(typed_columns)
        .withColumn("outcome", first_matching_label(reject_conditions, "loaded"))
        .withColumns(
            {
                name: F.when(F.col("outcome") == "loaded", value)
                for name, value in values.items()
            }
        )
        .select(*lines.columns, "outcome", *fields)
    )


def filter_loaded_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("outcome") == "loaded")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines in their raw form, with the rejection ``reason``."""
    return parsed_df.filter(F.col("outcome") != "loaded").select(
        *PAYMENT_LINES.names, F.col("outcome").alias("reason")
    )


def stage_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage or quarantine the lines that are not in the register yet, and return the register.

    The register is written last to keep retries idempotent: a load that fails earlier is rerun with the same batch
    number, which overwrites its partial output.
    """
    batch_number = warehouse.next_number(REGISTER_TABLE)
    if warehouse.numbers(REGISTER_TABLE):
        lines = lines.join(
            warehouse.read(REGISTER_TABLE).select("line_id"), "line_id", "left_anti"
        )
    parsed_df = materialise(parse_lines(lines))
    staged_df = filter_loaded_lines(parsed_df).select(PREMIUMS.names)
    warehouse.append_all(
        {STAGING_TABLE: staged_df, QUARANTINE_TABLE: filter_rejected_lines(parsed_df)},
        batch_number,
    )
    warehouse.append(
        REGISTER_TABLE,
        parsed_df.select("line_id", "outcome", *PREMIUMS.names),
        batch_number,
    )
    return warehouse.read(REGISTER_TABLE)


def payment_file_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest payment lines into ``staging.premiums``, quarantine invalid ones and return each line's outcome."""
    return stage_lines(
        read_table(spark, source, "payment_lines"), Warehouse(spark, target)
    )
