"""Generate valid, related test tables of any size.

Output is deterministic for a given seed regardless of partitioning, and generation requires no shuffle.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.draws import RandomDraws
from bookwarden.functions.money import MONEY
from bookwarden.operators.survivors import least_rows
from bookwarden.sources import dictionary
from bookwarden.sources.book import read_table

DEFAULT_SEED = 42

# Value distributions for a test book. Shares are percentages and ranges are inclusive.
AGE_RANGE = (18, 75)
SMOKER_SHARES = {"Non-Smoker": 75, "Smoker": 25}
STATUS_SHARES = {"In-Force": 70, "Lapsed": 18, "Cancelled": 7, "Claimed": 5}
START_DATE_RANGE = (date(2016, 1, 1), date(2026, 6, 1))
COVER_RANGE = (20_000, 1_999_999)
PREMIUM_PER_10_000_OF_COVER = (5, 15)
FREQUENCY_SHARES = {"Monthly": 75, "Annual": 25}
PAYMENTS_PER_POLICY = (12, 48)
PAYMENT_SHARES = {"Paid": 92, "Missed": 8}
TRANSACTION_DATE_RANGE = (dictionary.PERIOD_START, dictionary.PERIOD_END)
CLAIM_PERCENT_OF_COVER = (20, 60)
DECISION_SHARES = {"Approved": 75, "Repudiated": 22.5, "Pending": 2.5}

_ROWS_PER_TASK = 250_000
_ID_DIGITS = 9


def _generate_sequence(spark: SparkSession, count: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions)


def _zero_pad(number: Column, width: int) -> Column:
    """Left-pad a number with zeros to ``width``, without truncating longer values."""
    text = number.cast("string")
    return F.concat(F.repeat(F.lit("0"), width - F.length(text)), text)


def _format_id(prefix: str, sequence_number: Column) -> Column:
    return F.concat(F.lit(prefix), _zero_pad(sequence_number, _ID_DIGITS))


def _policy_code(width: int) -> Column:
    """Build a unique code per policy, so that child record ids need no global row numbering.

    For ids in the standard format, the numeric part is encoded in base 36 to keep child ids within their max length.
    """
    is_standard_id = F.col("policy_id").rlike(
        rf"\AP([0-9]{{{_ID_DIGITS}}}|[1-9][0-9]{{{_ID_DIGITS},17}})\z"
    )
    base36_code = _zero_pad(F.conv(F.substr("policy_id", F.lit(2)), 10, 36), width)
    return F.when(is_standard_id, base36_code).otherwise(
        F.concat(F.lit("-"), "policy_id")
    )


def generate_customers(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers 1 to ``count``, all of insurable age on the valuation date."""
    rng = RandomDraws(seed, "id")
    latest_dob = F.add_months(
        F.lit(dictionary.VALUATION_DATE),
        (-12 * rng.integer("age", *AGE_RANGE)).cast("int"),
    )
    return _generate_sequence(spark, count).select(
        _format_id("C", F.col("id")).alias("customer_id"),
        F.date_sub(latest_dob, rng.integer("birthday", 0, 364).cast("int")).alias(
            "date_of_birth"
        ),
        rng.choice("gender", dictionary.GENDERS).alias("gender"),
        rng.weighted("smoker", SMOKER_SHARES).alias("smoker_status"),
        rng.choice("province", dictionary.PROVINCES).alias("province"),
    )


def generate_policies(
    spark: SparkSession, count: int, customer_count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate policies 1 to ``count``, each assigned to a random customer from 1 to ``customer_count``."""
    rng = RandomDraws(seed, "id")
    sum_assured = rng.integer("cover", *COVER_RANGE)
    premium = (
        sum_assured
        * rng.integer("premium", *PREMIUM_PER_10_000_OF_COVER)
        * F.lit(Decimal("0.0001"))
    )
    return _generate_sequence(spark, count).select(
        _format_id("P", F.col("id")).alias("policy_id"),
        _format_id("C", rng.integer("holder", 1, max(customer_count, 1))).alias(
            "customer_id"
        ),
        rng.choice("product", dictionary.PRODUCTS).alias("product"),
        rng.choice("channel", dictionary.CHANNELS).alias("channel"),
        rng.weighted("status", STATUS_SHARES).alias("status"),
        rng.day("start", *START_DATE_RANGE).alias("start_date"),
        sum_assured.cast(MONEY).alias("sum_assured"),
        premium.cast(MONEY).alias("monthly_premium"),
        rng.weighted("frequency", FREQUENCY_SHARES).alias("payment_frequency"),
    )


def pays_premiums() -> Column:
    return F.col("status") != "Cancelled"


def has_claim() -> Column:
    return F.col("status") == "Claimed"


def generate_premiums(policies: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate premium transactions. Policy ids must be unique.

    The number of payments depends only on the policy id, so the row count is the same for every seed.
    """
    payment_count = RandomDraws(0, "policy_id").integer(
        "payments", *PAYMENTS_PER_POLICY
    )
    rng = RandomDraws(seed, "policy_id", "instalment")
    return (
        policies.filter(pays_premiums())
        .select("policy_id", "monthly_premium", _policy_code(7).alias("code"))
        .withColumn("instalment", F.explode(F.sequence(F.lit(1), payment_count)))
        .withColumn("status", rng.weighted("missed", PAYMENT_SHARES))
        .select(
            F.concat(F.lit("PAY"), "code", _zero_pad(F.col("instalment"), 2)).alias(
                "payment_id"
            ),
            "policy_id",
            rng.day("due", *TRANSACTION_DATE_RANGE).alias("payment_date"),
            F.when(F.col("status") == "Paid", F.col("monthly_premium"))
            .otherwise(0)
            .cast(MONEY)
            .alias("amount"),
            "status",
        )
    )


def generate_claims(policies: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one claim per claimed policy, well below its sum assured. Policy ids must be unique."""
    rng = RandomDraws(seed, "policy_id")
    cover_fraction = rng.integer("claim size", *CLAIM_PERCENT_OF_COVER).cast(
        "int"
    ) * F.lit(Decimal("0.01"))
    return policies.filter(has_claim()).select(
        F.concat(F.lit("CLM"), _policy_code(9)).alias("claim_id"),
        "policy_id",
        rng.day("claim date", *TRANSACTION_DATE_RANGE).alias("claim_date"),
        rng.choice("claim type", dictionary.CLAIM_TYPES).alias("claim_type"),
        (F.col("sum_assured") * cover_fraction).cast(MONEY).alias("claim_amount"),
        rng.weighted("decision", DECISION_SHARES).alias("decision"),
    )


def gen_customers(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate valid test customers, matching the source's customer row count."""
    return generate_customers(
        spark, read_table(spark, source, "customers").count(), seed
    )


def gen_policies(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate valid test policies for the test customers, matching the source's policy row count."""
    policy_count, customer_count = (
        read_table(spark, source, table).count() for table in ("policies", "customers")
    )
    return generate_policies(spark, policy_count, customer_count, seed)


def gen_premiums(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate 12 to 48 test transactions for each non-cancelled policy in the source."""
    policies = least_rows(
        read_table(spark, source, "policies"),
        "policy_id",
        ["status", "monthly_premium"],
    )
    return generate_premiums(policies, seed)


def gen_claims(spark: SparkSession, source: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one test claim for each claimed policy in the source."""
    return generate_claims(
        least_rows(
            read_table(spark, source, "policies"),
            "policy_id",
            ["status", "sum_assured"],
        ),
        seed,
    )
