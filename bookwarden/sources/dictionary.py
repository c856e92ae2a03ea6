"""The data dictionary: schemas, maximum string lengths, allowed values and keys for the book and its related feeds.

Constraints are not enforced on read. Nulls, duplicate rows or ids, and orphaned foreign keys are all accepted, because
the purpose of the library is to detect them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from bookwarden.functions.money import MONEY

TEXT = StringType()
DAY = DateType()
INSTANT = TimestampType()
INTEGER = IntegerType()
LONG = LongType()

# Valuation date for generated books, and the default reporting period.
VALUATION_DATE = date(2026, 7, 1)
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2026, 6, 30)

# Number of months between consecutive loads of the book.
CYCLE_MONTHS = 3

# Minimum and maximum insurable age, in calendar years.
YOUNGEST_AGE, OLDEST_AGE = 18, 90

# Allowed values for each categorical column. The provinces are South African.
GENDERS = ("M", "F")
SMOKER_STATUSES = ("Smoker", "Non-Smoker")
PROVINCES = (
    "Gauteng",
    "Western Cape",
    "KwaZulu-Natal",
    "Eastern Cape",
    "Free State",
    "Limpopo",
    "Mpumalanga",
    "North West",
    "Northern Cape",
)
PRODUCTS = (
    "Life Cover",
    "Funeral Cover",
    "Disability Cover",
    "Critical Illness",
    "Credit Life",
)
CHANNELS = ("Broker", "Direct", "Bancassurance", "Tied Agent", "Online")
POLICY_STATUSES = ("In-Force", "Lapsed", "Cancelled", "Claimed")
PAYMENT_FREQUENCIES = ("Monthly", "Annual")
PAYMENT_STATUSES = ("Paid", "Missed")
CLAIM_TYPES = ("Death", "Disability", "Critical Illness", "Retrenchment")
DECISIONS = ("Approved", "Repudiated", "Pending")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMERS = _build_schema(
    customer_id=TEXT, date_of_birth=DAY, gender=TEXT, smoker_status=TEXT, province=TEXT
)
POLICIES = _build_schema(
    policy_id=TEXT,
    customer_id=TEXT,
    product=TEXT,
    channel=TEXT,
    status=TEXT,
    start_date=DAY,
    sum_assured=MONEY,
    monthly_premium=MONEY,
    payment_frequency=TEXT,
)
PREMIUMS = _build_schema(
    payment_id=TEXT, policy_id=TEXT, payment_date=DAY, amount=MONEY, status=TEXT
)
CLAIMS = _build_schema(
    claim_id=TEXT,
    policy_id=TEXT,
    claim_date=DAY,
    claim_type=TEXT,
    claim_amount=MONEY,
    decision=TEXT,
)

POLICY_SUBMISSIONS = _build_schema(
    submission_id=LONG,
    corrects_id=LONG,
    request_type=TEXT,
    captured_at=INSTANT,
    received_at=INSTANT,
    **{field.name: field.dataType for field in POLICIES},
)
PAYMENT_LINES = _build_schema(
    line_id=LONG, file_name=TEXT, received_at=INSTANT, raw_line=TEXT
)
CLAIM_STEPS = _build_schema(
    step_id=LONG,
    claim_id=TEXT,
    step_name=TEXT,
    lane=TEXT,
    occurred_at=INSTANT,
    received_at=INSTANT,
    note=TEXT,
)
CUSTOMER_CORRECTIONS = _build_schema(
    correction_id=LONG,
    customer_id=TEXT,
    field_name=TEXT,
    new_value=TEXT,
    corrected_at=INSTANT,
)
CUSTOM_RULES = _build_schema(
    rule_id=TEXT,
    rule_name=TEXT,
    dimension=TEXT,
    severity=TEXT,
    table_name=TEXT,
    column_name=TEXT,
    check_kind=TEXT,
    low_bound=MONEY,
    high_bound=MONEY,
    allowed_values=ArrayType(TEXT),
)

RULE_RESULTS = _build_schema(
    run_id=INTEGER,
    rule_id=TEXT,
    rule_name=TEXT,
    dimension=TEXT,
    severity=TEXT,
    table_name=TEXT,
    records_checked=LONG,
    records_failed=LONG,
    checked_at=INSTANT,
)

BOOK_SCHEMAS = {
    "customers": CUSTOMERS,
    "policies": POLICIES,
    "premiums": PREMIUMS,
    "claims": CLAIMS,
}
# Table names under which a source may store its previous load.
PRIOR_TABLES = {table: f"{table}_prior" for table in BOOK_SCHEMAS}
SCHEMAS = BOOK_SCHEMAS | {
    **{prior: BOOK_SCHEMAS[table] for table, prior in PRIOR_TABLES.items()},
    "policy_submissions": POLICY_SUBMISSIONS,
    "payment_lines": PAYMENT_LINES,
    "claim_steps": CLAIM_STEPS,
    "customer_corrections": CUSTOMER_CORRECTIONS,
    "custom_rules": CUSTOM_RULES,
}

# Primary key (not enforced), parent table and monetary amount column of each book table.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "policies": "policy_id",
    "premiums": "payment_id",
    "claims": "claim_id",
}
PARENT_TABLES = {"policies": "customers", "premiums": "policies", "claims": "policies"}
AMOUNT_COLUMNS = {
    "policies": "sum_assured",
    "premiums": "amount",
    "claims": "claim_amount",
}

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "customers": {"customer_id": 10, "gender": 10, "smoker_status": 20, "province": 50},
    "policies": {
        "policy_id": 10,
        "customer_id": 10,
        "product": 30,
        "channel": 30,
        "status": 20,
        "payment_frequency": 10,
    },
    "premiums": {"payment_id": 12, "policy_id": 10, "status": 10},
    "claims": {"claim_id": 12, "policy_id": 10, "claim_type": 30, "decision": 15},
}
