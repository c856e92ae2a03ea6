import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from bookwarden.functions import dates
from bookwarden.functions.conditions import (
    any_of,
    first_matching_label,
    matching_labels,
)
from bookwarden.functions.draws import RandomDraws
from bookwarden.functions.money import RATIO, percent
from bookwarden.functions.text import normalize_text
from bookwarden.sources.book import create_literal_df


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def test_percent_matches_decimal_arithmetic_with_half_up_rounding(spark):
    rng = random.Random(3)
    cents = [
        (rng.randint(-(10**13), 10**13), rng.randint(1, 10 ** rng.randint(1, 20)))
        for _ in range(300)
    ]
    just_below_midpoint = (10**15 - 1, 2 * 10**19)
    cents += [
        (201, 20_000),
        (-201, 20_000),
        (201, -20_000),
        just_below_midpoint,
        (0, 5),
    ]
    pairs = [(Decimal(part) / 100, Decimal(whole) / 100) for part, whole in cents]
    df = create_literal_df(spark, pairs, "part decimal(24,2), whole decimal(24,2)")

    with localcontext(prec=60):
        expected = [
            (100 * part / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for part, whole in pairs
        ]
    assert [
        row[0] for row in df.select(percent("part", "whole", RATIO)).collect()
    ] == expected


@pytest.mark.parametrize(
    "part, whole", [("1", "0"), ("NULL", "1"), ("1", "CAST(NULL AS INT)")]
)
def test_percent_is_null_for_zero_denominator_or_null_input(spark, part, whole):
    assert evaluate_column(spark, percent(part, whole)) is None


@pytest.mark.parametrize(
    "text",
    ["2026-02-29", "2026-7-01", " 2026-07-01", "2026-07-01\n", "2026-07", "0000-01-01"],
)
def test_parse_iso_date_returns_null_for_invalid_or_malformed_dates(spark, text):
    assert evaluate_column(spark, dates.parse_iso_date(F.lit(text))) is None


@pytest.mark.usefixtures("far_time_zone")
@pytest.mark.parametrize(
    "micros, day",
    [(-1, "1969-12-31"), (0, "1970-01-01"), (86_399_999_999, "1970-01-01")],
)
def test_to_utc_date_ignores_session_time_zone(spark, micros, day):
    assert evaluate_column(
        spark, dates.to_utc_date(F.timestamp_micros(F.lit(micros)))
    ) == date.fromisoformat(day)


def test_normalize_text_changes_only_ascii_letters_and_spaces(spark):
    assert (
        evaluate_column(spark, normalize_text(F.lit("  ÉCOLE İ\u00a0 ")))
        == "École İ\u00a0"
    )


def test_null_condition_is_treated_as_false(spark):
    null_condition = F.lit(None).cast("boolean")
    conditions = {
        "a": null_condition,
        "b": F.lit(True),
        "c": F.lit(False),
        "d": F.lit(True),
    }
    results = F.struct(
        any_of([null_condition]),
        any_of([]),
        first_matching_label(conditions),
        matching_labels(conditions),
    )
    assert tuple(evaluate_column(spark, results)) == (False, False, "b", "b,d")


def test_draws_distinguish_rows_by_null_position(spark):
    df = create_literal_df(spark, [("x", None), (None, "x")], "a string, b string")
    assert (
        df.select(RandomDraws.of_whole_row(1, df.columns).ticket("any"))
        .distinct()
        .count()
        == 2
    )


def test_draws_with_different_salts_are_uncorrelated(spark):
    draws = RandomDraws(1, "id")
    pairs_df = spark.range(40_000).select(
        draws.fraction("one").alias("a"), draws.fraction("other").alias("b")
    )
    assert abs(pairs_df.stat.corr("a", "b")) < 0.025
