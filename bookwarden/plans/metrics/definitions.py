"""Shared definitions of the management metrics.

Metrics are written in Spark SQL because persistent views require SQL text; jobs run the same queries on DataFrames.
Names in braces are placeholders for book tables. Inputs are not deduplicated, so duplicate rows are all counted.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from bookwarden.functions.money import RATIO, percent_sql
from bookwarden.sources.book import Book


@dataclass(frozen=True)
class Metric:
    """A SQL query over the book. ``groups`` lists the grouping columns; all other output columns are measures."""

    groups: tuple[str, ...]
    query: str

    @property
    def tables(self) -> list[str]:
        return sorted({name for _, name, _, _ in Formatter().parse(self.query) if name})

    def on(self, book: Book) -> DataFrame:
        """Compute the metric over a raw, validated or filtered book."""
        tables = {table: book[table] for table in self.tables}
        return book[self.tables[0]].sparkSession.sql(self.query, **tables)


# Annual payers have one instalment per year; all others are treated as having twelve.
_YEARLY_PREMIUM = "monthly_premium * IF(payment_frequency = 'Annual', 1, 12)"

ANNUALISED_PREMIUM = Metric(
    ("product", "channel"),
    f"""
    SELECT product, channel, COUNT(*) AS policy_count,
           CAST(SUM({_YEARLY_PREMIUM}) AS DECIMAL(24,2)) AS annualised_premium_income
    FROM {{policies}}
    WHERE status = 'In-Force' AND monthly_premium > 0
    GROUP BY ALL
    """,
)

_PAID_PER_POLICY = "SELECT policy_id, SUM(amount) AS amount FROM {premiums} WHERE status = 'Paid' GROUP BY ALL"
_APPROVED_PER_POLICY = "SELECT policy_id, SUM(claim_amount) AS amount FROM {claims} WHERE decision = 'Approved' GROUP BY ALL"


def _build_product_metric(per_policy_query: str, measure: str) -> Metric:
    """Build a metric that sums amounts by product, counting each amount once per matching policy row.

    Both sides are pre-aggregated by policy to avoid join skew, and amounts are multiplied by the duplicate count. A hot
    key, such as a group scheme with a third of the payments or an ID with a third of the policy rows, joins as one row.
    """
    return Metric(
        ("product",),
        f"""
        SELECT product, CAST(SUM(amount * copies) AS DECIMAL(24,2)) AS {measure}
        FROM ({per_policy_query})
        JOIN (SELECT policy_id, product, COUNT(*) AS copies FROM {{policies}} GROUP BY ALL) USING (policy_id)
        GROUP BY ALL
        """,
    )


EARNED_PREMIUM = _build_product_metric(_PAID_PER_POLICY, "earned_premium")
INCURRED_CLAIMS = _build_product_metric(_APPROVED_PER_POLICY, "claims_paid")

LOSS_RATIO = Metric(
    ("product",),
    f"""
    SELECT *, {percent_sql("claims_paid", "earned_premium", RATIO)} AS loss_ratio_pct
    FROM (
        SELECT product, earned_premium, COALESCE(claims_paid, 0) AS claims_paid
        FROM ({EARNED_PREMIUM.query}) LEFT JOIN ({INCURRED_CLAIMS.query}) USING (product)
    )
    """,
)


def _build_status_rate_metric(
    group_col: str,
    relation: str,
    status: str,
    total_col: str,
    count_col: str,
    rate_col: str,
) -> Metric:
    """Build a metric with each group's total row count and the count and percentage of rows with ``status``."""
    return Metric(
        (group_col,),
        f"""
        SELECT *, {percent_sql(count_col, total_col)} AS {rate_col}
        FROM (SELECT {group_col}, COUNT(*) AS {total_col}, COUNT_IF(status = '{status}') AS {count_col} FROM {relation} GROUP BY ALL)
        """,
    )


_COHORTS = "(SELECT YEAR(start_date) AS cohort_year, status FROM {policies} WHERE start_date IS NOT NULL)"

LAPSE_RATE = _build_status_rate_metric(
    "product",
    "{policies}",
    "Lapsed",
    "total_policies",
    "lapsed_policies",
    "lapse_rate_pct",
)
PERSISTENCY = _build_status_rate_metric(
    "cohort_year",
    _COHORTS,
    "In-Force",
    "policies_written",
    "still_in_force",
    "persistency_pct",
)

CLAIMS_SUMMARY = Metric(
    ("claim_type", "decision"),
    """
    SELECT claim_type, decision, COUNT(*) AS claim_count,
           AVG(claim_amount) AS avg_claim_amount, SUM(claim_amount) AS total_claim_amount
    FROM {claims}
    GROUP BY ALL
    """,
)

EXEC_SUMMARY = Metric(
    (),
    f"""
    SELECT inforce_policies, total_exposure, CAST(income AS DECIMAL(24,2)) AS annual_premium_income,
           {percent_sql("lapsed", "written")} AS overall_lapse_rate_pct,
           {percent_sql("claimed", "earned", RATIO)} AS overall_loss_ratio_pct
    FROM (
        SELECT COUNT(*) AS written,
               COUNT_IF(status = 'Lapsed') AS lapsed,
               COUNT_IF(status = 'In-Force') AS inforce_policies,
               SUM(sum_assured) FILTER (WHERE status = 'In-Force') AS total_exposure,
               SUM({_YEARLY_PREMIUM}) FILTER (WHERE status = 'In-Force' AND monthly_premium > 0) AS income,
               (SELECT SUM(amount) FROM {{premiums}} WHERE status = 'Paid') AS earned,
               (SELECT SUM(claim_amount) FROM {{claims}} WHERE decision = 'Approved') AS claimed
        FROM {{policies}}
    )
    """,
)

# View names exposed to reporting tools.
VIEWS = {
    "vw_api": ANNUALISED_PREMIUM,
    "vw_loss_ratio": LOSS_RATIO,
    "vw_lapse_rate": LAPSE_RATE,
    "vw_persistency": PERSISTENCY,
    "vw_claims_summary": CLAIMS_SUMMARY,
    "vw_exec_summary": EXEC_SUMMARY,
}
