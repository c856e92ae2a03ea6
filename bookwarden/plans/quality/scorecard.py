"""Run the standard rules, store the counts in ``dq.results`` and present them as a scorecard."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.functions.dates import add_months, start_of_day
from bookwarden.functions.money import percent_sql
from bookwarden.operators.rules import count_failures
from bookwarden.plans.quality.catalogue import get_standard_rules
from bookwarden.sources.book import Book, read_with_schema_check, read_prior
from bookwarden.sources.dictionary import CYCLE_MONTHS, RULE_RESULTS
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse

RESULTS_TABLE = "dq.results"
SCORECARD_VIEW = "dq.vw_scorecard"
COUNT_COLUMNS = ("records_checked", "records_failed")

_PASS_RATE_SQL = percent_sql("records_checked - records_failed", "records_checked")
_RESULT_SQL = "IF(records_failed = 0, 'PASS', 'FAIL')"
_SCORECARD_SQL = f"""
    SELECT run_id, checked_at,
           ROW_NUMBER() OVER (
               PARTITION BY run_id
               ORDER BY severity = 'Critical' DESC, severity = 'High' DESC, records_failed DESC, rule_id
           ) AS list_position,
           rule_id, rule_name, dimension, severity, records_checked, records_failed,
           {_PASS_RATE_SQL} AS pass_rate_pct, {_RESULT_SQL} AS result
    FROM {{results}}
    WHERE run_id = (SELECT MAX(run_id) FROM {{results}})
"""


def pass_rate() -> Column:
    """Return the percentage of checked records that passed, or null if none were checked."""
    return F.expr(_PASS_RATE_SQL).alias("pass_rate_pct")


def pass_or_fail() -> Column:
    """Return PASS or FAIL. A single failing record fails the rule, even if the pass rate rounds to 100.00."""
    return F.expr(_RESULT_SQL).alias("result")


def with_check_metadata(
    counts: DataFrame, checked_at: datetime | None = None
) -> DataFrame:
    """Prefix ``table_name`` with the warehouse namespace and add ``checked_at``, which defaults to now."""
    return counts.withColumns(
        {
            "table_name": F.concat(F.lit("dw."), "table_name"),
            "checked_at": F.lit(checked_at or clock.now()),
        }
    )


def check_book(
    book: Book,
    warehouse: Warehouse,
    as_of: date | None,
    run_id: int = 1,
    checked_at: datetime | None = None,
) -> DataFrame:
    """Run the standard rules, overwrite ``dq.results`` with their counts, and return the stored results."""
    counts = count_failures(book, get_standard_rules(as_of)).withColumn(
        "run_id", F.lit(run_id).cast("int")
    )
    return warehouse.replace(
        RESULTS_TABLE,
        with_check_metadata(counts, checked_at).select(RULE_RESULTS.names),
    )


def latest_run(results: DataFrame) -> DataFrame:
    """Return the rows with the highest ``run_id``."""
    return results.filter(F.col("run_id") == results.select(F.max("run_id")).scalar())


def build_scorecard(results: DataFrame) -> DataFrame:
    """Build the latest run's scorecard, sorted by severity (Critical, High, other), then descending failure count."""
    scorecard = results.sparkSession.sql(_SCORECARD_SQL, results=results)
    return scorecard.drop("run_id", "checked_at").orderBy("list_position")


def publish_scorecard(warehouse: Warehouse) -> str:
    """Create or replace the scorecard view over the stored results and return its qualified name."""
    warehouse.catalog.define_view(
        SCORECARD_VIEW, _SCORECARD_SQL.format(results=warehouse.register(RESULTS_TABLE))
    )
    return warehouse.catalog.qualified(SCORECARD_VIEW)


def dq_results(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    run_id: int = 1,
    checked_at: datetime | None = None,
) -> DataFrame:
    """Run the standard rules against the book and rebuild ``dq.results``."""
    return check_book(
        read_with_schema_check(spark, source),
        Warehouse(spark, target),
        as_of,
        run_id,
        checked_at,
    )


def dq_scorecard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Check the book, store the results and return a scorecard sorted by severity and failure count."""
    return build_scorecard(
        check_book(
            read_with_schema_check(spark, source), Warehouse(spark, target), as_of
        )
    )


def scorecard_view_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    prior: str | None = None,
    prior_as_of: date | None = None,
) -> DataFrame:
    """Publish ``dq.vw_scorecard`` for dashboards and return its rows for the prior and current loads.

    The view is published once, after the first run. It then reflects the second run and every later ``dq_results`` run.
    """
    warehouse = Warehouse(spark, target)
    as_of = as_of or clock.today()
    prior_as_of = prior_as_of or add_months(as_of, -CYCLE_MONTHS)
    prior_book = read_prior(spark, source, prior)
    current_book = read_with_schema_check(spark, source)
    check_book(prior_book, warehouse, prior_as_of, 1, start_of_day(prior_as_of))
    view = publish_scorecard(warehouse)
    prior_snapshot = materialise(spark.table(view))
    check_book(current_book, warehouse, as_of, 2, start_of_day(as_of))
    return prior_snapshot.unionByName(spark.table(view))
