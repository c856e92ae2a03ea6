from pathlib import Path

import pytest

from bookwarden.plans.loading.book_tables import book_load
from bookwarden.plans.metrics import reports
from bookwarden.plans.metrics.views import metric_views_publish
from bookwarden.session import overridden
from bookwarden.sources.book import read_book, store_book
from bookwarden.sources.catalog import PREFIX_SETTING, NameTaken
from bookwarden.sources.warehouse import Warehouse
from tests.support import to_multiset, to_sorted_lines, get_physical_plan, write_table
from tests.worked_book import CLEAN_TABLES, EXAMPLE_TABLES

EXPECTED_METRICS = {
    reports.annualised_premium: [
        "Life Cover|Broker|3|6600.00",
        "Life Cover|Direct|1|200.00",
    ],
    reports.earned_premium: ["Funeral Cover|20.02", "Life Cover|1150.01"],
    reports.incurred_claims: ["Credit Life|2500.00", "Life Cover|1000.00"],
    reports.loss_ratio: [
        "Funeral Cover|20.02|0.00|0.00",
        "Life Cover|1150.01|1000.00|86.96",
    ],
    reports.lapse_rate: [
        "Credit Life|1|0|0.00",
        "Funeral Cover|2|1|50.00",
        "Life Cover|5|0|0.00",
    ],
    reports.persistency: [
        "2020|3|3|100.00",
        "2021|2|0|0.00",
        "2026|1|1|100.00",
        "2027|1|0|0.00",
    ],
    reports.claims_summary: [
        "Death|Approved|3|1200.000000|3600.00",
        "Death|Repudiated|1|1000.010000|1000.01",
        "Disability|Pending|1|900.000000|900.00",
    ],
    reports.exec_summary: ["4|700000.00|6800.00|12.50|452.81"],
}


@pytest.mark.parametrize("report", EXPECTED_METRICS, ids=lambda report: report.__name__)
def test_report_matches_expected_metrics(spark, worked_book, report):
    assert to_sorted_lines(report(spark, worked_book)) == EXPECTED_METRICS[report]


def test_exec_summary_returns_one_row_for_empty_book(spark, empty_book):
    assert to_sorted_lines(reports.exec_summary(spark, empty_book)) == ["0||||"]


def test_loss_ratio_handles_edge_cases(spark, source):
    products = {"P1": "tiny premium", "P2": None, "P3": "reversed", "P4": "no amount"}
    payments = [("P1", "0.01"), ("P2", "10"), ("P3", "5"), ("P3", "-5"), ("P4", None)]
    book = source(
        policies=[
            {"policy_id": policy_id, "product": product}
            for policy_id, product in products.items()
        ],
        premiums=[
            {"policy_id": policy_id, "amount": amount, "status": "Paid"}
            for policy_id, amount in payments
        ],
        claims=[
            {"policy_id": policy_id, "claim_amount": "900000", "decision": "Approved"}
            for policy_id in products
        ],
    )
    assert to_sorted_lines(reports.loss_ratio(spark, book)) == [
        "no amount||900000.00|",
        "reversed|0.00|900000.00|",
        "tiny premium|0.01|900000.00|9000000000.00",
        "|10.00|0.00|0.00",
    ]


def test_loss_ratio_uses_predicate_pushdown_and_column_pruning(spark, worked_book):
    plan = get_physical_plan(reports.loss_ratio(spark, worked_book))
    assert "EqualTo(status,Paid)" in plan
    assert "EqualTo(decision,Approved)" in plan
    assert "ReadSchema: struct<policy_id:string,product:string>" in plan


def count_policies_in_view(spark, namespace="dw"):
    return spark.sql(
        f"SELECT SUM(total_policies) FROM {namespace}.vw_lapse_rate"
    ).first()[0]


def test_published_views_include_new_source_files(spark, source, target):
    book = source(**EXAMPLE_TABLES)
    first_result = to_multiset(metric_views_publish(spark, book, target))
    assert to_multiset(metric_views_publish(spark, book, target)) == first_result
    assert (
        to_sorted_lines(spark.sql("SELECT * FROM dw.vw_lapse_rate"))
        == EXPECTED_METRICS[reports.lapse_rate]
    )

    write_table(
        Path(book, "policies.parquet", "later.parquet"),
        "policies",
        EXAMPLE_TABLES["policies"][:3],
    )
    assert count_policies_in_view(spark) == 11


def test_warehouse_views_reflect_table_updates(spark, worked_book, source, target):
    book_load(spark, worked_book, target)
    metric_views_publish(spark, target, target)
    assert count_policies_in_view(spark) == 8

    store_book(
        Warehouse(spark, target), read_book(spark, source(**CLEAN_TABLES), "policies")
    )
    assert to_sorted_lines(spark.sql("SELECT * FROM dw.vw_lapse_rate")) == [
        "Life Cover|1|0|0.00"
    ]


def test_publishing_does_not_modify_loaded_tables(spark, source, target):
    book = source(policies=[("P1",), ("an id that is too wide",)])
    book_load(spark, book, target)
    metric_views_publish(spark, book, target)
    assert (spark.table("dw.policies").count(), count_policies_in_view(spark)) == (1, 2)


def test_published_views_are_isolated_from_other_warehouses_and_trial_runs(
    spark, worked_book, source, target
):
    metric_views_publish(spark, worked_book, target)
    other_book = source(**CLEAN_TABLES)
    other_target = f"{target}-other"
    with pytest.raises(NameTaken, match="dw belongs to the warehouse"):
        book_load(spark, other_book, other_target)
    with overridden(spark, {PREFIX_SETTING: "demo_"}):
        metric_views_publish(spark, other_book, other_target)
    metric_views_publish(spark, other_book)
    assert [
        count_policies_in_view(spark, namespace)
        for namespace in ("dw", "demo_dw", "trial_dw")
    ] == [8, 1, 1]
