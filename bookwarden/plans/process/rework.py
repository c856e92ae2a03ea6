"""Rework caused by data capture errors: resubmitted records and conflicting policy ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.dates import seconds_between
from bookwarden.operators.graphs import connected_components, find_roots
from bookwarden.operators.joins import semi_join, lookup_join
from bookwarden.operators.stacking import union_by_name
from bookwarden.sources.book import Book, read_book, read_table
from bookwarden.sources.scratch import materialise


def trace_corrections(submissions: DataFrame) -> DataFrame:
    """Resolve each submission to the root of its correction chain.

    An edge is kept only if it references a submission captured strictly earlier, which prevents cycles.
    """
    captures = materialise(
        submissions.select("submission_id", "corrects_id", "captured_at").distinct()
    )
    corrections = captures.selectExpr(
        "submission_id AS node", "corrects_id AS parent", "captured_at"
    ).dropna()
    parents = captures.selectExpr("submission_id AS parent", "captured_at AS parent_at")
    edges = lookup_join(corrections, parents, "parent", "inner").filter(
        "parent_at < captured_at"
    )
    descendants = find_roots(edges).toDF("submission_id", "root_id", "depth")

    root_stats = (
        descendants.groupBy("root_id")
        .agg((F.count("*") + 1).alias("family_size"))
        .join(
            captures.selectExpr("submission_id AS root_id", "captured_at AS root_at"),
            "root_id",
        )
    )
    return (
        captures.join(
            lookup_join(descendants, root_stats, "root_id"), "submission_id", "left"
        )
        .join(
            root_stats.selectExpr(
                "root_id AS submission_id", "family_size AS own_family"
            ),
            "submission_id",
            "left",
        )
        .withColumn("root_id", F.coalesce("root_id", "submission_id"))
        .withColumn("family_size", F.coalesce("family_size", "own_family"))
        .withColumn("seconds_since_root", seconds_between("root_at", "captured_at"))
        .select(
            "submission_id",
            "root_id",
            F.col("depth").cast("int"),
            "seconds_since_root",
            "family_size",
        )
        .fillna({"depth": 0, "seconds_since_root": 0, "family_size": 1})
    )


def find_connected_customers(book: Book, submissions: DataFrame) -> DataFrame:
    """Find connected components of customers linked by policies with more than one recorded holder.

    Each holder of a disputed policy is linked only to the holder with the lowest customer ID. This gives the same
    components as linking all pairs, with one edge per holder.
    """
    all_holdings = union_by_name(
        df.select("policy_id", "customer_id") for df in (book["policies"], submissions)
    ).dropna()
    holdings = materialise(semi_join(all_holdings, book["customers"], "customer_id"))
    disputed_policies = materialise(
        holdings.groupBy("policy_id")
        .agg(
            F.min("customer_id").alias("least_holder"),
            F.max("customer_id").alias("greatest_holder"),
        )
        .filter("least_holder != greatest_holder")
        .drop("greatest_holder")
    )
    edges = lookup_join(holdings, disputed_policies, "policy_id", "inner").drop(
        "policy_id"
    )
    components = connected_components(edges).toDF("customer_id", "group_id")
    dispute_counts = disputed_policies.groupBy(
        F.col("least_holder").alias("customer_id")
    ).agg(F.count("*").alias("disputes"))
    group_stats = (
        components.join(dispute_counts, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            F.sum("disputes").alias("disputed_policies"),
        )
    )
    return lookup_join(components, group_stats, "group_id")


def correction_chains(spark: SparkSession, source: str) -> DataFrame:
    """Trace each resubmitted policy record to its original submission to measure rework volume and duration."""
    return trace_corrections(read_table(spark, source, "policy_submissions"))


def linked_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customers linked by conflicting policy ownership so that related conflicts can be resolved together."""
    book = read_book(spark, source, "customers", "policies")
    return find_connected_customers(
        book, read_table(spark, source, "policy_submissions")
    )
