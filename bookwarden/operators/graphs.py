"""Graph traversal to any depth in a logarithmic number of iterations, each materialised to avoid recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwarden.operators.joins import lookup_join
from bookwarden.operators.stacking import union_by_name
from bookwarden.sources.scratch import materialise

# Enough for paths of a trillion edges; only a cycle needs more iterations.
_MAX_DOUBLINGS = 41


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Given a forest's ``(node, parent)`` edges, return ``(node, root, depth)`` for every node that has a parent.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the distance covered. Nodes
    that have reached their root leave the active set, so a few deep paths don't force every row through each iteration.
    """
    initial_df = edges_df.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS arrived"
    )
    active_df = materialise(initial_df)
    resolved_dfs = []
    for _ in range(_MAX_DOUBLINGS):
        pointers_df = union_by_name([active_df, *resolved_dfs]).toDF(
            "ancestor", "further", "distance", "ends_at_root"
        )
        updated_df = materialise(
            lookup_join(active_df, pointers_df, "ancestor").select(
                "node",
                F.coalesce("further", "ancestor").alias("ancestor"),
                (F.col("depth") + F.coalesce("distance", F.lit(0))).alias("depth"),
                F.coalesce("ends_at_root", F.lit(True)).alias("arrived"),
            )
        )
        active_df = updated_df.filter(~F.col("arrived"))
        resolved_dfs.append(updated_df.filter("arrived"))
        if active_df.isEmpty():
            return union_by_name(resolved_dfs).select(
                "node", F.col("ancestor").alias("root"), "depth"
            )
    raise ValueError("The links contain a loop.")


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, label each connected ``node`` with the minimum node of its ``component``.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    until every component is a star centred on its minimum node. The number of edges never increases.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.dropna().select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges_df = materialise(edges_df.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialise(
            _small_star(materialise(_large_star(edges_df))).distinct()
        )
    centres_df = edges_df.select(F.col("low").alias("high"), "low").distinct()
    return edges_df.unionByName(centres_df).toDF("node", "component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df).withColumnRenamed("high", "low"), "low"
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges_df, _min_neighbours(edges_df), "high").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "side", "node")
    nodes_df = endpoints_df.groupBy("node").agg(
        (F.bool_or(F.col("side") == "high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
