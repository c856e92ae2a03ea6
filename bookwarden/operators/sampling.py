"""Deterministic, exact-size sampling from tables that may contain duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.functions.draws import RandomDraws
from bookwarden.operators.survivors import (
    flag_duplicates,
    row_sort_order,
    get_top_n_per_key,
)
from bookwarden.sources.scratch import materialise


def flag_bottom_k(
    df: DataFrame, sample_specs: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Add a flag column per ``(sort_key, k)``, true for exactly the ``k`` rows with the lowest non-null sort key.

    A single pass finds every sample's cutoff, the first excluded sort key, and rows are flagged by comparing with it.
    Duplicates tied at the cutoff are ranked only when some of them are needed to reach ``k``.
    """
    if not sample_specs:
        return df
    sort_keys, sample_sizes = zip(*sample_specs.values())
    sort_keys_df = df.select(
        F.posexplode(F.array(*sort_keys)).alias("choice", "ticket")
    ).dropna()
    if len(sample_specs) == 1:
        lowest_rows = sort_keys_df.orderBy("ticket").head(max(sample_sizes) + 1)
    else:
        lowest_rows = get_top_n_per_key(
            sort_keys_df, ["choice"], [F.asc("ticket")], max(sample_sizes) + 1, "place"
        ).collect()
    for index, (flag_column, (sort_key, k)) in enumerate(sample_specs.items()):
        df = _flag_below_cutoff(
            df,
            sort_key,
            k,
            sorted(row.ticket for row in lowest_rows if row.choice == index),
            flag_column,
        )
    return df


def _flag_below_cutoff(
    df: DataFrame, sort_key: Column, k: int, lowest_keys: list[int], flag_column: str
) -> DataFrame:
    if len(lowest_keys) <= k:
        return df.withColumn(flag_column, sort_key.isNotNull())
    cutoff = lowest_keys[k]
    below_cutoff = F.coalesce(sort_key < cutoff, F.lit(False))
    at_cutoff = sort_key.eqNullSafe(cutoff)
    ties_needed = k - lowest_keys.index(cutoff)
    if not ties_needed:
        return df.withColumn(flag_column, below_cutoff)
    ties_df = flag_duplicates(
        df.filter(at_cutoff),
        [],
        row_sort_order(df.columns),
        flag_column,
        keep=ties_needed,
    )
    return (
        df.filter(~at_cutoff)
        .withColumn(flag_column, below_cutoff)
        .unionByName(ties_df.withColumn(flag_column, ~F.col(flag_column)))
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, adding ``stratum_rows`` and ``sample_weight``.

    Each row, including each duplicate, gets an exponentially distributed arrival time, and the earliest are selected.
    The gaps between the order statistics of n exponential variables are also exponential (Renyi, 1953), so only the
    first ``sample_size`` arrival times are generated per distinct row, however many duplicates it has.
    """
    occurrences = F.col("_copies")
    row_hash = F.col("_ticket")

    def add_interarrival_time(acc: Column, rank: Column) -> Column:
        return acc - F.log(RandomDraws(seed, row_hash, rank).fraction("wait")) / (
            occurrences - rank + 1
        )

    distinct_df = materialise(
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumns(
            {
                "_stratum": F.struct(*strata),
                "_ticket": RandomDraws.of_whole_row(seed, df.columns).ticket("row"),
            }
        )
    )
    candidates_df = distinct_df.withColumn(
        "_copy",
        F.explode(F.sequence(F.lit(1), F.least(occurrences, F.lit(sample_size)))),
    )
    arrivals_df = candidates_df.withColumn(
        "_wait",
        F.aggregate(F.sequence(F.lit(1), "_copy"), F.lit(0.0), add_interarrival_time),
    )
    sampled_df = get_top_n_per_key(
        arrivals_df,
        ["_stratum"],
        [F.asc("_wait"), F.asc("_ticket")],
        sample_size,
        "_place",
    )
    stratum_sizes_df = distinct_df.groupBy("_stratum").agg(
        F.sum(occurrences).alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    return sampled_df.join(stratum_sizes_df, "_stratum").select(
        *df.columns, "stratum_rows", weight.alias("sample_weight")
    )
