"""Test the generic operators against brute-force Python, mostly on skewed data with a third of the rows on one key."""

import math
import random
import re
from collections import Counter
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from bookwarden.operators.counting import aggregate_by_key, value_counts
from bookwarden.operators.graphs import connected_components, find_roots
from bookwarden.operators.joins import as_of_join, lookup_join, bloom_semi_join
from bookwarden.operators.months import consecutive_month_runs, collect_active_months
from bookwarden.operators.quantiles import exact_quantiles
from bookwarden.operators.sampling import flag_bottom_k, stratified_sample
from bookwarden.operators.sequences import add_sequence_columns
from bookwarden.operators.skew import find_hot_keys
from bookwarden.operators.stacking import repeat_rows
from bookwarden.operators.survivors import (
    least_rows,
    flag_duplicates,
    row_sort_order,
    get_top_n_per_key,
)
from bookwarden.session import overridden
from bookwarden.sources.book import create_literal_df
from bookwarden.sources.scratch import materialise
from tests.support import to_multiset, to_sorted_lines, get_physical_plan

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def unmerged_partitions(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def sample_skewed_key(rng):
    return rng.choice([0, 0, None, *rng.sample(range(1, 40), 3)])


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 5_000)
    return spark.range(60_000, numPartitions=16).withColumn("key", key)


def get_max_partition_share(df, output_col):
    """Return the largest partition's share of rows. Aggregating ``output_col`` stops Spark pruning the step under test."""
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(output_col))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, chance, how):
    df = create_literal_df(
        spark,
        [(sample_skewed_key(chance), chance.randrange(3)) for _ in range(300)],
        "key int, n int",
    )
    lookup_df = create_literal_df(
        spark, [(key, str(key)) for key in [None, *range(30)]], "key int, name string"
    )
    assert find_hot_keys(df, ["key"])
    assert to_multiset(lookup_join(df, lookup_df, "key", how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS found")
    assert get_max_partition_share(df.join(lookup_df, "key", "left"), "found") > 1 / 3
    assert get_max_partition_share(lookup_join(df, lookup_df, "key"), "found") < 1 / 4


@pytest.mark.usefixtures("unmerged_partitions")
def test_flag_duplicates_avoids_partition_skew_on_identical_rows(spark):
    flagged_df = flag_duplicates(
        make_skewed_df(spark, 7).drop("id"), ["key"], row_sort_order(["key"]), "surplus"
    )
    assert get_max_partition_share(flagged_df, "surplus") < 1 / 4


@pytest.mark.usefixtures("unmerged_partitions")
def test_add_sequence_columns_distributes_hot_key_across_partitions(spark):
    assert (
        get_max_partition_share(
            add_sequence_columns(make_skewed_df(spark, 7), "key", ["id"], F.col("id")),
            "position",
        )
        < 1 / 4
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        find_hot_keys(spark.range(20_000).selectExpr("id % 1000 AS key"), ["key"])
        is None
    )


def test_lookup_join_respects_broadcast_threshold(spark):
    def make_lookup_df(size):
        return least_rows(
            spark.range(size).selectExpr("id % 999999 AS key", "-id AS found"), "key"
        )

    small_df = spark.range(10).toDF("key")
    large_df = spark.range(1_000_000).toDF("key")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(large_df, make_lookup_df(100), "key")
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(large_df, make_lookup_df(1_000_000), "key")
        )
        semi_join_plan = get_physical_plan(
            lookup_join(small_df, make_lookup_df(1_000_000), "key")
        )
    assert semi_join_plan.index("partial_min") < semi_join_plan.index(
        "LeftSemi"
    ), "parents are thinned out before their shuffle"


def test_high_row_count_prevents_broadcast_despite_small_file_size(spark):
    compressed_df = materialise(
        spark.range(300_000).selectExpr("format_string('P%09d', id) AS key")
    )
    large_df = spark.range(1_000_000_000).selectExpr(
        "format_string('P%09d', id) AS key"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(large_df, compressed_df, "key", "left_semi")
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(compressed_df, large_df, "key", "inner")
        )
        assert "Broadcast" in get_physical_plan(
            lookup_join(
                large_df, compressed_df.filter("key < 'P000001'"), "key", "left_semi"
            )
        )


@pytest.mark.parametrize("hot_key", [7, None])
def test_value_counts_are_exact_and_partitions_scale_with_cardinality(spark, hot_key):
    df = make_skewed_df(spark, hot_key).withColumns(
        {"code": F.col("id") % 3, "blank": F.lit(None).cast("date")}
    )
    counts_by_columns = value_counts(df, values_per_task=2_000)
    assert set(counts_by_columns) == {("id",), ("key",), ("code", "blank")}
    for columns, counts_df in counts_by_columns.items():
        rows = counts_df.withColumn("task", F.spark_partition_id()).collect()
        assert max(Counter(row.task for row in rows).values()) < 2_500
        for column in columns:
            actual = Counter(
                ((row[column],), row["_times"])
                for row in rows
                if row["_column"] == column
            )
            assert actual == Counter(to_multiset(df.select(column)).items())


@pytest.mark.parametrize("filter_words", [1, 2**19])
def test_bloom_semi_join_matches_plain_join_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("bookwarden.operators.joins._FILTER_WORDS", filter_words)
    df = make_skewed_df(spark, None)
    keys_df = create_literal_df(
        spark, [(key,) for key in [None, 7, 7, *range(0, 6_000, 20)]], "key int"
    )
    assert to_multiset(bloom_semi_join(df, keys_df, "key")) == to_multiset(
        df.join(keys_df, "key", "left_semi").select(df.columns)
    )


def test_as_of_join_matches_latest_entry_at_or_before_row_time(spark, chance):
    times = [None, *range(12)]
    rows = [(sample_skewed_key(chance), chance.choice(times)) for _ in range(300)]
    entries = {
        (sample_skewed_key(chance), chance.choice(times)): entry_id
        for entry_id in range(120)
    }

    def get_expected_entry(key, as_of):
        candidates = [
            entries.get((key, time))
            for time in times[: times.index(as_of) + 1]
            if key is not None
        ]
        return next(
            (entry_id for entry_id in reversed(candidates) if entry_id is not None),
            None,
        )

    timeline_df = create_literal_df(
        spark,
        [(*entry, entry_id) for entry, entry_id in entries.items()],
        "key int, at int, n int",
    )
    joined_df = as_of_join(
        create_literal_df(spark, rows, "key int, at int"),
        timeline_df,
        "key",
        "at",
        "entry",
    )
    assert to_multiset(joined_df.select("key", "at", "entry.n")) == Counter(
        (key, as_of, get_expected_entry(key, as_of)) for key, as_of in rows
    )


def test_least_rows_selects_whole_row_with_nulls_last(spark):
    records = [
        ("k", None, 1),
        ("k", "b", 2),
        ("k", "B", None),
        ("k", "B", 9),
        (None, "a", 0),
    ]
    df = create_literal_df(spark, records, "key string, a string, b int")
    assert to_sorted_lines(least_rows(df, "key")) == ["k|B|9"]
    assert to_sorted_lines(least_rows(df, "key", ["b"])) == ["k|9"]


@pytest.mark.parametrize("limit_threshold", ["1000", "1"])
def test_top_n_per_key_returns_first_rows_in_sort_order(spark, chance, limit_threshold):
    records = [(sample_skewed_key(chance), chance.randrange(5)) for _ in range(300)]
    expected = Counter(
        (key, value, rank)
        for key in {key for key, _ in records}
        for rank, value in enumerate(
            sorted(value for row_key, value in records if row_key == key)[:3], 1
        )
    )
    df = create_literal_df(spark, records, "key int, n int")
    with overridden(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit_threshold}
    ):
        assert (
            to_multiset(get_top_n_per_key(df, ["key"], [F.asc("n")], 3, "place"))
            == expected
        )


@pytest.mark.parametrize("share_shown", [1, 0.03])
def test_previous_and_next_non_null_values_are_found_across_hot_key_ranges(
    spark, chance, share_shown
):
    records = [
        (
            sample_skewed_key(chance),
            time,
            time if chance.random() < share_shown else None,
        )
        for time in range(400)
    ]
    expected = Counter()
    for _, group in groupby(
        sorted(row for row in records if row[0] is not None), lambda row: row[0]
    ):
        rows = list(group)
        non_null_values = [value for _, _, value in rows if value is not None]
        for position, row in enumerate(rows, 1):
            previous_value = max(
                (value for value in non_null_values if value < row[1]), default=None
            )
            next_value = min(
                (value for value in non_null_values if value > row[1]), default=None
            )
            expected[(*row, position, previous_value, next_value)] += 1
    df = create_literal_df(
        spark, chance.sample(records, len(records)), "key int, at int, value int"
    )
    assert (
        to_multiset(add_sequence_columns(df, "key", ["at"], F.col("value"))) == expected
    )


def test_consecutive_month_runs_handle_year_boundaries_and_extreme_dates(spark):
    monthly_dates = [
        date(year, month, 28) for year in range(1965, 1981) for month in range(1, 13)
    ]
    days = [*monthly_dates, date(1, 1, 1), date(9999, 12, 31), date(1970, 1, 1), None]
    days.remove(date(1972, 6, 28))
    df = create_literal_df(spark, [("k", day) for day in days], "key string, day date")
    active_months_df = collect_active_months(
        df, "key", "day", {"any": F.lit(True), "none": F.lit(False)}
    )
    assert to_sorted_lines(
        active_months_df.select(F.inline(consecutive_month_runs("any")), F.size("none"))
    ) == [
        "0001-01-01|0001-01-01|1|0",
        "1965-01-01|1972-05-01|89|0",
        "1972-07-01|1980-12-01|102|0",
        "9999-12-01|9999-12-01|1|0",
    ]


@pytest.mark.parametrize("band_width", [1, 7, 1000])
def test_quantiles_are_exact_for_any_band_width(spark, chance, band_width):
    records = [
        (sample_skewed_key(chance), chance.choice([None, 0, chance.randint(-40, 40)]))
        for _ in range(400)
    ]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = Counter()
    for key in {key for key, value in records if value is not None}:
        values = sorted(
            value for row_key, value in records if row_key == key and value is not None
        )
        expected[
            (
                key,
                *[
                    values[math.ceil(percentile * len(values) / 100) - 1]
                    for percentile in percentiles.values()
                ],
            )
        ] += 1
    df = create_literal_df(spark, records, "key int, value int")
    assert (
        to_multiset(exact_quantiles(df, ["key"], "value", percentiles, band_width))
        == expected
    )


@pytest.mark.parametrize(
    "count, chosen",
    [(0, {}), (2, {1: 2}), (5, {1: 2, 2: 3}), (99, {1: 2, 2: 40, 3: 1})],
)
def test_flag_bottom_k_flags_exact_count_despite_duplicates(spark, count, chosen):
    df = create_literal_df(spark, [(n,) for n in [2] * 40 + [1, None, 3, 1]], "n int")
    row_counts = to_multiset(flag_bottom_k(df, {"hit": (F.col("n"), count)}))
    assert row_counts.total() == 44
    assert {
        n: frequency for (n, is_flagged), frequency in row_counts.items() if is_flagged
    } == chosen


def test_stratified_sample_gives_duplicate_and_unique_rows_equal_probability(spark):
    num_strata = 600
    num_duplicates = 30
    num_unique = 20
    sample_size = 5
    df = spark.range(num_strata * (num_duplicates + num_unique)).selectExpr(
        f"id % {num_strata} AS stratum",
        f"GREATEST(id DIV {num_strata} - {num_duplicates - 1}, 0) AS value",
    )
    sample_df = stratified_sample(df, ["stratum"], sample_size, seed=1)
    stratum_counts_df = sample_df.groupBy("stratum").agg(
        F.count("*").alias("n"), F.expr("COUNT_IF(value = 0) AS copies")
    )
    min_size, max_size, mean, variance = stratum_counts_df.selectExpr(
        "MIN(n)", "MAX(n)", "AVG(copies)", "VARIANCE(copies)"
    ).first()

    duplicate_rate = num_duplicates / (num_duplicates + num_unique)
    population = num_duplicates + num_unique
    assert (min_size, max_size) == (sample_size, sample_size)
    assert mean == pytest.approx(sample_size * duplicate_rate, abs=0.2)
    assert variance == pytest.approx(
        sample_size
        * duplicate_rate
        * (1 - duplicate_rate)
        * (population - sample_size)
        / (population - 1),
        rel=0.25,
    )


def test_find_roots_handles_deep_and_wide_trees(spark, chance):
    parents = {node: node - 1 for node in range(1, 21)} | {
        node: 20 for node in range(21, 60)
    }
    parents |= {node: chance.randrange(100, node) for node in range(103, 140)}

    def get_root_and_depth(node, depth=0):
        return (
            get_root_and_depth(parents[node], depth + 1)
            if node in parents
            else (node, depth)
        )

    roots_df = find_roots(
        create_literal_df(spark, parents.items(), "node int, parent int")
    )
    assert to_multiset(roots_df) == Counter(
        (node, *get_root_and_depth(node)) for node in parents
    )


def test_connected_components_are_labelled_by_minimum_node_id(spark, chance):
    path = chance.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(99, leaf) for leaf in range(60, 99)],
        (7, 7),
        (300, 300),
        (5, None),
    ]
    edges += [
        (chance.randrange(100, 160), chance.randrange(100, 160)) for _ in range(35)
    ]
    components = {}
    for src, dst in (edge for edge in edges if None not in edge and edge[0] != edge[1]):
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        create_literal_df(spark, edges, "a int, b int")
    )
    assert to_multiset(components_df) == Counter(
        (node, min(component)) for node, component in components.items()
    )


def test_small_input_does_not_force_broadcast_of_wide_lookup_table(spark):
    lookup_df = spark.range(100_000).selectExpr(
        "id AS key", "repeat(sha2(string(id), 256), 100) AS wide"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        joined_df = lookup_join(spark.range(1_000).toDF("key"), lookup_df, "key")
        assert len(joined_df.collect()) == 1_000
    broadcast_joins = [
        node
        for node in get_physical_plan(joined_df).splitlines()
        if "BroadcastHashJoin" in node
    ]
    assert broadcast_joins
    assert all("LeftSemi" in node for node in broadcast_joins)


def test_repeat_rows_handles_zero_and_large_counts(spark):
    df = create_literal_df(spark, [(0,), (2,), (100_000,), (250_001,)], "times long")
    counts_df = repeat_rows(df, F.col("times")).groupBy("times").count()
    assert to_sorted_lines(counts_df) == ["100000|100000", "250001|250001", "2|2"]


@pytest.mark.parametrize("size", [20_000, 60_000])
def test_aggregate_by_key_scales_partitions_with_row_count(spark, size):
    counts_df = aggregate_by_key(
        spark.range(size), ["id"], [F.count("*")], rows_per_task=1_000
    )
    assert f"hashpartitioning(id, {size // 1_000})" in re.sub(
        r"#\d+L", "", get_physical_plan(counts_df)
    )


@pytest.mark.parametrize("common", [(None, None), (1, "")])
def test_hot_key_is_counted_exactly_with_map_side_aggregation(spark, chance, common):
    other_records = [
        (chance.choice([None, *range(900)]), chance.choice([None, "", "a", "A"]))
        for _ in range(2_000)
    ]
    records = [common] * 1_000 + other_records
    df = create_literal_df(spark, records, "key long, text string")
    counts_df = aggregate_by_key(df, df.columns, [F.count("*")], rows_per_task=100)
    assert "ENSURE_REQUIREMENTS" in get_physical_plan(counts_df)
    assert to_multiset(counts_df) == Counter(
        (*record, count) for record, count in Counter(records).items()
    )
    assert aggregate_by_key(df.limit(0), df.columns, [F.count("*")]).isEmpty()
