"""Test the warehouse, catalog registration, keyed tables, scratch storage and source readers."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bookwarden.operators.upserts import (
    KeyedTable,
    insert_new_rows,
    update_running_totals,
)
from bookwarden.sources.book import (
    read_with_schema_check,
    read_table,
    create_literal_df,
)
from bookwarden.sources.scratch import materialise, scratch_scope, get_scratch_root
from bookwarden.sources.warehouse import Warehouse
from tests.support import to_sorted_lines, stopping_at


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)


@pytest.fixture
def table(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, n int")


def test_replace_can_overwrite_its_source_table(spark, warehouse, table):
    warehouse.replace("t.totals", table(("a", 1)))
    warehouse.replace(
        "t.totals", warehouse.read("t.totals").withColumn("n", F.col("n") + 1)
    )
    assert (
        to_sorted_lines(warehouse.read("t.totals"))
        == to_sorted_lines(spark.table("t.totals"))
        == ["a|2"]
    )
    assert [Path(directory).name for directory in warehouse.superseded("t.totals")] == [
        "edition-000001-1"
    ]


def test_failed_or_interrupted_write_leaves_table_unchanged(
    spark, warehouse, target, table
):
    warehouse.replace("t.totals", table(("a", 1)))
    with pytest.raises(PySparkException, match="on purpose"):
        warehouse.replace(
            "t.totals",
            spark.range(3).selectExpr(
                "'b' AS key", "INT(RAISE_ERROR('on purpose')) AS n"
            ),
        )
    with stopping_at("t.totals"):
        warehouse.replace("t.totals", table(("c", 3)))
    assert (
        to_sorted_lines(Warehouse(spark, target).read("t.totals"))
        == to_sorted_lines(spark.table("t.totals"))
        == ["a|1"]
    )
    assert to_sorted_lines(
        Warehouse(spark, target).replace("t.totals", table(("d", 4)))
    ) == ["d|4"]


def test_replace_all_is_atomic_across_tables(spark, warehouse, target, table):
    warehouse.replace_all({"t.one": table(("a", 1)), "t.other": table(("b", 1))})
    with stopping_at("t.other"):
        warehouse.replace_all({"t.one": table(("a", 2)), "t.other": table(("b", 2))})
    assert (
        to_sorted_lines(Warehouse(spark, target).read("t.one"))
        == to_sorted_lines(spark.table("t.one"))
        == ["a|1"]
    )


def test_rewriting_partition_leaves_other_partitions_unchanged(spark, warehouse, table):
    for partition, row in [(1, ("a", 1)), (2, ("b", 2)), (1, ("c", 3))]:
        warehouse.append("t.log", table(row), partition)
    assert to_sorted_lines(warehouse.read("t.log")) == ["b|2", "c|3"]
    assert to_sorted_lines(spark.table("t.log")) == ["b|2|2", "c|3|1"]


def test_stored_tables_can_be_registered_under_another_catalog_prefix(
    spark, warehouse, target, table
):
    warehouse.replace("t.totals", table(("a", 1)))
    insert_new_rows(warehouse, "t.log", table(("a", 1)), "key")
    insert_new_rows(warehouse, "t.log", table(("a", 1), ("b", 2)), "key")
    prefixed_warehouse = Warehouse(spark, target, prefix="copy_")
    assert to_sorted_lines(spark.table(prefixed_warehouse.register("t.totals"))) == [
        "a|1"
    ]
    assert to_sorted_lines(spark.table(prefixed_warehouse.register("t.log"))) == [
        "a|1|1",
        "b|2|2",
    ]


@pytest.mark.usefixtures("target")
def test_warehouse_root_supports_special_characters(spark, tmp_path, table):
    warehouse = Warehouse(spark, str(tmp_path / "o'neill & sons 100%"))
    for value in (1, 2):
        warehouse.replace("t.totals", table(("a", value)))
        warehouse.append("t.log", table(("a", value)))
    assert to_sorted_lines(spark.table("t.totals")) == ["a|2"]
    assert to_sorted_lines(spark.table("t.log")) == ["a|1|1", "a|2|2"]


@pytest.mark.parametrize("kind", ["managed", "external"])
def test_replace_rejects_table_not_owned_by_warehouse(
    spark, warehouse, tmp_path, table, kind
):
    table_name = f"default.their_{kind}_table"
    table(("theirs", 1)).write.saveAsTable(
        table_name, **({"path": str(tmp_path / kind)} if kind == "external" else {})
    )
    with pytest.raises(ValueError, match="belongs to somebody else"):
        warehouse.replace(table_name, table(("ours", 2)))
    assert to_sorted_lines(spark.table(table_name)) == ["theirs|1"]


def test_next_append_registers_partition_written_before_interruption(
    spark, warehouse, target, table
):
    warehouse.append("t.log", table(("a", 1)))
    with stopping_at("t.log", finished=True):
        warehouse.append("t.log", table(("b", 2)))
    Warehouse(spark, target).append("t.log", table(("c", 3)))
    assert to_sorted_lines(spark.table("t.log")) == ["a|1|1", "b|2|2", "c|3|3"]


def test_keyed_table_reads_are_consistent_across_compaction(spark, warehouse, table):
    keyed_table = KeyedTable(warehouse, "t.keyed", "key", fold_every=2).open_with(
        table(("a", 1), ("a", 2), (None, 0))
    )
    batches = [
        ([("b", 5), ("b", 6)], ["a|1", "a|2", "b|6", "|0"]),
        ([("a", 7)], ["a|7", "b|6", "|0"]),
        ([("a", 3), ("b", 8)], ["a|7", "b|8", "|0"]),
    ]
    for batch_number, (updates, expected) in enumerate(batches, 1):
        for _ in ("first attempt", "after a stop"):
            keyed_table.upsert(
                keyed_table.newer(table(*updates), ["n"], batch_number), batch_number
            )
        assert (
            to_sorted_lines(keyed_table.rows())
            == to_sorted_lines(spark.table("t.keyed"))
            == expected
        )
    assert warehouse.numbers("t.keyed_base") == [0, 2]
    assert to_sorted_lines(keyed_table.rows(last=1, keys=table(("a", 0)))) == [
        "a|1",
        "a|2",
    ]


def test_running_totals_are_idempotent_on_batch_replay(warehouse, table):
    for batch_number, row in [
        (1, ("a", 1)),
        (2, ("a", 10)),
        (2, ("a", 10)),
        (3, (None, 5)),
    ]:
        warehouse.replace(
            "t.sums",
            update_running_totals(
                warehouse, "t.sums", table(row), ["key"], batch_number
            ),
            batch_number,
        )
    assert to_sorted_lines(warehouse.read("t.sums")) == ["a|11", "|5"]


def test_scratch_scope_cleans_up_only_its_own_tables(spark, table):
    unscoped_df = materialise(table(("a", 1)))
    with scratch_scope():
        scoped_path = Path(
            materialise(table(("b", 2))).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_path.is_relative_to(get_scratch_root(spark).removeprefix("file:"))
    assert not scoped_path.exists()
    assert to_sorted_lines(unscoped_df) == ["a|1"]


def test_local_mode_removes_scratch_directory_on_exit(tmp_path):
    script = (
        "from bookwarden.session import build_session\n"
        "from bookwarden.sources.scratch import materialise\n"
        "print(materialise(build_session('local[1]').range(1)).inputFiles()[0])"
    )
    # Use an empty SPARK_CONF_DIR so the host's Spark config cannot set a checkpoint directory.
    env = os.environ | {"TMPDIR": str(tmp_path), "SPARK_CONF_DIR": str(tmp_path)}
    repo_root = Path(__file__).parents[1]
    # The JVM performs the cleanup and inherits the pipes, so capturing output also waits for it to exit.
    result = subprocess.run(
        [sys.executable, "-c", script],
        env=env,
        cwd=repo_root,
        capture_output=True,
        timeout=300,
    )
    assert f"{tmp_path}/bookwarden-" in result.stdout.decode()
    assert not list(tmp_path.glob("bookwarden-*"))


def test_get_scratch_root_raises_on_cluster_without_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table claims"):
        read_table(spark, str(tmp_path), "claims")


def test_empty_directory_is_read_as_empty_table(spark, tmp_path):
    (tmp_path / "claims.parquet").mkdir()
    assert read_with_schema_check(spark, str(tmp_path), "claims")["claims"].isEmpty()
