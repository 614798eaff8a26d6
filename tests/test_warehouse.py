"""Tests for warehouse tables: atomic writes, daily partition overwrites and catalog registration."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from obslake.session import SQL_DEFAULTS, materialize, get_checkpoint_dir
from obslake.sources.folder import Folder
from obslake.sources.warehouse import Batch, TableSpec, Warehouse
from tests.compare import to_sorted_rows
from tests.rows import make_df, make_date

DAILY = TableSpec("numbers", "delivery", by_day=True)


@pytest.fixture
def days(spark):
    return lambda *pairs: make_df(
        spark, "dt date, value int", [(make_date(day), value) for day, value in pairs]
    )


def values(df):
    return [value for _, value in to_sorted_rows(df)]


def test_table_path_uses_trimmed_or_default_layer(warehouse):
    assert warehouse.path(TableSpec("t", " delivery ")).endswith(
        "/warehouse/delivery/t"
    )
    assert warehouse.path(TableSpec("t")).endswith("/warehouse/analytics/t")


def test_replace_can_read_from_target_table(warehouse, days):
    table = warehouse.table(DAILY)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(days((1, 1), (2, 2)))
    original_df = table.read()
    first_write_dir = str(Path(table.folders()[0]).parent)
    table.replace(
        original_df.filter(F.col("value") > 1).withColumn("value", F.col("value") * 10)
    )
    assert (values(original_df), values(table.read())) == ([1, 2], [20])
    assert table.unused_folders() == [first_write_dir]


def test_failed_write_leaves_table_unchanged(warehouse, days):
    table = warehouse.table(DAILY)
    table.replace(days((1, 1), (2, 0)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            table.read().withColumn("value", 1 / F.col("value")), grouped_by_day=True
        )
    assert values(table.read()) == [1, 0]


def test_replace_days_overwrites_only_specified_partitions(warehouse, days):
    table = warehouse.table(DAILY)
    table.replace(days((1, 1), (2, 2), (3, 3)))
    unchanged_dir, *replaced_dirs = table.folders()
    table.replace_days(
        days((2, 20), (4, 40)), [make_date(2), make_date(3), make_date(4)]
    )
    assert values(table.read()) == [1, 20, 40]
    assert (
        values(table.read([make_date(3), make_date(4)])),
        values(table.read([])),
    ) == ([40], [])
    assert unchanged_dir in table.folders() and table.unused_folders() == replaced_dirs
    with pytest.raises(ValueError, match="outside the days"):
        table.replace_days(days((1, 10)), [make_date(2)])
    assert values(table.read()) == [1, 20, 40]


def test_append_is_idempotent_per_batch(warehouse, days):
    table = warehouse.table(DAILY)
    for value, batch in enumerate(
        [Batch("a", 0), Batch("a", 0), Batch("b", 0), Batch("a", 1), None]
    ):
        table.append(days((1, value)), batch)
    assert values(table.read()) == [0, 2, 3, 4]


def test_consolidate_compacts_only_fragmented_partitions_and_preserves_batch_ids(
    warehouse, days
):
    table = warehouse.table(DAILY)
    table.append(days((1, 1), (2, 2)), Batch("a", 0))
    table.append(days((2, 3)), Batch("a", 1))
    unfragmented_dir, first_fragment_dir, second_fragment_dir = table.folders()
    table.consolidate()
    table.append(days((2, 3)), Batch("a", 1))
    assert values(table.read()) == [1, 2, 3]
    assert len(table.folders()) == 2 and unfragmented_dir in table.folders()
    assert table.unused_folders() == [
        first_fragment_dir,
        str(Path(second_fragment_dir).parent),
    ]


@pytest.mark.parametrize("by_day", [False, True])
def test_catalog_exposes_current_rows_by_layer_and_table_name(
    spark, tmp_path, days, by_day
):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path / "it's here"), in_catalog=True
    )
    table = warehouse.table(TableSpec("shown", " delivery", by_day))
    table.replace(days((1, 1)))
    table.replace(days((1, 2), (2, 3)))
    table.append(days((2, 4)))
    assert values(spark.sql("SELECT * FROM delivery.shown")) == [2, 3, 4]
    assert values(
        spark.sql("SELECT * FROM delivery.shown WHERE dt = '2024-03-02'")
    ) == [3, 4]
    table.replace(days())
    assert values(spark.table("delivery.shown")) == []


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_note("1.json", {"writer": "first"})
    with pytest.raises(FileExistsError):
        folder.add_note("1.json", {"writer": "second"})
    assert (folder.read_note("1.json"), folder.read_note("2.json")) == (
        {"writer": "first"},
        None,
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_sql_defaults_apply_only_to_unset_keys(spark):
    assert (
        spark.conf.get("spark.sql.session.timeZone")
        != SQL_DEFAULTS["spark.sql.session.timeZone"]
    )
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
