"""Tests for atomic table writes, edge-case partition values and incremental progress tracking."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import LABEL_EDGE_CASES
from tests.support import (
    assert_same_rows,
    list_data_files,
    failing,
    get_final_plan,
    make_purchase,
    make_purchases_df,
)
from tillage.schemas import PURCHASE, SchemaMismatchError
from tillage.storage.compaction import compact
from tillage.storage.lake import BRONZE_LAYOUT
from tillage.storage.table import Table, TableNotFoundError
from tillage.storage.versions import ConcurrentWriteError, Layout

PHD = make_purchase(education="phd")
MASTER = make_purchase(education="master")


def test_reading_missing_table_raises(lake):
    with pytest.raises(TableNotFoundError):
        lake.bronze.read()


@pytest.mark.parametrize("layout", [Layout(), BRONZE_LAYOUT])
def test_empty_table_preserves_schema(spark, lake, layout):
    table = lake.table("empty", layout)
    table.overwrite(make_purchases_df(spark))
    assert table.read().schema == PURCHASE
    assert table.read().isEmpty()


def test_overwrite_replaces_all_rows_and_preserves_earlier_snapshots(spark, lake):
    first_version = lake.bronze.overwrite(make_purchases_df(spark, PHD, PHD))
    snapshot_df = lake.bronze.read()
    lake.bronze.overwrite(make_purchases_df(spark, MASTER))
    assert_same_rows(lake.bronze.read(), [MASTER])
    assert_same_rows(snapshot_df, [PHD, PHD])
    assert_same_rows(lake.bronze.read(first_version), [PHD, PHD])


def test_table_can_be_overwritten_from_itself(spark, lake):
    lake.bronze.overwrite(make_purchases_df(spark, PHD, MASTER))
    lake.bronze.overwrite(lake.bronze.read().filter("education = 'phd'"))
    assert_same_rows(lake.bronze.read(), [PHD])


@pytest.mark.parametrize("write", [Table.overwrite, Table.append])
def test_task_failure_during_write_leaves_table_unchanged(spark, lake, write):
    table = lake.table("numbers")
    table.overwrite(spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        write(
            table,
            spark.range(0, 1000, 1, 4).filter(
                F.assert_true(F.col("id") < 999, "disk on fire").isNull()
            ),
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_uncommitted_files_are_not_visible(spark, lake):
    lake.bronze.overwrite(make_purchases_df(spark, PHD))
    with failing(lake.bronze.versions, "publish"):
        lake.bronze.append(make_purchases_df(spark, MASTER))
    assert_same_rows(lake.bronze.read(), [PHD])
    lake.bronze.append(make_purchases_df(spark, MASTER))
    assert_same_rows(lake.bronze.read(), [PHD, MASTER])


def test_rejects_schema_mismatch_unless_replace_schema_is_set(spark, lake):
    lake.bronze.overwrite(make_purchases_df(spark, PHD))
    df = make_purchases_df(spark, MASTER)
    mismatched_dfs = [
        df.drop("age"),
        df.withColumn("note", F.lit("x")),
        df.withColumn("age", F.col("age").cast("long")),
    ]
    for mismatched_df in mismatched_dfs:
        for write in (lake.bronze.overwrite, lake.bronze.append):
            with pytest.raises(SchemaMismatchError):
                write(mismatched_df)
    assert_same_rows(lake.bronze.read(), [PHD])
    lake.bronze.overwrite(mismatched_dfs[1], replace_schema=True)
    assert_same_rows(lake.bronze.read(), [(*MASTER, "x")])


def test_append_matches_columns_by_name_and_preserves_existing_files(spark, lake):
    lake.bronze.append(make_purchases_df(spark, PHD))
    files_before = list_data_files(lake.bronze)
    lake.bronze.append(make_purchases_df(spark, PHD).select(*reversed(PURCHASE.names)))
    assert_same_rows(lake.bronze.read(), [PHD, PHD])
    assert files_before < list_data_files(lake.bronze)


def test_edge_case_partition_values_round_trip_and_can_be_read_individually(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "odd [path] 100%"), BRONZE_LAYOUT)
    labels = [label for label in LABEL_EDGE_CASES if label != ""] + [
        "nul\0byte",
        "~sha256~",
        "x" * 245,
        "x" * 246,
    ]
    table.overwrite(
        make_purchases_df(spark, *(make_purchase(education=label) for label in labels))
    )
    assert_same_rows(table.read(), [make_purchase(education=label) for label in labels])
    for label in labels:
        partition_df = table.read_partition(education=label)
        assert_same_rows(partition_df, [make_purchase(education=label)])
        assert len(partition_df.inputFiles()) == 1


def test_read_partition_returns_empty_if_missing_and_rejects_non_partition_column(
    spark, lake
):
    lake.bronze.overwrite(make_purchases_df(spark, PHD))
    assert lake.bronze.read_partition(education="PHD").collect() == []
    with pytest.raises(ValueError):
        lake.bronze.read_partition(age=40)


def test_filtered_read_prunes_partitions_and_columns(spark, lake):
    lake.bronze.overwrite(make_purchases_df(spark, PHD, MASTER))
    plan = get_final_plan(lake.bronze.read().filter("education = 'phd'").select("age"))
    assert "PartitionFilters: [isnotnull(education" in plan
    assert "ReadSchema: struct<age:int>" in plan


def test_replace_partitions_preserves_files_in_other_partitions(spark, lake):
    lake.bronze.overwrite(make_purchases_df(spark, PHD, MASTER))
    untouched_files = set(lake.bronze.read_partition(education="master").inputFiles())
    updated_row = make_purchase(education="phd", amount=99.0)
    lake.bronze.replace_partitions(
        make_purchases_df(spark, updated_row), education="phd"
    )
    assert_same_rows(lake.bronze.read(), [updated_row, MASTER])
    assert untouched_files < list_data_files(lake.bronze)
    lake.bronze.replace_partitions(make_purchases_df(spark), education="phd")
    assert_same_rows(lake.bronze.read(), [MASTER])


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, lake):
    lake.bronze.overwrite(make_purchases_df(spark, PHD))
    with pytest.raises(Exception, match="outside the partitions"):
        lake.bronze.replace_partitions(
            make_purchases_df(spark, MASTER), education="phd"
        )
    assert_same_rows(lake.bronze.read(), [PHD])


def test_stale_base_version_raises_concurrent_write_error(spark, lake):
    base = lake.bronze.overwrite(make_purchases_df(spark, PHD))
    lake.bronze.append(make_purchases_df(spark, MASTER))
    with pytest.raises(ConcurrentWriteError):
        lake.bronze.append(make_purchases_df(spark, MASTER), base=base)
    assert_same_rows(lake.bronze.read(), [PHD, MASTER])


def test_current_returns_latest_version_for_any_history_length(spark, lake):
    table = lake.table("numbers")
    for version_number in range(1, 10):
        assert table.overwrite(spark.range(0, 1, 1, 1)) == table.current()
        assert table.current().number == version_number


def test_rows_within_files_are_sorted_by_layout_date_column(spark, lake):
    table = lake.table(
        "sorted", Layout(partition_by=("education",), date_column="purchase_date")
    )
    table.overwrite(
        make_purchases_df(
            spark, *(make_purchase(day=date(2024, 1, day)) for day in (9, 3, 27, 1, 14))
        )
    )
    (file,) = Path(table.path).rglob("*.parquet")
    days = pq.ParquetFile(file).read()["purchase_date"].to_pylist()
    assert days == sorted(days)


def test_progress_is_committed_with_rows_and_reset_by_overwrite(spark, lake):
    lake.bronze.append(make_purchases_df(spark, PHD), {"loader": 0})
    lake.bronze.append(make_purchases_df(spark, PHD))
    assert lake.bronze.has_reached({"loader": 0})
    assert not lake.bronze.has_reached({"loader": 1})
    lake.bronze.overwrite(make_purchases_df(spark, PHD))
    assert not lake.bronze.has_reached({"loader": 0})


def test_backlog_is_incremental_until_source_data_is_replaced(spark, lake):
    source = lake.bronze
    downstream = lake.table("follower")

    def consume_backlog():
        backlog = downstream.backlog(source)
        downstream.append(backlog.rows, backlog.progress, backlog.base)
        assert downstream.backlog(source) is None
        return backlog

    source.overwrite(make_purchases_df(spark, PHD))
    assert consume_backlog().starts_over

    source.append(make_purchases_df(spark, PHD))
    compact(source)
    source.append(make_purchases_df(spark, MASTER))
    backlog = consume_backlog()
    assert not backlog.starts_over
    assert_same_rows(backlog.rows, [PHD, MASTER])

    source.replace_partitions(make_purchases_df(spark), education="phd")
    backlog = consume_backlog()
    assert backlog.starts_over
    assert_same_rows(backlog.rows, [MASTER])
