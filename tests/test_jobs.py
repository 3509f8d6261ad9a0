"""Batch jobs can be rerun, interrupted and resumed without losing or duplicating rows."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    NAN,
    assert_gold_matches_silver,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    failing,
    make_feed_df,
    make_purchase,
    make_purchases_df,
    record,
    run_sql,
)
from tillage.ml.models import ForestSize
from tillage.operators import aggregates
from tillage.operators import sql as operators_sql
from tillage.operators.cleaning import clean, enrich, filter_valid_purchases
from tillage.operators.merge import insert_missing
from tillage.plans import bronze, gold, queries, silver
from tillage.plans.refresh import refresh, table_totals, refresh_incrementally
from tillage.plans.sql import BRONZE_WITH_FEED, MERGED_SILVER
from tillage.schemas import PURCHASE_COLUMNS, SchemaMismatchError
from tillage.sources.raw import FEED, PURCHASES
from tillage.storage.versions import Versions

SMALL_FOREST = ForestSize(num_trees=2, max_depth=2)


def collect_table_totals(lake):
    return {row.table_name: row.total_purchases for row in table_totals(lake).collect()}


def test_load_bronze_rejects_schema_mismatch_and_overwrites_existing_schema(
    spark, lake
):
    lake.bronze.overwrite(make_feed_df(spark, record(1)))
    with pytest.raises(SchemaMismatchError):
        bronze.load_bronze(lake, make_purchases_df(spark, make_purchase()).drop("age"))
    for _ in range(2):
        bronze.load_bronze(
            lake, make_purchases_df(spark, make_purchase(), make_purchase())
        )
        assert_same_rows(lake.bronze.read(), [make_purchase(), make_purchase()])


def test_refresh_writes_all_gold_tables(spark, lake, awkward_dir):
    refresh(lake, PURCHASES.read(spark, awkward_dir), forest=None)
    assert lake.silver.current().layout.partition_by == (
        "income_category",
        "product_category",
    )
    for name in (*aggregates.ANALYTICS_KEYS, *aggregates.STATISTICS_KEYS):
        assert_matches_sql(
            lake.gold(name).read(), getattr(operators_sql, name.upper()), awkward_dir
        )


def test_append_load_ignores_replayed_loads_and_redelivered_records(spark, lake):
    bronze.load_bronze(lake, make_purchases_df(spark, make_purchase()))
    initial_files = list_data_files(lake.bronze)
    later_record = record(3, arrived_at=datetime(2024, 9, 1))
    for batch in (
        [record(1), record(1), record(2)],
        [later_record, record(1)],
        [later_record, record(1)],
        [],
    ):
        bronze.append_load(lake, make_feed_df(spark, *batch))
    assert_same_rows(lake.bronze.read(), [make_purchase()] * 4)
    assert initial_files < list_data_files(lake.bronze)


@pytest.mark.parametrize("table", ["feed_records", "bronze"])
def test_failed_load_is_not_visible_and_can_be_retried(spark, lake, table):
    bronze.append_load(lake, make_feed_df(spark, record(1, age=21)))
    batch_df = make_feed_df(
        spark, record(2, age=22), record(3, age=23, education="phd")
    )
    with failing(getattr(lake, table).versions, "publish"):
        bronze.append_load(lake, batch_df)
    assert_same_rows(lake.bronze.read().select("age"), [(21,)])
    bronze.append_load(lake, batch_df)
    assert_same_rows(lake.bronze.read().select("age"), [(21,), (22,), (23,)])


@pytest.mark.parametrize("table", ["bronze", "silver"])
def test_next_load_recovers_from_failure_between_layers(spark, lake, table):
    refresh(lake, make_purchases_df(spark, make_purchase(age=20)), forest=None)
    with failing(getattr(lake, table).versions, "publish"):
        refresh_incrementally(
            lake, make_feed_df(spark, record(1, age=30), record(2, age=20))
        )
    refresh_incrementally(lake, make_feed_df(spark, record(3, age=70, education="phd")))
    assert_same_rows(lake.bronze.read().select("age"), [(20,), (20,), (30,), (70,)])
    assert_same_rows(lake.silver.read(), clean(lake.bronze.read()))
    assert_gold_matches_silver(lake)


def test_silver_updates_incrementally_on_bronze_append_and_rebuilds_on_overwrite(
    spark, lake
):
    silver.merge_into_silver(lake, make_purchases_df(spark, make_purchase(age=20)))
    initial_files = list_data_files(lake.silver)
    for age in (30, 40):
        lake.bronze.append(make_purchases_df(spark, make_purchase(age=age)))
        silver.update_silver(lake)
    assert initial_files < list_data_files(lake.silver)
    assert_same_rows(lake.silver.read().select("age"), [(20,), (30,), (40,)])

    bronze.load_bronze(lake, make_purchases_df(spark, make_purchase(age=50)))
    silver.update_silver(lake)
    assert_same_rows(lake.silver.read().select("age"), [(50,)])
    assert lake.silver.backlog(lake.bronze) is None


def test_updates_only_selected_gold_tables(spark, lake):
    refresh(
        lake,
        make_purchases_df(spark, make_purchase()),
        forest=None,
        gold_tables=["age_statistics"],
    )
    assert [name for name in gold.GOLD_TABLES if lake.gold(name).versions.latest()] == [
        "age_statistics"
    ]
    with pytest.raises(ValueError, match="shop_analytics"):
        gold.update_gold(lake, ["shop_analytics"])


def test_feed_splits_at_month_boundaries(spark):
    timestamps = [
        datetime(2025, 1, 1),
        datetime(2024, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 12, 1),
    ]
    batches = bronze.split_feed_by_month(
        make_feed_df(
            spark, *(record(i, arrived_at=ts) for i, ts in enumerate(timestamps))
        )
    )
    assert [(month, batch_df.count()) for month, batch_df in batches.items()] == [
        (date(2024, 12, 1), 2),
        (date(2025, 1, 1), 1),
    ]


def test_merge_matches_full_rebuild(spark, lake, awkward_dir):
    history_df = PURCHASES.read(spark, awkward_dir)
    incoming_df = FEED.read(spark, awkward_dir).select(*PURCHASE_COLUMNS)
    lake.silver.overwrite(clean(history_df))
    for _ in range(2):
        insert_missing(lake.silver, filter_valid_purchases(incoming_df), enrich)
        assert_same_rows(lake.silver.read(), clean(history_df.union(incoming_df)))


def test_merge_matches_existing_rows_across_non_contiguous_dates(spark, lake):
    days = [
        date(1, 1, 1),
        *(date(2020, 1, 1) + timedelta(days=step**2) for step in range(30)),
        date(9999, 12, 31),
    ]
    rows = [make_purchase(day=day) for day in days]
    for batch in (rows[::2], rows[:5], rows):
        silver.merge_into_silver(lake, make_purchases_df(spark, *batch))
    assert_same_rows(lake.silver.read().select(*PURCHASE_COLUMNS), rows)


def test_merge_is_idempotent_for_rows_with_missing_values(spark, lake):
    incomplete_df = make_purchases_df(
        spark, make_purchase(income=NAN, education=None, day=None, category="")
    )
    for _ in range(2):
        silver.merge_into_silver(lake, incomplete_df)
    assert lake.silver.read().count() == 1


def test_backfill_rewrites_only_one_category_and_is_idempotent(spark, lake):
    lake.silver.overwrite(
        clean(
            make_purchases_df(
                spark,
                make_purchase(category="books", income=1.0),
                make_purchase(category="Books"),
            )
        )
    )
    other_category_files = set(
        lake.silver.read_partition(product_category="Books").inputFiles()
    )
    backfill_df = make_purchases_df(
        spark, make_purchase(category="books"), make_purchase(category="Books", age=77)
    )
    for _ in range(2):
        silver.backfill_category(lake, backfill_df, "books")
        expected = [make_purchase(category="books"), make_purchase(category="Books")]
        assert_same_rows(lake.silver.read().select(*PURCHASE_COLUMNS), expected)
        assert other_category_files < list_data_files(lake.silver)


def test_gold_reflects_merges_and_backfills_after_failed_update(spark, lake):
    refresh(
        lake,
        make_purchases_df(spark, make_purchase(), make_purchase(day=None)),
        forest=None,
    )
    late_df = make_purchases_df(
        spark,
        make_purchase(),
        make_purchase(day=None, age=70),
        make_purchase(day=date(2020, 1, 1), category="pets"),
    )
    silver.merge_into_silver(lake, late_df)
    with failing(Versions, "publish"):
        gold.update_gold(lake)
    for _ in range(2):
        silver.merge_into_silver(lake, late_df)
        gold.update_gold(lake)
        assert collect_table_totals(lake)["time_analytics"] == 4
    assert_gold_matches_silver(lake)

    silver.backfill_category(
        lake, make_purchases_df(spark, make_purchase(amount=1.0)), "food"
    )
    gold.update_gold(lake)
    assert_gold_matches_silver(lake)


def test_gold_update_reads_only_new_silver_files(spark, lake):
    refresh(lake, make_purchases_df(spark, make_purchase()), forest=None)
    initial_files = list_data_files(lake.silver)
    silver.merge_into_silver(lake, make_purchases_df(spark, make_purchase(age=41)))
    backlog = lake.gold("time_analytics").backlog(lake.silver)
    assert (
        set(backlog.rows.inputFiles()) == list_data_files(lake.silver) - initial_files
    )


def test_initial_silver_load_writes_one_file_per_small_partition(spark, any_data_dir):
    statement = f"SELECT income_category, product_category, count(*), 1 FROM {operators_sql.SILVER} GROUP BY 1, 2"
    inventory = queries.silver_file_inventory(spark, any_data_dir).collect()
    assert_same_rows(
        [row[:4] for row in inventory], run_sql(statement, any_data_dir).fetchall()
    )
    assert all(row.total_bytes == row.largest_file_bytes > 0 for row in inventory)


def test_build_gold_overwrites_all_tables_and_repairs_corruption(spark, lake):
    refresh(
        lake,
        make_purchases_df(spark, make_purchase(), make_purchase(day=None, age=70)),
        forest=None,
    )
    initial_files = {
        name: list_data_files(lake.gold(name)) for name in gold.GOLD_TABLES
    }
    # Simulate a corrupt pointer file, a corrupt data file and an unexpected schema.
    for table, pattern in (
        ("age_statistics", "*.json"),
        ("time_analytics", "*.parquet"),
    ):
        next(Path(lake.gold(table).path).rglob(pattern)).write_text("garbled")
    lake.gold("product_analytics").overwrite(spark.range(1), replace_schema=True)
    gold.build_gold(lake, forest=None)
    assert not any(
        files & list_data_files(lake.gold(name))
        for name, files in initial_files.items()
    )
    assert_gold_matches_silver(lake)


def test_unchanged_month_partition_is_not_rewritten(spark, lake):
    refresh(
        lake,
        make_purchases_df(spark, make_purchase(), make_purchase(day=None)),
        None,
        ["time_analytics"],
    )
    monthly_table = lake.gold("time_analytics")
    march_files = set(monthly_table.read_partition(purchase_month=3).inputFiles())
    initial_files = list_data_files(monthly_table)
    silver.merge_into_silver(
        lake,
        make_purchases_df(
            spark, make_purchase(day=None, age=50), make_purchase(day=date(2024, 4, 1))
        ),
    )
    gold.update_gold(lake, ["time_analytics"])
    assert march_files and initial_files & list_data_files(monthly_table) == march_files
    assert_same_rows(
        monthly_table.read(), aggregates.time_analytics(lake.silver.read())
    )


def test_incremental_loads_compact_partitions_and_match_full_rebuild(
    spark, awkward_dir
):
    report = queries.load_auto_compaction(spark, awkward_dir, loads=6).collect()
    statement = f"""
        SELECT 'bronze', education, NULL, NULL, count(*), sum(purchase_amount) FROM ({BRONZE_WITH_FEED}) GROUP BY 2
        UNION ALL
        SELECT 'silver', NULL, income_category, product_category, count(*), sum(purchase_amount)
        FROM ({MERGED_SILVER}) GROUP BY 3, 4"""
    assert_same_rows(
        [row[:6] for row in report], run_sql(statement, awkward_dir).fetchall()
    )
    assert max(row.peak_small_files for row in report) == 4
    assert any(row.file_count < row.peak_small_files for row in report)
