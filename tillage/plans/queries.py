"""Queries that run each batch job on a directory of raw tables in a scratch lake and return the stored output."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.functions.bands import MONTH_COLUMNS
from tillage.functions.values import null_safe_join_condition
from tillage.operators.aggregates import ANALYTICS_KEYS, aggregate_totals
from tillage.plans import bronze, gold, silver
from tillage.plans.corrections import repair_labels, retract_batches
from tillage.plans.refresh import refresh, table_totals, refresh_incrementally
from tillage.quality.feed import validate_batches
from tillage.schemas import PURCHASE_COLUMNS
from tillage.session import create_local_df, union_by_name
from tillage.sources.raw import CSV_LINES, FEED, PURCHASES
from tillage.storage.compaction import get_partition_stats
from tillage.storage.lake import Lake
from tillage.storage.scratch import stage
from tillage.storage.sizing import MEGABYTE
from tillage.storage.table import Table
from tillage.storage.upkeep import maintain

_GROUP_KEYS = (
    "table_name",
    "education",
    "product_category",
    "age_group",
    "income_category",
    *MONTH_COLUMNS,
)


def create_bronze_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the purchase history loaded into bronze."""
    lake = Lake.scratch(spark)
    bronze.load_bronze(lake, PURCHASES.read(spark, data_dir))
    return lake


def create_silver_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the cleaned purchase history loaded into silver."""
    lake = Lake.scratch(spark)
    silver.write_silver(lake, PURCHASES.read(spark, data_dir))
    return lake


def bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw purchases and return the bronze table."""
    return create_bronze_lake(spark, data_dir).bronze.read()


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the stored bronze table and return it."""
    lake = create_bronze_lake(spark, data_dir)
    silver.build_silver(lake)
    return lake.silver.read()


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from stored silver and return the analytics tables plus a `model` row with the forest's test RMSE."""
    lake = create_silver_lake(spark, data_dir)
    model_metrics = create_local_df(
        spark, [("model", gold.build_gold(lake).rmse)], "table_name string, rmse double"
    )
    return gold.read_analytics(lake).unionByName(
        model_metrics, allowMissingColumns=True
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze, silver and gold jobs in order and return each table's totals."""
    lake = Lake.scratch(spark)
    refresh(lake, PURCHASES.read(spark, data_dir))
    return table_totals(lake)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed incrementally to every layer and return each table's totals, which match a full rebuild."""
    lake = Lake.scratch(spark)
    refresh(lake, PURCHASES.read(spark, data_dir), forest=None)
    refresh_incrementally(lake, FEED.read(spark, data_dir))
    return table_totals(lake)


def csv_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into bronze and return the status of every line."""
    return bronze.load_csv_lines(Lake.scratch(spark), CSV_LINES.read(spark, data_dir))


def bronze_append_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed month by month, replay the last month (a no-op) and return the bronze table."""
    lake = create_bronze_lake(spark, data_dir)
    loads = list(bronze.split_feed_by_month(FEED.read(spark, data_dir)).values())
    for load_df in loads + loads[-1:]:
        bronze.append_load(lake, load_df)
    return lake.bronze.read()


def rejected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid purchases and return each one with the rules it violates."""
    return silver.quarantine_rejected(
        Lake.scratch(spark), PURCHASES.read(spark, data_dir)
    ).read()


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into silver and return the table, with `inserted` flagging the rows added by the merge."""
    lake = create_silver_lake(spark, data_dir)
    base = lake.silver.current()
    silver.merge_into_silver(lake, FEED.read(spark, data_dir))
    inserted_df = lake.silver.appended_between(
        base.number, lake.silver.current()
    ).withColumn("inserted", F.lit(True))
    return (
        lake.silver.read(base).withColumn("inserted", F.lit(False)).union(inserted_df)
    )


def gold_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `time_analytics` after upserting the feed, with each month's `outcome`: inserted, updated or unchanged."""
    lake = create_silver_lake(spark, data_dir)
    table = lake.gold("time_analytics")
    gold.update_gold(lake, ["time_analytics"])
    before_df = table.read()
    silver.merge_into_silver(lake, FEED.read(spark, data_dir))
    gold.update_gold(lake, ["time_analytics"])
    after_df = table.read()
    old_count = before_df["total_purchases"]
    new_count = after_df["total_purchases"]
    outcome = (
        F.when(old_count.isNull(), "inserted")
        .when(old_count < new_count, "updated")
        .otherwise("unchanged")
    )
    joined_df = after_df.join(
        before_df, null_safe_join_condition(after_df, before_df, MONTH_COLUMNS), "left"
    )
    return joined_df.select(after_df["*"], outcome.alias("outcome"))


def load_auto_compaction(
    spark: SparkSession,
    data_dir: str,
    loads: int = 10,
    target_bytes: int = 128 * MEGABYTE,
) -> DataFrame:
    """Ingest the feed in multiple loads and return bronze and silver partition stats.

    `peak_small_files` is the partition's highest small-file count after any load.
    """
    lake = create_bronze_lake(spark, data_dir)
    feed_df = FEED.read(spark, data_dir)
    silver.build_silver(lake)
    tables = {"bronze": lake.bronze, "silver": lake.silver}
    snapshots = []
    for load_index in range(loads):
        load_df = feed_df.filter(F.pmod(F.xxhash64("record_id"), loads) == load_index)
        refresh_incrementally(lake, load_df, gold_tables=(), target_bytes=target_bytes)
        partition_stats = {
            name: get_partition_stats(table, target_bytes // 2)
            for name, table in tables.items()
        }
        snapshots.append(stage(_union_with_table_name(partition_stats)))

    keys = ("table_name", "education", "income_category", "product_category")
    revenues = {
        name: aggregate_totals(table.read(), table.layout.partition_by)
        for name, table in tables.items()
    }
    metrics = union_by_name(
        [
            *(snapshot.select(*keys, "small_files") for snapshot in snapshots[:-1]),
            snapshots[-1],
            _union_with_table_name(revenues),
        ]
    )
    final_aggs = (
        F.max(name).alias(name)
        for name in ("row_count", "total_revenue", "file_count", "total_bytes")
    )
    return metrics.groupBy(*keys).agg(
        *final_aggs, F.max("small_files").alias("peak_small_files")
    )


def feed_batch_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full feed, retract batches that fail validation and return removed and remaining purchases per group."""
    lake = create_bronze_lake(spark, data_dir)
    bronze.append_load(lake, FEED.read(spark, data_dir))
    silver.build_silver(lake)
    gold.rebuild_gold(lake, ANALYTICS_KEYS)
    layers = {"bronze": lake.bronze, "silver": lake.silver}
    before_df = stage(_read_stored_groups(lake, layers, ANALYTICS_KEYS))
    retract_batches(
        lake,
        validate_batches(FEED.read(spark, data_dir)).filter("NOT passed"),
        ANALYTICS_KEYS,
    )
    removed_count = (F.col("purchases_before") - F.col("total_purchases")).alias(
        "removed_purchases"
    )
    groups = _compare_group_totals(
        before_df, _read_stored_groups(lake, layers, ANALYTICS_KEYS)
    )
    return groups.select(*_GROUP_KEYS, removed_count, "total_purchases", "revenue")


def silver_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silver and gold group totals before and after normalising the case and padding of labels."""
    lake = create_silver_lake(spark, data_dir)
    gold.rebuild_gold(lake)
    layers = {"silver": lake.silver}
    before_df = stage(_read_stored_groups(lake, layers, gold.GOLD_TABLES))
    repair_labels(lake)
    return _compare_group_totals(
        before_df, _read_stored_groups(lake, layers, gold.GOLD_TABLES)
    )


def silver_partition_rebuild(
    spark: SparkSession, data_dir: str, category: str = "electronics"
) -> DataFrame:
    """Backfill one category from both history and feed, then return row count and revenue per silver partition."""
    lake = create_silver_lake(spark, data_dir)
    backfill_df = PURCHASES.read(spark, data_dir).union(
        FEED.read(spark, data_dir).select(*PURCHASE_COLUMNS)
    )
    silver.backfill_category(lake, backfill_df, category)
    partitions = lake.silver.read().groupBy("income_category", "product_category")
    totals = partitions.agg(
        F.count("*").alias("row_count"), F.sum("purchase_amount").alias("total_revenue")
    )
    return totals.withColumn("rebuilt", F.col("product_category").eqNullSafe(category))


def silver_partition_read(
    spark: SparkSession,
    data_dir: str,
    income_category: str = "luxury",
    product_category: str = "electronics",
) -> DataFrame:
    """Read the silver partition for one income band and category without scanning the other partitions."""
    table = create_silver_lake(spark, data_dir).silver
    return table.read_partition(
        income_category=income_category, product_category=product_category
    )


def silver_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and compact silver, then return row count, file count and bytes per partition."""
    table = create_silver_lake(spark, data_dir).silver
    maintain(table)
    return get_partition_stats(table)


def _union_with_table_name(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.withColumn("table_name", F.lit(name)) for name, df in dfs_by_table.items()
    )


def _read_stored_groups(
    lake: Lake, layers: dict[str, Table], gold_tables: Collection[str]
) -> DataFrame:
    partition_totals = {
        name: aggregate_totals(table.read(), table.layout.partition_by, "revenue")
        for name, table in layers.items()
    }
    groups = union_by_name(
        [_union_with_table_name(partition_totals), gold.read_groups(lake, gold_tables)]
    )
    return groups.select(*_GROUP_KEYS, "total_purchases", "revenue")


def _compare_group_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    combined_df = union_by_name(
        [
            before_df.select(
                *_GROUP_KEYS, F.col("total_purchases").alias("purchases_before")
            ),
            after_df,
        ]
    )
    counts = (
        F.coalesce(F.max(name), F.lit(0)).alias(name)
        for name in ("purchases_before", "total_purchases")
    )
    return combined_df.groupBy(*_GROUP_KEYS).agg(
        *counts, F.max("revenue").alias("revenue")
    )
