"""Jobs that build and update the gold tables and the model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.functions.bands import MONTH_COLUMNS
from tillage.ml.models import ForestSize
from tillage.ml.tracking import RunLog
from tillage.ml.training import TrackedRun, TrainingData, train_tracked_forest
from tillage.operators import aggregates
from tillage.operators.aggregates import ANALYTICS_KEYS, BUYER_KEYS, STATISTICS_KEYS
from tillage.operators.running_totals import RunningTotals
from tillage.session import run_concurrently, union_by_name
from tillage.storage.lake import Lake
from tillage.storage.scratch import stage
from tillage.storage.table import Progress, Table, get_distinct_partitions
from tillage.storage.versions import Layout

log = logging.getLogger(__name__)

GOLD_TABLES = (*ANALYTICS_KEYS, *STATISTICS_KEYS)

_BUYER_TOTALS = "buyer_totals"
_BUYER_SUMS = RunningTotals(BUYER_KEYS, aggregates.buyer_totals)
_MONTH_SUMS = RunningTotals(
    MONTH_COLUMNS, aggregates.month_totals, aggregates.time_analytics_from
)

# Tables derived from the stored buyer totals without rescanning silver.
_ROLLUPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "product_analytics": aggregates.product_analytics_from,
    "customer_analytics": aggregates.customer_analytics_from,
    **{
        name: partial(aggregates.buyer_statistics_from, key=key)
        for name, key in STATISTICS_KEYS.items()
    },
}


def build_gold(
    lake: Lake,
    forest: ForestSize | None = ForestSize(),
    tables: Collection[str] = GOLD_TABLES,
) -> TrackedRun | None:
    """Rebuild gold `tables` from silver. Unless `forest` is None, concurrently train, log and save a random forest."""
    log.info("building gold from %s", lake.silver.path)

    def train() -> TrackedRun | None:
        return (
            train_tracked_forest(
                TrainingData.prepare(lake.silver.read()), RunLog(lake), forest
            )
            if forest
            else None
        )

    _, run = run_concurrently(lake.spark, partial(rebuild_gold, lake, tables), train)
    return run


def rebuild_gold(lake: Lake, tables: Collection[str] = GOLD_TABLES) -> None:
    """Overwrite gold `tables` from a single scan of silver, even if silver is unchanged.

    This also repairs incorrect, missing and unreadable tables.
    """
    silver_version = lake.silver.current()
    write_gold(lake, lake.silver.read(silver_version), tables, silver_version.position)


def write_gold(
    lake: Lake,
    silver_df: DataFrame,
    tables: Collection[str] = GOLD_TABLES,
    progress: Progress | None = None,
) -> None:
    """Overwrite gold `tables` with aggregates of `silver_df`, which need not come from a stored table."""
    _validate_table_names(tables)
    sums = stage(aggregates.buyer_and_month_totals(silver_df))

    def write_time_analytics() -> None:
        if "time_analytics" in tables:
            revenue_expr = "total_revenue AS monthly_revenue"
            monthly_totals = sums.filter("by_month").selectExpr(
                *MONTH_COLUMNS, "total_purchases", revenue_expr
            )
            _time_analytics_table(lake).recreate(
                aggregates.time_analytics_from(monthly_totals), progress
            )

    def write_rollups() -> None:
        if rollups := [name for name in tables if name in _ROLLUPS]:
            lake.gold(_BUYER_TOTALS).recreate(
                sums.filter("NOT by_month").drop("by_month", *MONTH_COLUMNS), progress
            )
            _write_rollups(lake, rollups, even_if_level=True)

    run_concurrently(lake.spark, write_time_analytics, write_rollups)


def update_gold(lake: Lake, tables: Collection[str] = GOLD_TABLES) -> None:
    """Incrementally update gold `tables` with at most two scans of silver's new rows.

    Late-arriving purchases update their purchase month. If silver rows were replaced, silver is read in full.
    """
    _validate_table_names(tables)
    updates = []
    if "time_analytics" in tables:
        updates.append(
            partial(_MONTH_SUMS.update, _time_analytics_table(lake), lake.silver)
        )
    if rollups := [name for name in tables if name in _ROLLUPS]:
        updates.append(partial(_update_rollups, lake, rollups))
    run_concurrently(lake.spark, *updates)


def recompute_gold_groups(
    lake: Lake, affected_groups: DataFrame, since: Progress
) -> None:
    """Recompute the stored totals of `affected_groups`, which must cover every silver change after `since`.

    Totals that have not reached `since` are left to `update_gold`, which also derives the other tables from them.
    """
    silver_version = lake.silver.current()

    def recompute(totals: RunningTotals, table: Table, source_df: DataFrame) -> None:
        if table.has_reached(since) and not table.has_reached(silver_version.position):
            totals.recount(table, affected_groups, source_df, silver_version.position)

    month_source_df = _prune_to_months(
        lake.silver.read(silver_version), affected_groups
    )
    buyer_source_df = lake.silver.read_partitions(
        silver_version, get_distinct_partitions(affected_groups, silver_version)
    )
    run_concurrently(
        lake.spark,
        partial(recompute, _MONTH_SUMS, _time_analytics_table(lake), month_source_df),
        partial(recompute, _BUYER_SUMS, lake.gold(_BUYER_TOTALS), buyer_source_df),
    )


def write_statistics(lake: Lake, silver_df: DataFrame) -> None:
    """Overwrite the age and education statistics using `silver_df`, which need not come from a stored table."""
    lake.gold(_BUYER_TOTALS).overwrite(aggregates.buyer_totals(silver_df))
    _write_rollups(lake, STATISTICS_KEYS)


def read_groups(lake: Lake, names: Collection[str] = GOLD_TABLES) -> DataFrame:
    """Read and union gold tables under common column names, with `table_name` identifying each row's source."""
    column_mapping = {
        "customer_count": "total_purchases",
        "total_revenue": "revenue",
        "monthly_revenue": "revenue",
        "avg_purchase": "avg_purchase_amount",
    }
    tables = {
        name: lake.gold(name).read().withColumnsRenamed(column_mapping)
        for name in names
    }
    return union_by_name(
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )


def read_analytics(lake: Lake) -> DataFrame:
    """Read and union the three analytics tables, with `table_name` identifying each row's source."""
    return aggregates.union_analytics(
        {name: lake.gold(name).read() for name in ANALYTICS_KEYS}
    )


def _validate_table_names(tables: Collection[str]) -> None:
    if unknown := set(tables).difference(GOLD_TABLES):
        raise ValueError(f"no such gold tables: {sorted(unknown)}")


def _time_analytics_table(lake: Lake) -> Table:
    """Return the `time_analytics` table, partitioned by month so a load rewrites only the months it affects."""
    return lake.table("gold/time_analytics", Layout(partition_by=MONTH_COLUMNS))


def _prune_to_months(silver_df: DataFrame, affected_groups: DataFrame) -> DataFrame:
    """Filter to a superset of the affected months, using predicates that can be pushed down to skip Parquet pages."""
    for name in MONTH_COLUMNS:
        values = [
            value
            for (value,) in affected_groups.select(name).dropna().distinct().collect()
        ]
        silver_df = silver_df.filter(F.col(name).isin(values) | F.col(name).isNull())
    return silver_df


def _update_rollups(lake: Lake, names: Collection[str]) -> None:
    _BUYER_SUMS.update(lake.gold(_BUYER_TOTALS), lake.silver)
    _write_rollups(lake, names)


def _write_rollups(
    lake: Lake, names: Collection[str], even_if_level: bool = False
) -> None:
    totals_table = lake.gold(_BUYER_TOTALS)
    version = totals_table.current()
    sums = totals_table.read(version)

    def write_rollup(name: str) -> None:
        table = lake.gold(name)
        if even_if_level or not table.has_reached(version.position):
            table.recreate(_ROLLUPS[name](sums), version.position)

    run_concurrently(lake.spark, *(partial(write_rollup, name) for name in names))
