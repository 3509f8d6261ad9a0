"""Full and incremental refreshes of the pipeline, from raw purchases to gold."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.ml.models import ForestSize
from tillage.operators.aggregates import ANALYTICS_KEYS
from tillage.plans.bronze import append_load, load_bronze
from tillage.plans.gold import GOLD_TABLES, build_gold, update_gold
from tillage.plans.silver import build_silver, update_silver
from tillage.session import run_concurrently, union_by_name
from tillage.storage.compaction import compact
from tillage.storage.lake import Lake

log = logging.getLogger(__name__)

MAX_SMALL_FILES = 4


def refresh(
    lake: Lake,
    purchases: DataFrame,
    forest: ForestSize | None = ForestSize(),
    gold_tables: Collection[str] = GOLD_TABLES,
) -> None:
    """Build bronze, silver and gold in order, each from its upstream table.

    If a stage fails, its previous table versions stay readable and downstream stages do not start.
    To recover, rerun the refresh; no cleanup is needed.
    """
    load_bronze(lake, purchases)
    build_silver(lake)
    build_gold(lake, forest, gold_tables)
    log.info("refreshed %s", lake.root)


def refresh_incrementally(
    lake: Lake,
    load_df: DataFrame,
    gold_tables: Collection[str] = GOLD_TABLES,
    max_small_files: int = MAX_SMALL_FILES,
    target_bytes: int | None = None,
) -> None:
    """Apply a load of feed records to bronze, silver and gold without rebuilding any of them.

    Each layer reads only the upstream rows it has not yet processed, so an interrupted run is completed
    by the next one, even with a different load. Finally, each partition with more than `max_small_files`
    files smaller than half of `target_bytes` is compacted.
    """
    append_load(lake, load_df)
    update_silver(lake)
    update_gold(lake, gold_tables)
    compact_table = partial(
        compact, target_bytes=target_bytes, max_small_files=max_small_files
    )
    run_concurrently(
        lake.spark,
        *(
            partial(compact_table, table)
            for table in (lake.feed_records, lake.bronze, lake.silver)
        ),
    )
    log.info("brought %s up to date", lake.root)


def table_totals(
    lake: Lake, analytics_tables: Iterable[str] = tuple(ANALYTICS_KEYS)
) -> DataFrame:
    """Return the row count, purchase count and total revenue of bronze, silver and each analytics table."""
    tables = {"bronze": lake.bronze, "silver": lake.silver} | {
        name: lake.gold(name) for name in analytics_tables
    }
    summaries = []
    for name, table in tables.items():
        df = table.read()
        purchase_count = (
            F.coalesce(F.sum("total_purchases"), F.lit(0))
            if name in ANALYTICS_KEYS
            else F.count("*")
        )
        (revenue_column,) = {
            "purchase_amount",
            "total_revenue",
            "monthly_revenue",
        }.intersection(df.columns)
        summaries.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                purchase_count.alias("total_purchases"),
                F.sum(revenue_column).alias("total_revenue"),
            )
        )
    return union_by_name(summaries)
