"""Jobs that build and update the silver layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.operators.cleaning import (
    clean,
    enrich,
    find_rejected,
    filter_valid_purchases,
)
from tillage.operators.merge import insert_missing
from tillage.operators.packing import rebalance_purchases
from tillage.schemas import PURCHASE, require_schema
from tillage.storage.lake import SILVER_LAYOUT, Lake
from tillage.storage.plain import PlainTable
from tillage.storage.table import Progress, Table
from tillage.storage.upkeep import maintain

log = logging.getLogger(__name__)


def build_silver(lake: Lake) -> None:
    """Overwrite silver with the cleaned bronze rows, then compact and vacuum it."""
    bronze_version = lake.bronze.current()
    require_schema(bronze_version.schema, PURCHASE, lake.bronze.path, allow_extra=True)
    log.info(
        "cleaning bronze version %d into %s", bronze_version.number, lake.silver.path
    )
    write_silver(lake, lake.bronze.read(bronze_version), bronze_version.position)
    maintain(lake.silver)
    log.info("published silver version %d", lake.silver.current().number)


def write_silver(
    lake: Lake, purchases_df: DataFrame, progress: Progress | None = None
) -> None:
    """Clean the raw purchases and overwrite silver, replacing its schema."""
    lake.silver.overwrite(
        _prepare_silver_rows(purchases_df),
        replace_schema=True,
        progress=progress,
        rebalanced=True,
    )


def clean_plain_table(source: PlainTable, parent_dir: str) -> PlainTable:
    """Clean an external table and write its silver rows as plain Parquet in a new directory under `parent_dir`."""
    require_schema(source.rows.schema, PURCHASE, source.path, allow_extra=True)
    return PlainTable.write(
        _prepare_silver_rows(source.rows), parent_dir, SILVER_LAYOUT.partition_by
    )


def update_silver(lake: Lake) -> None:
    """Incrementally merge new bronze rows into silver, or rebuild silver if bronze was overwritten."""
    backlog = lake.silver.backlog(lake.bronze)
    if backlog is None:
        return
    if backlog.repeats_rows:
        build_silver(lake)
    else:
        merge_into_silver(lake, backlog.rows, backlog.progress)


def merge_into_silver(
    lake: Lake, purchases_df: DataFrame, progress: Progress | None = None
) -> None:
    """Clean the raw purchases and insert those not already in silver. Existing rows are not reprocessed."""
    log.info("merging into %s", lake.silver.path)
    insert_missing(lake.silver, filter_valid_purchases(purchases_df), enrich, progress)


def backfill_category(lake: Lake, purchases_df: DataFrame, category: str) -> None:
    """Overwrite one category's partitions with its cleaned purchases, leaving all other files unchanged."""
    log.info("rebuilding category %r of %s", category, lake.silver.path)
    cleaned_df = clean(purchases_df.filter(F.col("product_category") == category))
    lake.silver.replace_partitions(cleaned_df, product_category=category)


def quarantine_rejected(lake: Lake, purchases_df: DataFrame) -> Table:
    """Overwrite the quarantine table with the raw purchases that fail validation and their rejection reasons."""
    table = lake.quarantine("purchases")
    table.overwrite(find_rejected(purchases_df))
    return table


def _prepare_silver_rows(purchases_df: DataFrame) -> DataFrame:
    # Recompute the derived columns after rebalancing, which is cheaper than shuffling them.
    return enrich(
        rebalance_purchases(clean(purchases_df), F.hash(*SILVER_LAYOUT.partition_by))
    )
