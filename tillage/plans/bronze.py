"""Jobs that ingest raw purchases into bronze without cleaning them."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.functions.rules import arrival_date
from tillage.operators.merge import insert_missing
from tillage.operators.packing import rebalance_purchases
from tillage.schemas import FEED, PURCHASE, PURCHASE_COLUMNS, require_schema
from tillage.session import run_concurrently
from tillage.sources.csv_exports import parse_lines
from tillage.storage.lake import BRONZE_LAYOUT, Lake
from tillage.storage.scratch import stage

log = logging.getLogger(__name__)


def load_bronze(lake: Lake, purchases: DataFrame) -> None:
    """Overwrite bronze's data and schema with `purchases`. Input with missing columns or wrong types is rejected."""
    require_schema(purchases.schema, PURCHASE, "raw purchases", allow_extra=True)
    log.info("loading %s", lake.bronze.path)
    rebalanced_df = rebalance_purchases(purchases, F.hash(*BRONZE_LAYOUT.partition_by))
    version = lake.bronze.overwrite(rebalanced_df, replace_schema=True, rebalanced=True)
    log.info("published bronze version %d", version.number)


def load_csv_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Overwrite bronze with the parsed lines, quarantine the malformed ones and return each line's status."""
    is_malformed = F.col("status") == "malformed"
    parsed_df = stage(
        parse_lines(lines).withColumn(
            "line_text", F.when(is_malformed, F.col("line_text"))
        )
    )
    malformed_df = parsed_df.filter(is_malformed).select(
        "line_id", "file_name", "line_text"
    )
    run_concurrently(
        lake.spark,
        lambda: lake.quarantine("csv_lines").overwrite(malformed_df.hint("rebalance")),
        lambda: load_bronze(lake, parsed_df.filter(F.col("status") == "loaded")),
    )
    return parsed_df.select("line_id", "status", *PURCHASE_COLUMNS)


def append_load(lake: Lake, load_df: DataFrame) -> None:
    """Append the feed records in `load_df` to bronze, skipping those already ingested.

    New records are first written to the `feed_records` ingestion ledger. Bronze then reads that
    table incrementally, so a load interrupted between the two steps is completed by the next one.
    """
    ingest_feed_records(lake, load_df)
    append_feed_records(lake)


def ingest_feed_records(lake: Lake, load_df: DataFrame) -> None:
    """Insert the records of `load_df` that are not yet in `feed_records`. Redeliveries are assumed to be exact copies."""
    require_schema(load_df.schema, FEED, "feed load")
    insert_missing(
        lake.feed_records,
        load_df.withColumn("arrival_date", arrival_date()),
        key="record_id",
    )


def landed_records(lake: Lake) -> DataFrame:
    """Return all ingested records with the feed schema."""
    return lake.feed_records.read().select(*FEED.names)


def append_feed_records(lake: Lake) -> None:
    """Append the purchases from unprocessed feed records to bronze, excluding retracted records."""
    backlog = lake.bronze.backlog(lake.feed_records)
    if backlog is None:
        return
    if backlog.repeats_rows:
        raise RuntimeError(
            f"cannot tell which rows of {lake.feed_records.path} are new; load bronze again first"
        )
    records, progress = backlog.rows, backlog.progress
    if backlog.starts_over and (
        retractions_version := lake.withdrawn_records.versions.latest()
    ):
        records = records.join(
            lake.withdrawn_records.read(retractions_version), "record_id", "left_anti"
        )
        progress = {**progress, **retractions_version.position}
    version = lake.bronze.append(
        records.select(*PURCHASE_COLUMNS), progress, backlog.base
    )
    log.info("appended feed records as bronze version %d", version.number)


def split_feed_by_month(feed_df: DataFrame) -> dict[date, DataFrame]:
    """Split the feed into one load per calendar month of arrival, oldest first.

    The feed is first staged with each file sorted by month, so each load can skip the Parquet pages of other months.
    """
    staged_df = stage(
        feed_df.withColumn(
            "_month", F.trunc(arrival_date(), "month")
        ).sortWithinPartitions("_month")
    )
    months = sorted(
        month for (month,) in staged_df.select("_month").distinct().collect()
    )
    return {
        month: staged_df.filter(f"_month = DATE '{month}'").drop("_month")
        for month in months
    }
