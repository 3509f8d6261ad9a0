"""Quality gate that validates uploaded batches before publishing, and arrival delay reporting."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillage.functions import rules
from tillage.functions.bands import Bands
from tillage.operators.merge import insert_missing, missing_rows
from tillage.operators.packing import deduplicate_purchases
from tillage.session import run_concurrently
from tillage.storage.lake import FEED_LAYOUT, Lake
from tillage.storage.scratch import broadcast_if_small, stage
from tillage.storage.table import Table
from tillage.storage.versions import Layout

log = logging.getLogger(__name__)

# Buckets for the number of days between a purchase and the arrival of its record.
DELAY_BANDS = Bands(
    bounds=(0, 1, 3, 8, 31, 366),
    labels=(
        "early",
        "same day",
        "1-2 days",
        "3-7 days",
        "8-30 days",
        "31-365 days",
        "over a year",
    ),
)


def arrival_delays(feed_df: DataFrame) -> DataFrame:
    """Count records by arrival month and `delay` bucket, showing how long late-arriving data keeps changing gold."""
    month = F.trunc(rules.arrival_date(), "month").alias("arrival_month")
    records_df = feed_df.select(
        "record_id", month, rules.delay_days().alias("days")
    ).distinct()
    delay = (
        F.when(F.col("days").isNull(), "undated")
        .otherwise(DELAY_BANDS.label("days"))
        .alias("delay")
    )
    counts_df = records_df.groupBy("arrival_month", delay).agg(
        F.count("*").alias("records")
    )
    return counts_df.withColumn(
        "share",
        F.col("records") / F.sum("records").over(Window.partitionBy("arrival_month")),
    )


def validate_batches(records_df: DataFrame) -> DataFrame:
    """Count the records failing each check per batch. A batch is marked `passed` if it has no failures."""
    failure_conditions = {
        "null_records": rules.has_missing_value(),
        "invalid_records": rules.violates_rule(rules.is_valid_purchase()),
        "bad_date_records": rules.has_out_of_range_date(),
    }
    count_exprs = (
        F.count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    )
    batches_df = records_df.groupBy("batch_id").agg(
        F.count("*").alias("records"), *count_exprs
    )
    return batches_df.withColumn("passed", F.greatest(*failure_conditions) == 0)


def published_records_table(lake: Lake) -> Table:
    """Return the table of records from batches that passed validation."""
    return lake.table("bronze/published_feed", FEED_LAYOUT)


def quarantined_records_table(lake: Lake) -> Table:
    """Return the table of records from batches that failed validation."""
    return lake.table("quarantine/feed_batches", Layout(date_column="arrival_date"))


def gate_batches(lake: Lake, upload_df: DataFrame) -> DataFrame:
    """Publish valid batches, quarantine failed batches in full, and return the validation result per batch.

    Earlier uploads are preserved. Records already in either table are skipped, so replays are idempotent.
    """
    records_df = stage(_with_arrival_date(deduplicate_purchases(upload_df)))
    results_df = stage(validate_batches(records_df))
    passed_ids_df = broadcast_if_small(results_df.filter("passed").select("batch_id"))
    published_table = published_records_table(lake)
    quarantine_table = quarantined_records_table(lake)
    accepted_df = _find_new_records(
        quarantine_table,
        records_df.join(passed_ids_df, "batch_id", "left_semi").select(
            *records_df.columns
        ),
    )
    rejected_df = _find_new_records(
        published_table,
        records_df.join(passed_ids_df, "batch_id", "left_anti").select(
            *records_df.columns
        ),
    )
    run_concurrently(
        lake.spark,
        lambda: insert_missing(published_table, accepted_df, key="record_id"),
        lambda: insert_missing(quarantine_table, rejected_df, key="record_id"),
        lambda: insert_missing(lake.table("quality/batch_verdicts"), results_df),
    )
    log.info(
        "gated an upload into %s and %s", published_table.path, quarantine_table.path
    )
    return results_df


def exclude_quarantined_records(lake: Lake, feed_df: DataFrame) -> DataFrame:
    """Return the records in `feed_df` that have not been quarantined."""
    return _find_new_records(
        quarantined_records_table(lake), _with_arrival_date(feed_df)
    ).select(*feed_df.columns)


def _find_new_records(table: Table, records_df: DataFrame) -> DataFrame:
    version = table.versions.latest()
    return (
        missing_rows(table, version, records_df, key="record_id")
        if version
        else records_df
    )


def _with_arrival_date(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("arrival_date", rules.arrival_date())
