"""Queries that replay a raw table through a streaming job in micro-batches and return the stored output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillage.ml.queries import train_and_reload_forest, training_data
from tillage.plans.bronze import landed_records
from tillage.plans.gold import read_analytics
from tillage.sources.raw import FEED, REQUESTS, RawTable
from tillage.sources.replay import replay_table
from tillage.storage.lake import Lake
from tillage.streaming import layers, monitors, scoring


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested feed records, deduplicated."""
    return landed_records(
        _replay_to_scratch_lake(spark, data_dir, FEED, layers.ingest_records)
    )


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table built by streaming the feed, which matches the batch job's output."""
    return _replay_to_scratch_lake(
        spark, data_dir, FEED, layers.clean_into_silver
    ).silver.read()


def stream_gold_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three analytics tables built from the feed. Late purchases count toward their purchase month."""
    return read_analytics(
        _replay_to_scratch_lake(spark, data_dir, FEED, layers.clean_into_gold)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery and bad record counts per arrival date, for early detection of source problems."""
    return monitors.get_daily_health_table(
        _replay_to_scratch_lake(spark, data_dir, FEED, monitors.monitor_health)
    ).read()


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category for on-time purchases over seven-day windows, sliding daily."""
    return monitors.get_sliding_revenue_table(
        _replay_to_scratch_lake(spark, data_dir, FEED, monitors.track_sliding_revenue)
    ).read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved random forest's prediction for each streamed request, or the reason it was not scored."""
    model = train_and_reload_forest(training_data(spark, data_dir))
    lake = _replay_to_scratch_lake(
        spark,
        data_dir,
        REQUESTS,
        lambda lake, requests_df: scoring.score_stream(lake, requests_df, model),
    )
    return scoring.get_live_predictions_table(lake).read()


def _replay_to_scratch_lake(
    spark: SparkSession,
    data_dir: str,
    table: RawTable,
    job: Callable[[Lake, DataFrame], None],
) -> Lake:
    """Stream all of `table` through `job` into a scratch lake, and return the lake."""
    lake = Lake.scratch(spark)
    job(lake, replay_table(spark, table.path(data_dir), table.schema))
    return lake
