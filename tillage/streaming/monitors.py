"""Streaming feed monitors: data quality metrics per arrival date and revenue over seven-day sliding windows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.functions import rules
from tillage.operators.aggregates import aggregate_totals
from tillage.operators.cleaning import filter_valid_purchases
from tillage.operators.merge import insert_missing
from tillage.operators.running_totals import RunningTotals, sum_by_keys
from tillage.session import run_concurrently, union_by_name
from tillage.storage.lake import Lake
from tillage.storage.table import Progress, Table
from tillage.storage.versions import Layout
from tillage.streaming.runner import append_once, run_stream

WINDOW_DAYS = 7

_WINDOW_KEYS = ("window_start", "product_category")


def get_daily_health_table(lake: Lake) -> Table:
    """Return the table of delivery and bad record counts per arrival date."""
    return lake.table("quality/daily_feed_health")


def get_sliding_revenue_table(lake: Lake) -> Table:
    """Return the table of purchase counts and revenue per category and seven-day sliding window."""
    return lake.gold("sliding_revenue")


def get_out_of_window_table(lake: Lake) -> Table:
    """Return the quarantine table for late, early or undated feed rows excluded from sliding revenue."""
    return lake.quarantine("untimely_feed")


def monitor_health(lake: Lake, feed: DataFrame, every: str | None = None) -> None:
    """Update the daily health table. Record counts are deduplicated, while delivery counts include duplicates."""
    checkpoint = lake.checkpoint("daily_feed_health")
    # One row per record, plus a delivery count per micro-batch and date. A replayed micro-batch adds neither.
    state_table = Table(
        lake.spark, f"{checkpoint}/tally", Layout(date_column="arrival_date")
    )
    flags = {
        "records": F.lit(True),
        "null_records": rules.has_missing_value(),
        "invalid_records": rules.violates_rule(rules.is_valid_purchase()),
        "late_records": rules.arrived_late(),
    }
    agg_exprs = [
        F.sum("deliveries").alias("deliveries"),
        *(F.count_if(name).alias(name) for name in flags),
    ]
    health_totals = RunningTotals(
        ["arrival_date"], lambda df: df.groupBy("arrival_date").agg(*agg_exprs)
    )

    def sink(batch_df: DataFrame, progress: Progress) -> None:
        (batch_id,) = progress.values()
        arrivals_df = batch_df.withColumns(
            {
                "increment": F.lit(batch_id),
                "arrival_date": rules.arrival_date(),
                **flags,
            }
        )
        deliveries_df = arrivals_df.groupBy("increment", "arrival_date").agg(
            F.count("*").alias("deliveries")
        )
        insert_missing(
            state_table,
            union_by_name(
                [deliveries_df, arrivals_df.select("record_id", "arrival_date", *flags)]
            ),
        )
        health_totals.update(get_daily_health_table(lake), state_table)

    run_stream(feed, checkpoint, sink, every, appends_to=[state_table])


def window_totals(purchases: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute totals per category over windows of `days` days, sliding daily.

    Purchases are pre-aggregated by day, so only the daily totals are exploded into windows.
    """
    daily_df = aggregate_totals(purchases, ("purchase_date", "product_category"))
    window_starts = F.explode(
        F.sequence(F.date_sub("purchase_date", days - 1), "purchase_date")
    )
    return sum_by_keys(
        daily_df.withColumn("window_start", window_starts).drop("purchase_date"),
        _WINDOW_KEYS,
    )


def track_sliding_revenue(
    lake: Lake, feed: DataFrame, every: str | None = None
) -> None:
    """Update the sliding revenue table from valid, on-time rows, and quarantine late, early or undated rows.

    Lateness is based on each row's own dates rather than a watermark, so the result is independent
    of processing order and late rows are never silently dropped.
    """
    checkpoint = lake.checkpoint("sliding_revenue")
    on_time_table = Table(
        lake.spark, f"{checkpoint}/purchases", Layout(date_column="purchase_date")
    )
    quarantine_table = get_out_of_window_table(lake)
    is_on_time = rules.arrived_on_time()

    def update_revenue(df: DataFrame) -> None:
        insert_missing(on_time_table, filter_valid_purchases(df))
        RunningTotals(_WINDOW_KEYS, window_totals).update(
            get_sliding_revenue_table(lake), on_time_table
        )

    def sink(batch_df: DataFrame, progress: Progress) -> None:
        write_quarantine = partial(
            append_once,
            quarantine_table,
            batch_df.filter(~is_on_time).hint("rebalance"),
            progress,
        )
        run_concurrently(
            lake.spark,
            write_quarantine,
            partial(update_revenue, batch_df.filter(is_on_time)),
        )

    run_stream(
        feed, checkpoint, sink, every, appends_to=[on_time_table, quarantine_table]
    )
