"""Update bronze, silver and gold from a stream of feed records. Late records are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillage.operators.aggregates import ANALYTICS_KEYS
from tillage.plans.bronze import ingest_feed_records
from tillage.plans.gold import update_gold
from tillage.plans.refresh import refresh_incrementally
from tillage.plans.silver import merge_into_silver
from tillage.storage.lake import Lake
from tillage.storage.table import Progress
from tillage.streaming.runner import run_stream


def update_all_layers(lake: Lake, feed: DataFrame, every: str | None = None) -> None:
    """Process each micro-batch through bronze, silver and gold, using the same logic as a batch load."""

    def sink(batch_df: DataFrame, _: Progress) -> None:
        refresh_incrementally(lake, batch_df)

    tables = [lake.feed_records, lake.bronze, lake.silver]
    run_stream(feed, lake.checkpoint("all_layers"), sink, every, appends_to=tables)


def ingest_records(lake: Lake, feed: DataFrame, every: str | None = None) -> None:
    """Ingest records into `feed_records`, deduplicating redeliveries however late they arrive."""

    def sink(batch_df: DataFrame, _: Progress) -> None:
        ingest_feed_records(lake, batch_df)

    run_stream(
        feed,
        lake.checkpoint("feed_records"),
        sink,
        every,
        appends_to=[lake.feed_records],
    )


def clean_into_silver(lake: Lake, feed: DataFrame, every: str | None = None) -> None:
    """Append each valid purchase to silver exactly once, using the same rules as the batch job."""

    def sink(batch_df: DataFrame, _: Progress) -> None:
        merge_into_silver(lake, batch_df)

    run_stream(feed, lake.checkpoint("silver"), sink, every, appends_to=[lake.silver])


def clean_into_gold(lake: Lake, feed: DataFrame, every: str | None = None) -> None:
    """Merge each micro-batch into silver, then update the three analytics tables with the new silver rows."""

    def sink(batch_df: DataFrame, _: Progress) -> None:
        merge_into_silver(lake, batch_df)
        update_gold(lake, ANALYTICS_KEYS)

    run_stream(feed, lake.checkpoint("gold"), sink, every, appends_to=[lake.silver])
