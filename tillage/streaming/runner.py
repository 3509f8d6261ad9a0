"""Write a stream to tables with exactly-once semantics.

Duplicates can arrive at any time, so no watermark could safely evict streaming state, and Spark would
shuffle all copies of a row to one task for the state lookup. The streams are therefore stateless: each
micro-batch runs as a batch job that deduplicates its own rows and then checks them against the target table.

On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Merges are
idempotent. Any other write commits the batch ID with its data, and is skipped on replay.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillage.storage.table import Progress, Table
from tillage.storage.upkeep import maintain

log = logging.getLogger(__name__)

# Number of micro-batches between compaction and vacuum runs on the tables that a stream appends to.
UPKEEP_INTERVAL = 50

Sink = Callable[[DataFrame, Progress], None]


def run_stream(
    rows: DataFrame,
    checkpoint: str,
    sink: Sink,
    every: str | None = None,
    appends_to: Sequence[Table] = (),
) -> None:
    """Pass each micro-batch of `rows` to `sink`, propagating any failure.

    `every` is the trigger interval, such as "1 minute". If set, the query runs indefinitely.
    Otherwise it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(batch_df, {query_id: batch_id})
        log.info("delivered increment %d of %s", batch_id, checkpoint)
        if (batch_id + 1) % UPKEEP_INTERVAL == 0:
            for table in appends_to:
                maintain(table)

    writer = rows.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_once(table: Table, rows: DataFrame, progress: Progress) -> None:
    """Append a micro-batch idempotently, skipping it if already committed."""
    if not table.has_reached(progress):
        table.append(rows, progress)
