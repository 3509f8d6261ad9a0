"""Predict amounts for requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillage.ml.models import AmountModel
from tillage.ml.scoring import score
from tillage.storage.lake import Lake
from tillage.storage.table import Progress, Table
from tillage.streaming.runner import append_once, run_stream


def get_live_predictions_table(lake: Lake) -> Table:
    """Return the table holding the status and predicted amount of each streamed request."""
    return lake.table("ml/live_predictions")


def score_stream(
    lake: Lake, requests_df: DataFrame, model: AmountModel, every: str | None = None
) -> None:
    """Score requests with the batch scoring logic and append the results to the live predictions table."""
    table = get_live_predictions_table(lake)

    def sink(batch_df: DataFrame, progress: Progress) -> None:
        append_once(table, score(batch_df, model), progress)

    run_stream(
        requests_df,
        lake.checkpoint("live_predictions"),
        sink,
        every,
        appends_to=[table],
    )
