"""Data drift between new and historical purchases, used to decide when to retrain the model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillage.operators.aggregates import label_counts
from tillage.storage.scratch import stage

_SIDES = ("history", "feed")

# Numeric values are compared in log-scale bins about 1% wide. The full double range needs under 71,000 bins.
_STEPS_PER_LOG_UNIT = 100


def label_drift(
    history_df: DataFrame, feed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each label's share of the history and the feed, with the total variation `distance` per column."""
    grouped_counts = label_counts(
        _union_history_and_feed(history_df, feed_df, columns), columns, by=["side"]
    ).groupBy("column_name", "label")
    count_exprs = (
        F.expr(f"sum(if(side = '{side}', row_count, 0)) AS {side}_rows")
        for side in _SIDES
    )
    counts_df = stage(grouped_counts.agg(*count_exprs))
    # Both broadcast DataFrames have only one row per compared column.
    totals_df = counts_df.groupBy("column_name").agg(
        *(F.sum(f"{side}_rows").alias(side) for side in _SIDES)
    )
    shares_df = counts_df.join(F.broadcast(totals_df), "column_name").select(
        *counts_df.columns,
        *(F.try_divide(f"{side}_rows", side).alias(f"{side}_share") for side in _SIDES),
    )
    share_diff = F.abs(F.col("history_share") - F.col("feed_share"))
    distances_df = shares_df.groupBy("column_name").agg(
        (F.sum(share_diff) / 2).alias("distance")
    )
    return shares_df.join(F.broadcast(distances_df), "column_name")


def numeric_drift(
    history_df: DataFrame, feed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the history and feed means and the distribution `distance` for finite, non-negative columns.

    The distance is a binned Kolmogorov-Smirnov statistic: the maximum absolute difference between the two
    empirical CDFs. Bin counts are aggregated before the shuffle, so raw values are never sorted.
    """
    values_df = _union_history_and_feed(history_df, feed_df, columns).unpivot(
        ["side"], list(columns), "column_name", "value"
    )
    bin_index = F.floor(F.log1p("value") * _STEPS_PER_LOG_UNIT).alias("step")
    histogram_df = values_df.groupBy("column_name", bin_index).agg(
        *(F.expr(f"count_if(side = '{side}') AS {side}_rows") for side in _SIDES),
        *(
            F.expr(f"sum(value) FILTER (WHERE side = '{side}') AS {side}_sum")
            for side in _SIDES
        ),
    )
    window = Window.partitionBy("column_name")
    count_exprs = (F.sum(f"{side}_rows") for side in _SIDES)
    history_cdf, feed_cdf = (
        F.try_divide(count.over(window.orderBy("step")), count.over(window))
        for count in count_exprs
    )
    cdf_diffs_df = histogram_df.withColumn("gap", F.abs(history_cdf - feed_cdf))
    return cdf_diffs_df.groupBy("column_name").agg(
        *(F.sum(f"{side}_rows").alias(f"{side}_rows") for side in _SIDES),
        *(
            F.try_divide(F.sum(f"{side}_sum"), F.sum(f"{side}_rows")).alias(
                f"{side}_mean"
            )
            for side in _SIDES
        ),
        F.max("gap").alias("distance"),
    )


def _union_history_and_feed(
    history_df: DataFrame, feed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    tagged_history_df, tagged_feed_df = (
        df.select(*columns, F.lit(side).alias("side"))
        for side, df in zip(_SIDES, (history_df, feed_df))
    )
    return tagged_history_df.union(tagged_feed_df)
