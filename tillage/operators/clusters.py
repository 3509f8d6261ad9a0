"""K-means buyer segmentation on age and income, as an alternative to the fixed bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions.values import weighted_mean
from tillage.operators.aggregates import aggregate_totals
from tillage.storage.scratch import stage

Point = tuple[float, float]

# Every combination of low/high age and low/high income, one standard deviation from the mean.
INITIAL_CENTROIDS: tuple[Point, ...] = (
    (-1.0, -1.0),
    (-1.0, 1.0),
    (1.0, -1.0),
    (1.0, 1.0),
)

_AXES = ("x", "y")


def cluster_buyers(
    silver: DataFrame,
    centroids: Sequence[Point] = INITIAL_CENTROIDS,
    max_iterations: int = 10,
) -> DataFrame:
    """Run k-means on standardised age and log income, and return each cluster's purchase count and means.

    Fixed initial centroids keep cluster numbers comparable between runs, but MLlib's k-means does not
    accept them. Purchases are read once and aggregated to one weighted point per age and income; each
    iteration scans those points and collects one row per cluster.
    """
    buyers_df = stage(aggregate_totals(silver, ("age", "income")))
    points_df = _standardise(
        buyers_df.withColumns({"x": F.col("age").cast("double"), "y": F.log("income")})
    )
    axis_means = [_mean(axis) for axis in _AXES]

    centroids = list(centroids)
    for _ in range(max_iterations - 1):
        updated = {
            cluster: (x, y)
            for cluster, x, y in points_df.groupBy(_nearest_centroid(centroids))
            .agg(*axis_means)
            .collect()
        }
        if all(
            centroids[cluster - 1] == centroid for cluster, centroid in updated.items()
        ):
            break
        centroids = [
            updated.get(cluster, centroid)
            for cluster, centroid in enumerate(centroids, 1)
        ]

    return points_df.groupBy(_nearest_centroid(centroids)).agg(
        F.sum("total_purchases").alias("total_purchases"),
        _mean("age").alias("avg_age"),
        _mean("income").alias("avg_income"),
        (F.sum("total_revenue") / F.sum("total_purchases")).alias(
            "avg_purchase_amount"
        ),
    )


def _standardise(points_df: DataFrame) -> DataFrame:
    """Convert each axis to z-scores using the population standard deviation. A constant axis becomes 0."""
    means = points_df.agg(*map(_mean, _AXES)).first()
    centred_df = points_df.withColumns(
        {axis: F.col(axis) - (mean or 0.0) for axis, mean in zip(_AXES, means)}
    )
    squared_df = centred_df.withColumns(
        {f"{axis}_squared": F.col(axis) * F.col(axis) for axis in _AXES}
    )
    stddev_exprs = (
        F.when(F.min(axis) < F.max(axis), F.sqrt(_mean(f"{axis}_squared")))
        for axis in _AXES
    )
    stddevs = zip(_AXES, squared_df.agg(*stddev_exprs).first())
    return centred_df.withColumns(
        {
            axis: F.col(axis) / stddev if stddev else F.lit(0.0)
            for axis, stddev in stddevs
        }
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the nearest centroid. Ties resolve to the lowest index."""
    squared_distance_exprs = (
        f"(x - {x}D) * (x - {x}D) + (y - {y}D) * (y - {y}D)" for x, y in centroids
    )
    distances = F.array(*map(F.expr, squared_distance_exprs))
    return (
        F.array_position(distances, F.array_min(distances))
        .cast("int")
        .alias("cluster_no")
    )


def _mean(name: str) -> Column:
    return weighted_mean(name, "total_purchases")
