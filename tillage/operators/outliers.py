"""Find each category's typical range of amounts by iterative sigma clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.functions.values import is_finite
from tillage.session import create_local_df
from tillage.storage.scratch import broadcast_if_small, is_broadcastable, stage

# Keep amounts exactly on the threshold, even if floating-point rounding puts them slightly outside.
_TOLERANCE_FACTOR = 1 + 1e-12

# Moments lose too much precision when the pivot is more than this many standard deviations from the mean.
_MAX_PIVOT_DISTANCE = 30

# Amounts are scaled to stay below this value so that their squares do not overflow.
_MAX_UNITS = 1e100


def clip_outliers(
    silver: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Drop amounts more than `num_stddevs` from their category's mean until convergence or `max_iterations`.

    Purchases are read once and aggregated to counts per category and amount. A category's retained amounts always
    form one interval, so each iteration joins those counts with one row per unfinished category.
    """
    amount = F.col("purchase_amount").alias("amount")
    counts_df = stage(
        silver.groupBy("product_category", amount).agg(F.count("*").alias("purchases"))
    )

    mean = F.col("avg_amount")
    threshold = num_stddevs * _TOLERANCE_FACTOR * F.col("deviation")
    has_outliers = (F.col("min_amount") < mean - threshold) | (
        F.col("max_amount") > mean + threshold
    )
    # If a category's statistics are imprecise, keep its interval and recompute them with the mean as the pivot.
    is_pivot_too_far = F.abs(mean - F.col("pivot")) > _MAX_PIVOT_DISTANCE * F.col(
        "deviation"
    )
    is_imprecise = ~F.col("remeasured") & (is_pivot_too_far | ~is_finite("deviation"))
    has_variance = F.col("min_amount") < F.col("max_amount")
    is_unfinished = has_variance & (
        is_imprecise | (has_outliers & (F.col("rounds") < max_iterations))
    )
    upper_bound = F.least("max_amount", F.when(~is_imprecise, mean + threshold))
    next_interval = [
        F.col("product_category").alias("category"),
        "all_rows",
        (F.col("rounds") + (~is_imprecise).cast("int")).alias("rounds"),
        mean.alias("pivot"),
        is_imprecise.alias("remeasured"),
        F.greatest("min_amount", F.when(~is_imprecise, mean - threshold)).alias("low"),
        upper_bound.alias("high"),
        F.greatest(upper_bound / _MAX_UNITS, F.lit(1.0)).alias("unit"),
    ]
    join_condition = F.expr(
        "product_category <=> category AND amount BETWEEN low AND high"
    )

    initial_state = (
        "0 AS rounds",
        "bigint(NULL) AS all_rows",
        "0D AS pivot",
        "1D AS unit",
        "false AS remeasured",
    )
    stats_df = stage(_compute_category_stats(counts_df.selectExpr("*", *initial_state)))
    # Each iteration yields one row per category. With few categories, staging them would dominate the runtime.
    materialise = _materialise_locally if is_broadcastable(stats_df) else stage
    while not stats_df.filter(is_unfinished).isEmpty():
        clipped_df = counts_df.join(
            broadcast_if_small(stats_df.filter(is_unfinished).select(*next_interval)),
            join_condition,
        )
        stats_df = materialise(
            stats_df.filter(~is_unfinished).unionByName(
                _compute_category_stats(clipped_df)
            )
        )

    dropped_rows = (F.col("all_rows") - F.col("kept_rows")).alias("dropped_rows")
    return stats_df.select(
        "product_category",
        "rounds",
        "kept_rows",
        dropped_rows,
        "min_amount",
        "max_amount",
        "avg_amount",
    )


def _materialise_locally(rows: DataFrame) -> DataFrame:
    return create_local_df(rows.sparkSession, rows.collect(), rows.schema)


def _compute_category_stats(counts_df: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and population standard deviation per category, using moments about `pivot`."""
    group_columns = ("product_category", "rounds", "pivot", "unit", "remeasured")
    offset = "((amount - pivot) / unit)"
    aggregates = (
        "sum(purchases) AS kept_rows",
        "min(amount) AS min_amount",
        "max(amount) AS max_amount",
        "sum(purchases * (amount / unit)) / sum(purchases) AS mean",
        f"sum(purchases * {offset}) / sum(purchases) AS first_moment",
        f"sum(purchases * {offset} * {offset}) / sum(purchases) AS second_moment",
    )
    moments_df = counts_df.groupBy(*group_columns, "all_rows").agg(
        *map(F.expr, aggregates)
    )
    return moments_df.selectExpr(
        *group_columns,
        "coalesce(all_rows, kept_rows) AS all_rows",
        "kept_rows",
        "min_amount",
        "max_amount",
        "least(max_amount, greatest(min_amount, unit * mean)) AS avg_amount",
        "unit * sqrt(greatest(second_moment - first_moment * first_moment, 0D)) AS deviation",
    )
