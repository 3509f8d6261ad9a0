"""Approximate aggregations using bounded-size sketches: distinct buyers, quantiles and frequent profiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.functions.bands import MONTH_COLUMNS
from tillage.schemas import PROFILE_COLUMNS

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14

# Frequent-item sketches from the scan tasks are merged into this many groups before the final merge.
_MERGE_GROUPS = 256

PERCENTILES = (25, 50, 75, 90, 99)


def approximate_ages(silver_df: DataFrame, relative_error: float = 0.05) -> DataFrame:
    """Estimate the number of distinct buyer ages per category with HyperLogLog++."""
    distinct_ages = F.approx_count_distinct("age", relative_error)
    return silver_df.groupBy("product_category").agg(
        distinct_ages.alias("unique_customers")
    )


def monthly_buyer_sketches(silver_df: DataFrame) -> DataFrame:
    """Return the purchase count and a mergeable HyperLogLog sketch of buyer profiles per category and month."""
    buyer_sketch = F.hll_sketch_agg(F.xxhash64(*PROFILE_COLUMNS), _REGISTER_BITS)
    dated_df = silver_df.filter(F.col("purchase_date").isNotNull())
    return dated_df.groupBy("product_category", *MONTH_COLUMNS).agg(
        F.count("*").alias("total_purchases"), buyer_sketch.alias("buyer_sketch")
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into distinct buyers per category by month, year (null month) and all time (null year)."""
    keys = ["product_category", *MONTH_COLUMNS]
    return sketches.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("total_purchases").alias("total_purchases"),
        F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("approx_buyers"),
    )


def amount_quantiles(
    silver_df: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 4000
) -> DataFrame:
    """Estimate amount `percentiles` per category and income band, with a rank error of at most rows/`accuracy`."""
    keys = ("product_category", "income_category")
    amounts = F.percentile_approx(
        "purchase_amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    summary = silver_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), amounts.alias("approx_amount")
    )
    pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("percent_level"), "approx_amount"
    )
    quantiles = summary.select(*keys, "row_count", F.inline(pairs))
    return quantiles.select(*keys, "percent_level", "row_count", "approx_amount")


def frequent_profiles(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find buyer profiles that account for at least `min_share` of the rows, such as a form's default values.

    A frequent-items sketch produces a bounded candidate set with no false negatives. A second
    scan counts only those candidates, so the shuffle does not grow with profile cardinality.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.00001 and 1")
    # The sketch overcounts by less than 3 * rows / max_items_tracked, here under half the threshold. Any profile
    # that outranks a frequent one must therefore reach half the threshold, which at most `top_k` profiles can.
    top_k = math.ceil(2 / min_share)
    max_items_tracked = 3 * top_k
    profiles = df.select(*PROFILE_COLUMNS, F.xxhash64(*PROFILE_COLUMNS).alias("item"))
    partial_sketches = profiles.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("all_rows"),
    )
    # Group by a constant because Spark cannot combine sketches in a task that has none.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("all_rows").alias("all_rows"),
    )
    is_frequent = F.col("count") / F.col("all_rows") >= min_share
    estimates = merged_sketch.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "all_rows"
    )
    candidates = F.broadcast(estimates.filter(is_frequent).drop("count"))
    profile_counts = (
        profiles.join(candidates, "item").groupBy(*PROFILE_COLUMNS, "all_rows").count()
    )
    return profile_counts.filter(is_frequent).select(
        *PROFILE_COLUMNS, F.col("count").alias("approx_rows")
    )
