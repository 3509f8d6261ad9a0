"""Drill-down reports for the gold totals: trends, segment mix, top purchases, buyer profiles and cohorts.

Window functions run over aggregates rather than individual purchases, so window partition size is bounded
by the number of dates or bands, regardless of how many purchases a category or day has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillage.functions.bands import MONTH_COLUMNS, SEGMENT_COLUMNS, year_month_columns
from tillage.operators.aggregates import aggregate_totals
from tillage.schemas import PROFILE_COLUMNS, PURCHASE_COLUMNS
from tillage.storage.scratch import broadcast_if_small, stage

_CATEGORY_MONTH = ("product_category", *MONTH_COLUMNS)

_BUCKETS_PER_RANK = 4


def monthly_trend(silver: DataFrame) -> DataFrame:
    """Return monthly revenue per category with prior-month, prior-year and year-to-date figures."""
    monthly_df = aggregate_totals(
        _drop_null_dates(silver), _CATEGORY_MONTH, "monthly_revenue"
    ).drop("total_purchases")
    month_window = Window.partitionBy("product_category").orderBy(
        F.col("purchase_year") * 12 + F.col("purchase_month")
    )
    ytd_window = Window.partitionBy("product_category", "purchase_year").orderBy(
        "purchase_month"
    )
    revenue = F.sum("monthly_revenue")
    return monthly_df.withColumns(
        {
            "previous_month_revenue": revenue.over(month_window.rangeBetween(-1, -1)),
            "previous_year_revenue": revenue.over(month_window.rangeBetween(-12, -12)),
            "year_to_date_revenue": revenue.over(ytd_window),
        }
    )


def daily_rolling(
    silver: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return daily revenue per category with a trailing total for each of `window_sizes`, in calendar days."""
    daily_df = aggregate_totals(
        _drop_null_dates(silver), ("product_category", "purchase_date"), "daily_revenue"
    )
    day_window = Window.partitionBy("product_category").orderBy(
        F.unix_date("purchase_date")
    )
    return daily_df.withColumns(
        {
            f"revenue_{size}d": F.sum("daily_revenue").over(
                day_window.rangeBetween(1 - size, 0)
            )
            for size in window_sizes
        }
    )


def segment_mix(silver: DataFrame) -> DataFrame:
    """Return each category's share of segment revenue and its purchase-share lift relative to all buyers."""
    totals_df = aggregate_totals(silver, (*SEGMENT_COLUMNS, "product_category"))
    # One row per pair of bands (at most twenty), so an unpartitioned window and a broadcast are both safe.
    segments_df = (
        totals_df.groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.sum("total_purchases").alias("segment_purchases"),
            F.sum("total_revenue").alias("segment_revenue"),
        )
        .withColumn(
            "all_purchases", F.sum("segment_purchases").over(Window.partitionBy())
        )
    )
    category_purchases = F.sum("total_purchases").over(
        Window.partitionBy("product_category")
    )
    segment_share = F.col("total_purchases") / F.col("segment_purchases")
    return totals_df.join(F.broadcast(segments_df), list(SEGMENT_COLUMNS)).select(
        *SEGMENT_COLUMNS,
        "product_category",
        "total_purchases",
        F.try_divide("total_revenue", "segment_revenue").alias("revenue_share"),
        (segment_share / (category_purchases / F.col("all_purchases"))).alias("lift"),
    )


def top_purchases(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest distinct purchases per category and month. Ties share a rank and are all kept.

    `purchases` must be valid but may contain duplicates. A first pass finds a threshold per group that at least
    `top_n` distinct amounts reach; only the few purchases at or above it are shuffled for deduplication.
    Ranks are computed from counts per amount, so even a very large tie is never sent to a single task.
    """
    if top_n < 1:
        raise ValueError("top must be at least 1")
    dated_df = _drop_null_dates(purchases).withColumns(year_month_columns())
    amount_keys = (*_CATEGORY_MONTH, "purchase_amount")
    amount_window = Window.partitionBy(*_CATEGORY_MONTH).orderBy(
        F.desc("purchase_amount")
    )

    # Hash amounts into a fixed number of buckets. The bucket maxima are distinct and all occur in the data.
    bucket = F.pmod(F.xxhash64("purchase_amount"), _BUCKETS_PER_RANK * top_n)
    bucket_max_df = dated_df.groupBy(*_CATEGORY_MONTH, bucket).agg(
        F.max("purchase_amount").alias("purchase_amount")
    )
    marked_df = bucket_max_df.withColumn(
        "floor",
        F.when(F.row_number().over(amount_window) == top_n, F.col("purchase_amount")),
    )
    thresholds_df = stage(
        marked_df.filter(F.col("floor").isNotNull()).select(
            F.struct(*_CATEGORY_MONTH).alias("of"), "floor"
        )
    )
    joined_df = dated_df.join(
        broadcast_if_small(thresholds_df),
        F.struct(*_CATEGORY_MONTH) == F.col("of"),
        "left",
    )
    candidates_df = stage(
        joined_df.filter("floor IS NULL OR purchase_amount >= floor")
        .select(*dated_df.columns)
        .distinct()
    )

    rank = F.sum("count").over(amount_window) - F.col("count") + 1
    ranks_df = (
        candidates_df.groupBy(*amount_keys)
        .count()
        .withColumn("amount_rank", rank)
        .filter(F.col("amount_rank") <= top_n)
    )
    ranks_df = ranks_df.select(
        F.struct(*amount_keys).alias("price"), F.col("amount_rank").cast("int")
    )
    ranked_df = candidates_df.join(ranks_df, F.struct(*amount_keys) == F.col("price"))
    return ranked_df.select(*PURCHASE_COLUMNS, *MONTH_COLUMNS, "amount_rank")


def buyer_profiles(silver: DataFrame) -> DataFrame:
    """Return spending, first and last purchase dates, and the most purchased category per buyer profile."""
    by_category_df = silver.groupBy(*PROFILE_COLUMNS, "product_category").agg(
        F.count("*").alias("purchases"),
        F.sum("purchase_amount").alias("revenue"),
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
    )
    sort_key = F.when(
        F.col("product_category").isNotNull(),
        F.struct(-F.col("purchases"), "product_category"),
    )
    return by_category_df.groupBy(*PROFILE_COLUMNS).agg(
        F.sum("purchases").alias("total_purchases"),
        F.sum("revenue").alias("total_revenue"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("product_category").alias("categories"),
        F.min(sort_key)["product_category"].alias("top_category"),
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention of buyer profiles, grouped into cohorts by first purchase month.

    Every month up to the latest purchase in the dataset has a row, even if no buyers were active.
    Duplicates do not affect the result, so `purchases` only needs to be validated.
    """
    active_df = (
        _drop_null_dates(purchases)
        .select(*PROFILE_COLUMNS, F.trunc("purchase_date", "month").alias("month"))
        .distinct()
    )
    cohorts_df = active_df.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(*PROFILE_COLUMNS))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    counts_df = cohorts_df.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_buyers")
    )
    # One row per pair of months, so this unpartitioned window stays small regardless of purchase volume.
    last_month = F.max(F.add_months("cohort_month", "months_since")).over(
        Window.partitionBy()
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    max_months_since = F.months_between(last_month, "cohort_month").cast("int")
    # The first month's count is the cohort size. Extend each row to fill in the inactive months that follow it.
    fill_until = F.coalesce(
        F.lead("months_since").over(cohort_window) - 1, max_months_since
    )
    ranges_df = counts_df.withColumns(
        {
            "cohort_size": F.first("active_buyers").over(cohort_window),
            "until": fill_until,
        }
    )
    filled_df = ranges_df.withColumn(
        "month", F.explode(F.sequence("months_since", "until"))
    )
    active_buyers = F.when(
        F.col("month") == F.col("months_since"), F.col("active_buyers")
    ).otherwise(0)
    retention = (active_buyers / F.col("cohort_size")).alias("retention")
    return filled_df.select(
        "cohort_month",
        F.col("month").alias("months_since"),
        active_buyers.alias("active_buyers"),
        retention,
    )


def _drop_null_dates(df: DataFrame) -> DataFrame:
    return df.filter(F.col("purchase_date").isNotNull())
