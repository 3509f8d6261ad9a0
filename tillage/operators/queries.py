"""Cleaning results, gold tables and reports, computed directly from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillage.operators import aggregates, cleaning, reports, sketches
from tillage.operators.clusters import cluster_buyers
from tillage.operators.outliers import clip_outliers
from tillage.sources.raw import PURCHASES
from tillage.storage.lake import Lake


def enrich_valid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid purchases without deduplicating, for sources where identical rows are separate purchases."""
    return cleaning.enrich(
        cleaning.filter_valid_purchases(PURCHASES.read(spark, data_dir))
    )


def duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated purchases in the raw data with their occurrence counts."""
    return cleaning.find_duplicates(PURCHASES.read(spark, data_dir))


def near_duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases that deduplication misses because a label differs in case or padding."""
    return cleaning.find_near_duplicates(_load_silver(spark, data_dir))


def product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of purchase count, mean amount, revenue and distinct buyer ages per category."""
    return _round_trip_gold(
        "product_analytics", aggregates.product_analytics(_load_silver(spark, data_dir))
    )


def customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of purchase count, mean amount and revenue per age group and income band."""
    return _round_trip_gold(
        "customer_analytics",
        aggregates.customer_analytics(_load_silver(spark, data_dir)),
    )


def time_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of purchase count, revenue and mean amount per month."""
    return _round_trip_gold(
        "time_analytics", aggregates.time_analytics(_load_silver(spark, data_dir))
    )


def age_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of mean income, mean purchase amount and row count per age group."""
    return _round_trip_gold(
        "age_statistics",
        aggregates.buyer_statistics(_load_silver(spark, data_dir), "age_group"),
    )


def education_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of mean income, mean purchase amount and row count per education level."""
    return _round_trip_gold(
        "education_statistics",
        aggregates.buyer_statistics(_load_silver(spark, data_dir), "education"),
    )


def gold_aggregates_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product, customer and time aggregates as one DataFrame, computed in a single scan."""
    return aggregates.combined_analytics(_load_silver(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase count and revenue by category, age group, income band and year, with all subtotals."""
    return aggregates.revenue_cube(_load_silver(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category with prior-month, prior-year and year-to-date figures."""
    return reports.monthly_trend(_load_finite_silver(spark, data_dir))


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with rolling 7-day and 28-day totals, to compare sale days with the baseline."""
    return reports.daily_rolling(_load_finite_silver(spark, data_dir))


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category mix of each age and income segment, compared with all buyers."""
    return reports.segment_mix(_load_finite_silver(spark, data_dir))


def top_monthly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest purchases per category and month, to help explain revenue spikes."""
    return reports.top_purchases(_load_finite_with_duplicates(spark, data_dir))


def buyer_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise spending per combination of age, income and education, a proxy for customer identity."""
    return reports.buyer_profiles(_load_finite_silver(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each monthly cohort of buyer profiles in each later month."""
    return reports.cohort_retention(_load_finite_with_duplicates(spark, data_dir))


def approx_distinct_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer ages per category. Sketches ignore duplicates, so no deduplication shuffle is needed."""
    return sketches.approximate_ages(
        cleaning.filter_valid_purchases(PURCHASES.read(spark, data_dir))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category by month, year and all time from stored monthly sketches."""
    sketches_df = sketches.monthly_buyer_sketches(_load_finite_silver(spark, data_dir))
    return sketches.distinct_buyers(
        _round_trip_gold("monthly_buyer_sketches", sketches_df)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quartiles and tail quantiles per category and income band, which means alone do not show."""
    return sketches.amount_quantiles(_load_finite_silver(spark, data_dir))


def frequent_buyer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer profiles that account for at least 0.1% of raw rows, which may indicate form defaults."""
    return sketches.frequent_profiles(PURCHASES.read(spark, data_dir))


def amount_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's range of amounts after removing outliers that pass the fixed validation rules."""
    return clip_outliers(_load_finite_silver(spark, data_dir))


def demographic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster purchases into four age and income segments and summarise their spending."""
    return cluster_buyers(_load_finite_silver(spark, data_dir))


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(PURCHASES.read(spark, data_dir))


def _load_finite_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_finite(PURCHASES.read(spark, data_dir))


def _load_finite_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_purchases(
        cleaning.filter_finite_purchases(PURCHASES.read(spark, data_dir))
    )


def _round_trip_gold(table_name: str, df: DataFrame) -> DataFrame:
    """Write `df` to a gold table in a scratch lake and read it back."""
    table = Lake.scratch(df.sparkSession).gold(table_name)
    return table.read(table.overwrite(df))
