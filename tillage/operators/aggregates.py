"""Gold aggregates over silver rows.

Each is computed in two steps: additive partial aggregates, then a `*_from` function that derives the final
columns. This lets a job process new rows incrementally and lets several tables share one scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions.bands import MONTH_COLUMNS, SEGMENT_COLUMNS
from tillage.functions.values import finite_or_null
from tillage.session import union_by_name

# Grouping keys for the three analytics tables.
ANALYTICS_KEYS = {
    "product_analytics": ("product_category",),
    "customer_analytics": SEGMENT_COLUMNS,
    "time_analytics": MONTH_COLUMNS,
}
# Grouping keys for the two statistics tables.
STATISTICS_KEYS = {"age_statistics": "age_group", "education_statistics": "education"}
# This grain rolls up to every gold table except the monthly one. Ages and bands are low-cardinality, so it stays small.
BUYER_KEYS = ("product_category", "education", "age", *SEGMENT_COLUMNS)
CUBE_DIMENSIONS = ("product_category", "age_group", "income_category", "purchase_year")

_ALL_KEYS = tuple(key for keys in ANALYTICS_KEYS.values() for key in keys)
_STACKED_COLUMNS = ("table_name", *_ALL_KEYS, "total_purchases", "revenue")


def aggregate_totals(
    silver: DataFrame, keys: Sequence[str], revenue_column: str = "total_revenue"
) -> DataFrame:
    """Return the purchase count and total amount per group."""
    return silver.groupBy(*keys).agg(
        F.count("*").alias("total_purchases"),
        F.sum("purchase_amount").alias(revenue_column),
    )


def buyer_totals(silver: DataFrame, keys: Sequence[str] = BUYER_KEYS) -> DataFrame:
    """Return `aggregate_totals` plus the sum and count of each group's finite incomes and amounts."""
    return silver.groupBy(*keys).agg(*_buyer_sums())


def buyer_and_month_totals(silver: DataFrame) -> DataFrame:
    """Compute `buyer_totals` and the same aggregates per calendar month (flagged `by_month`) in one scan."""
    grouped = silver.groupingSets(
        [list(BUYER_KEYS), list(MONTH_COLUMNS)], *BUYER_KEYS, *MONTH_COLUMNS
    )
    return grouped.agg(
        (F.grouping(MONTH_COLUMNS[0]) == 0).alias("by_month"), *_buyer_sums()
    )


def product_analytics(silver: DataFrame) -> DataFrame:
    """Return the purchase count, mean amount, revenue and customer count per category.

    There is no customer id, so `unique_customers` counts distinct ages. Silver has at most 83 of
    them, which makes the exact count as cheap as a sketch.
    """
    return product_analytics_from(aggregate_totals(silver, ("product_category", "age")))


def product_analytics_from(sums: DataFrame) -> DataFrame:
    """Derive `product_analytics` from totals whose grouping keys include category and age."""
    totals_df = sums.groupBy("product_category").agg(
        *_sums(), F.count_distinct("age").alias("unique_customers")
    )
    return totals_df.select(
        "product_category",
        "total_purchases",
        _mean_amount(),
        "total_revenue",
        "unique_customers",
    )


def customer_analytics(silver: DataFrame) -> DataFrame:
    """Return the purchase count, mean amount and revenue per age group and income band."""
    return customer_analytics_from(aggregate_totals(silver, SEGMENT_COLUMNS))


def customer_analytics_from(sums: DataFrame) -> DataFrame:
    """Derive `customer_analytics` from totals whose grouping keys include age group and income band."""
    totals_df = sums.groupBy(*SEGMENT_COLUMNS).agg(*_sums())
    return totals_df.select(
        *SEGMENT_COLUMNS, "total_purchases", _mean_amount(), "total_revenue"
    )


def time_analytics(silver: DataFrame) -> DataFrame:
    """Return the purchase count, revenue and mean amount per calendar month. Null dates form one group."""
    return time_analytics_from(month_totals(silver))


def month_totals(silver: DataFrame) -> DataFrame:
    """Return the purchase count and revenue per calendar month."""
    return aggregate_totals(silver, MONTH_COLUMNS, "monthly_revenue")


def time_analytics_from(by_month: DataFrame) -> DataFrame:
    """Derive `time_analytics` from `month_totals`."""
    return by_month.select("*", _mean_amount("monthly_revenue"))


def buyer_statistics(silver: DataFrame, key: str) -> DataFrame:
    """Return the mean income, mean purchase amount and row count per `key`. Means exclude NaN and infinity."""
    return buyer_statistics_from(buyer_totals(silver, [key]), key)


def buyer_statistics_from(sums: DataFrame, key: str) -> DataFrame:
    """Derive `buyer_statistics` from `buyer_totals` whose grouping keys include `key`."""
    return sums.groupBy(key).agg(
        F.try_divide(F.sum("finite_income_sum"), F.sum("finite_incomes")).alias(
            "avg_income"
        ),
        F.try_divide(F.sum("finite_amount_sum"), F.sum("finite_amounts")).alias(
            "avg_purchase"
        ),
        F.sum("total_purchases").alias("customer_count"),
    )


def label_counts(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the `row_count` per `column_name` and `label` in one scan.

    `by` adds grouping columns, and `weight` names an optional column of row weights.
    """
    row_weight = (F.col(weight) if weight else F.lit(1)).alias("_copies")
    labels_df = rows.select(*by, *columns, row_weight).unpivot(
        [*by, "_copies"], list(columns), "column_name", "label"
    )
    return labels_df.groupBy(*by, "column_name", "label").agg(
        F.sum("_copies").alias("row_count")
    )


def union_analytics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three analytics tables, filling missing columns with null."""
    renames = {"total_revenue": "revenue", "monthly_revenue": "revenue"}
    tagged_dfs = (
        df.withColumnsRenamed(renames).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    return union_by_name(tagged_dfs).select(
        *_STACKED_COLUMNS, "avg_purchase_amount", "unique_customers"
    )


def combined_analytics(silver: DataFrame) -> DataFrame:
    """Aggregate all three analytics tables in one scan of silver, with a distinct age count per group."""
    table_name = F.coalesce(
        *(
            F.when(F.grouping(keys[0]) == 0, name)
            for name, keys in ANALYTICS_KEYS.items()
        )
    )
    by_age_df = silver.groupingSets(
        [[*keys, "age"] for keys in ANALYTICS_KEYS.values()], *_ALL_KEYS, "age"
    ).agg(
        table_name.alias("table_name"),
        F.count("*").alias("total_purchases"),
        F.sum("purchase_amount").alias("revenue"),
    )
    totals_df = by_age_df.groupBy("table_name", *_ALL_KEYS).agg(
        *_sums("revenue"), F.count("age").alias("distinct_ages")
    )
    return totals_df.select(*_STACKED_COLUMNS, _mean_amount("revenue"), "distinct_ages")


def revenue_cube(
    silver: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Return totals for every subset of `dimensions`.

    `rollup_level` is a bitmask of the rolled-up dimensions, with the first as the most significant bit. It
    distinguishes a subtotal from a null label. Rows are pre-aggregated to the finest grain before cubing.
    """
    level = F.grouping_id().cast("int").alias("rollup_level")
    cube_df = (
        aggregate_totals(silver, dimensions).cube(*dimensions).agg(level, *_sums())
    )
    return cube_df.select(
        "rollup_level", *dimensions, "total_purchases", "total_revenue"
    )


def _buyer_sums() -> list[Column]:
    income = finite_or_null("income")
    amount = finite_or_null("purchase_amount")
    return [
        F.count("*").alias("total_purchases"),
        F.sum("purchase_amount").alias("total_revenue"),
        F.sum(income).alias("finite_income_sum"),
        F.count(income).alias("finite_incomes"),
        F.sum(amount).alias("finite_amount_sum"),
        F.count(amount).alias("finite_amounts"),
    ]


def _sums(revenue_column: str = "total_revenue") -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_purchases", revenue_column)]


def _mean_amount(revenue_column: str = "total_revenue") -> Column:
    return (F.col(revenue_column) / F.col("total_purchases")).alias(
        "avg_purchase_amount"
    )
