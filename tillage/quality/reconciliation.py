"""Monthly row count reconciliation to detect data loss between bronze and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.functions.bands import MONTH_COLUMNS, year_month_columns
from tillage.functions.rules import rule_violation_flags
from tillage.operators.cleaning import count_copies
from tillage.operators.running_totals import sum_by_keys
from tillage.session import union_by_name


def reconcile(
    bronze_df: DataFrame, silver_df: DataFrame, time_analytics_df: DataFrame
) -> DataFrame:
    """Reconcile each month's bronze row count with its duplicate, invalid, silver and gold counts.

    An invalid row is attributed to the first rule it violates. Each layer is counted independently, so
    `balanced` is false for a month with missing or extra rows in any one layer.
    """
    violation_flags = rule_violation_flags()
    first_violation = F.coalesce(
        *(F.when(flag, name) for name, flag in violation_flags.items())
    )
    distinct_df = count_copies(bronze_df).withColumns(year_month_columns())
    bronze_counts_df = distinct_df.groupBy(*MONTH_COLUMNS).agg(
        F.sum("copies").alias("bronze_rows"),
        F.sum(F.col("copies") - 1).alias("duplicate_rows"),
        *(
            F.count_if(first_violation == name).alias(f"{name}_rows")
            for name in violation_flags
        ),
    )
    silver_counts_df = silver_df.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("silver_rows")
    )
    gold_counts_df = time_analytics_df.select(
        *MONTH_COLUMNS, F.col("total_purchases").alias("gold_purchases")
    )

    layer_counts_df = union_by_name(
        [bronze_counts_df, silver_counts_df, gold_counts_df]
    )
    count_columns = [
        name for name in layer_counts_df.columns if name not in MONTH_COLUMNS
    ]
    monthly_counts_df = sum_by_keys(layer_counts_df, MONTH_COLUMNS).fillna(
        0, count_columns
    )
    accounted_rows = sum(
        (F.col(f"{name}_rows") for name in ("duplicate", *violation_flags)),
        F.col("silver_rows"),
    )
    is_balanced = (accounted_rows == F.col("bronze_rows")) & (
        F.col("gold_purchases") == F.col("silver_rows")
    )
    return monthly_counts_df.withColumn("balanced", is_balanced)
