"""Data quality suites for the bronze, silver and gold layers, and a combined report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillage.functions.bands import MONTH_COLUMNS, SEGMENT_COLUMNS
from tillage.functions.rules import FIRST_YEAR, LAST_YEAR
from tillage.operators.aggregates import STATISTICS_KEYS
from tillage.quality import checks
from tillage.schemas import PURCHASE, PURCHASE_COLUMNS
from tillage.session import union_by_name
from tillage.storage.lake import Lake
from tillage.storage.table import Table

LAYERS = ("bronze", "silver", "gold")

# Minimum row count for the bronze and silver tables.
MIN_ROWS = 100000

# Non-key columns of a gold statistics table.
STATISTICS_MEASURES = ("avg_income", "avg_purchase", "customer_count")


def check_bronze(lake: Lake, min_rows: int = MIN_ROWS) -> DataFrame:
    """Run `bronze_suite` on the lake's bronze table."""
    return bronze_suite(_read_or_empty(lake.bronze), min_rows)


def bronze_suite(rows: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Check that bronze has at least `min_rows` rows, exactly the declared columns and types, and no nulls."""
    suite = [
        checks.row_count(min_rows),
        checks.column_set(PURCHASE_COLUMNS),
        *_purchase_type_checks(),
        *map(checks.no_nulls, PURCHASE_COLUMNS),
    ]
    return checks.run_checks(rows, suite)


def check_silver(lake: Lake, min_rows: int = MIN_ROWS) -> DataFrame:
    """Run `silver_suite` on the lake's silver table."""
    return silver_suite(_read_or_empty(lake.silver), min_rows)


def silver_suite(rows: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Check that silver has at least `min_rows` rows, the declared types, no nulls, and purchase years in range."""
    columns = dict.fromkeys(
        [*PURCHASE_COLUMNS, *MONTH_COLUMNS, *SEGMENT_COLUMNS, *rows.columns]
    )
    suite = [
        checks.row_count(min_rows),
        *_purchase_type_checks(),
        *map(checks.no_nulls, columns),
        *checks.expect_years_within("purchase_date", FIRST_YEAR, LAST_YEAR),
    ]
    return checks.run_checks(rows, suite)


def check_gold(lake: Lake) -> DataFrame:
    """Check that the age and education statistics tables are non-empty and have exactly the expected columns."""
    results = []
    for name, key in STATISTICS_KEYS.items():
        suite = [checks.row_count(1), checks.column_set([key, *STATISTICS_MEASURES])]
        result_df = checks.run_checks(_read_or_empty(lake.gold(name)), suite)
        results.append(
            result_df.select(
                F.lit(name).alias("table_name"), "check_name", "observed", "passed"
            )
        )
    return union_by_name(results)


def check_all(lake: Lake, min_rows: int = MIN_ROWS) -> DataFrame:
    """Run all three suites and union their results, adding a `layer` column."""
    results = (
        check_bronze(lake, min_rows),
        check_silver(lake, min_rows),
        check_gold(lake),
    )
    return union_by_name(
        df.select(F.lit(layer).alias("layer"), "*")
        for layer, df in zip(LAYERS, results)
    )


def summarise_checks_by_layer(results_df: DataFrame) -> DataFrame:
    """Count total and failed checks per layer. `first_failure` flags the most upstream failing layer."""
    summary_df = results_df.groupBy("layer").agg(
        F.count("*").cast("int").alias("checks"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_checks"),
        F.bool_and("passed").alias("passed"),
    )
    layer_window = Window.orderBy(F.array_position(F.lit(list(LAYERS)), F.col("layer")))
    cumulative_failures = F.count_if(~F.col("passed")).over(layer_window)
    return summary_df.withColumn(
        "first_failure", ~F.col("passed") & (cumulative_failures == 1)
    )


def _purchase_type_checks() -> list[checks.Check]:
    return [
        checks.column_type(field.name, field.dataType.simpleString())
        for field in PURCHASE
    ]


def _read_or_empty(table: Table) -> DataFrame:
    """Read the table. If it was never written, return a DataFrame with no rows or columns so its checks fail."""
    version = table.versions.latest()
    return table.read(version) if version else table.spark.range(0).drop("id")
