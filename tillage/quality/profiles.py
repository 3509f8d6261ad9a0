"""Data profiling for raw purchases: column statistics, undeclared labels and invalid values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, StructField

from tillage.functions.rules import VALIDITY_RULES, columns_are_valid
from tillage.functions.values import finite_or_null, is_finite, normalize_label
from tillage.operators.aggregates import label_counts
from tillage.schemas import DECLARED_LABELS
from tillage.session import create_local_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and ranges for numeric, date and string columns in one scan.

    Value counts are aggregated before the shuffle, and all metrics are derived from those counts.
    """
    unpivoted_df = df.select(F.inline(F.array(*map(_cell, df.schema))))
    value_counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    # Add a zero-count null row per column so every column is profiled even if the table is empty.
    placeholders_df = create_local_df(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, count bigint",
    )

    weight = F.col("count")
    finite_value = finite_or_null("number")
    is_null = F.col("number").isNull() & F.col("day").isNull() & F.col("text").isNull()
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    is_numeric = F.col("column_name").isin(numeric_columns)
    return (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(weight).alias("row_count"),
            F.sum(F.when(is_null, weight).otherwise(0)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.when(
                is_numeric, F.sum(F.when(~is_finite("number"), weight).otherwise(0))
            ).alias("nonfinite_count"),
            F.min(finite_value).alias("min_number"),
            F.max(finite_value).alias("max_number"),
            (
                F.sum(finite_value * weight)
                / F.sum(F.when(finite_value.isNotNull(), weight))
            ).alias("mean_number"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def audit_labels(
    df: DataFrame, declared_labels: Mapping[str, Sequence[str]] = DECLARED_LABELS
) -> DataFrame:
    """Count each label and assign a `status`: missing, declared, variant (differs by case or padding) or unknown."""
    label = F.col("label")
    normalised = normalize_label("label")
    canonical_label = F.coalesce(
        *(
            F.when(
                (F.col("column_name") == name) & normalised.isin(*labels), normalised
            )
            for name, labels in declared_labels.items()
        )
    )
    status = (
        F.when(label.isNull() | (label == ""), "missing")
        .when(canonical_label == label, "declared")
        .when(canonical_label.isNotNull(), "variant")
        .otherwise("unknown")
    )
    return label_counts(df, list(declared_labels)).withColumns(
        {"status": status, "declared_label": canonical_label}
    )


def audit_rules(df: DataFrame) -> DataFrame:
    """Count the valid, missing and out-of-range rows per validity rule, and the rows that fail only that rule."""
    status_exprs = (
        F.when(columns_are_valid(name), "valid")
        .when(F.col(name).isNull(), "missing")
        .otherwise("out_of_range")
        .alias(name)
        for name in VALIDITY_RULES
    )
    violation_count = F.size(F.array_remove(F.array(*VALIDITY_RULES), "valid"))
    status_counts_df = (
        df.groupBy(*status_exprs).count().withColumn("faults", violation_count)
    )
    by_rule_df = status_counts_df.unpivot(
        ["count", "faults"], list(VALIDITY_RULES), "column_name", "verdict"
    )
    conditions = {
        f"{status}_rows": f"verdict = '{status}'"
        for status in ("valid", "missing", "out_of_range")
    }
    conditions["sole_cause_rows"] = "verdict <> 'valid' AND faults = 1"
    count_exprs = (
        F.expr(f"sum(if({condition}, count, 0)) AS {name}")
        for name, condition in conditions.items()
    )
    return by_rule_df.groupBy("column_name").agg(*count_exprs)


def _cell(field: StructField) -> Column:
    """Build a struct with the column's name and its value in the field matching its type. Other fields are null."""

    def cast_if_type(data_type: type[DataType], sql_type: str) -> Column:
        return (
            F.col(field.name) if isinstance(field.dataType, data_type) else F.lit(None)
        ).cast(sql_type)

    if not isinstance(field.dataType, (NumericType, DateType, StringType)):
        raise TypeError(
            f"cannot profile {field.name}, which is {field.dataType.simpleString()}"
        )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        cast_if_type(NumericType, "double").alias("number"),
        cast_if_type(DateType, "date").alias("day"),
        cast_if_type(StringType, "string").alias("text"),
    )
