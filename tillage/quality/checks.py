"""Data quality expectations, all evaluated in a single table scan."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillage.functions.values import quote_identifier, sql_string_literal

WHOLE_TABLE = "*"

Measure = Callable[[StructType], str | int]


@dataclass(frozen=True)
class Check:
    """A metric and the inclusive bounds it must satisfy.

    `measure` takes the table's actual schema and returns a SQL aggregate expression, or a constant
    if the metric depends only on the schema. The check fails if the observed value is null.
    """

    name: str
    column: str
    measure: Measure
    at_least: int | None = None
    at_most: int | None = None


def row_count(at_least: int) -> Check:
    """Expect the table to have at least the given number of rows."""
    return Check("row_count", WHOLE_TABLE, lambda _: "count(*)", at_least=at_least)


def column_set(names: Iterable[str]) -> Check:
    """Expect exactly these columns, in any order. The observed value counts missing and unexpected columns."""
    expected = set(names)
    return Check(
        "column_set",
        WHOLE_TABLE,
        lambda schema: len(expected ^ set(schema.names)),
        at_most=0,
    )


def column_type(name: str, sql_type: str) -> Check:
    """Expect the column to have the given SQL type. The observed value is 0 on a match and 1 otherwise."""
    return Check(
        "column_type",
        name,
        lambda schema: int(not _has_column(schema, name, sql_type)),
        at_most=0,
    )


def no_nulls(name: str) -> Check:
    """Expect the column to contain no nulls."""
    return Check(
        "null_count",
        name,
        _measure_if_present(name, f"count_if({quote_identifier(name)} IS NULL)"),
        at_most=0,
    )


def expect_years_within(name: str, min_year: int, max_year: int) -> list[Check]:
    """Expect the column's dates to fall in an inclusive year range. Both checks fail if it contains no dates."""
    return [
        Check(
            "min_year",
            name,
            _measure_if_present(name, f"year(min({quote_identifier(name)}))", "date"),
            at_least=min_year,
        ),
        Check(
            "max_year",
            name,
            _measure_if_present(name, f"year(max({quote_identifier(name)}))", "date"),
            at_most=max_year,
        ),
    ]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its `observed` value and `passed` flag. All checks run even if some fail."""
    metric_exprs = (
        F.expr(f"bigint({check.measure(df.schema)}) AS _{i}")
        for i, check in enumerate(checks)
    )
    results_sql = ", ".join(
        _check_result_sql(check, f"_{i}") for i, check in enumerate(checks)
    )
    return df.agg(*metric_exprs).selectExpr(f"inline(array({results_sql}))")


def _has_column(schema: StructType, name: str, sql_type: str | None) -> bool:
    return name in schema.names and sql_type in (
        None,
        schema[name].dataType.simpleString(),
    )


def _measure_if_present(
    name: str, aggregate_sql: str, sql_type: str | None = None
) -> Measure:
    return lambda schema: (
        aggregate_sql if _has_column(schema, name, sql_type) else "NULL"
    )


def _check_result_sql(check: Check, observed_col: str) -> str:
    conditions = [f"{observed_col} IS NOT NULL"]
    if check.at_least is not None:
        conditions.append(f"{observed_col} >= {check.at_least}")
    if check.at_most is not None:
        conditions.append(f"{observed_col} <= {check.at_most}")
    metadata_sql = f"{sql_string_literal(check.name)} AS check_name, {sql_string_literal(check.column)} AS column_name"
    return f"struct({metadata_sql}, {observed_col} AS observed, {' AND '.join(conditions)} AS passed)"
