"""Schemas of the raw inputs and helpers for schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PURCHASE = (
    StructType()
    .add("age", IntegerType())
    .add("income", DoubleType())
    .add("education", StringType())
    .add("purchase_amount", DoubleType())
    .add("purchase_date", DateType())
    .add("product_category", StringType())
)

FEED = StructType(
    [
        StructField("record_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("arrived_at", TimestampNTZType()),
        *PURCHASE,
    ]
)

CSV_LINE = (
    StructType()
    .add("line_id", LongType())
    .add("file_name", StringType())
    .add("line_text", StringType())
)

SCORING_REQUEST = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        *(
            PURCHASE[name]
            for name in ("age", "income", "education", "product_category")
        ),
    ]
)

RUN_LOG = (
    StructType()
    .add("entry_id", LongType())
    .add("run_id", LongType())
    .add("experiment", StringType())
    .add("kind", StringType())
    .add("entry_name", StringType())
    .add("entry_value", StringType())
    .add("logged_at", TimestampNTZType())
)

# Purchases have no ID, so all six columns form the composite key.
PURCHASE_COLUMNS = tuple(PURCHASE.names)

# Customers have no ID either, so these columns serve as an approximate key.
PROFILE_COLUMNS = ("age", "income", "education")

# Expected values of the two categorical columns. Raw data also contains other values.
DECLARED_LABELS = {
    "education": ("high_school", "bachelor", "master", "phd"),
    "product_category": ("electronics", "clothing", "books", "food", "other"),
}


class SchemaMismatchError(ValueError):
    """Raised when columns or types do not match the declared schema of a source or destination."""


def find_schema_mismatches(
    actual: StructType, expected: StructType, allow_extra: bool = False
) -> list[str]:
    """List the differences between `actual` and `expected`, ignoring column order and nullability."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = [
        f"column {name} is missing"
        for name in expected_types
        if name not in actual_types
    ]
    mismatches += [
        f"column {name} is {actual_types[name]}, not {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name, dtype) != dtype
    ]
    if not allow_extra:
        mismatches += [
            f"column {name} is unexpected"
            for name in actual_types
            if name not in expected_types
        ]
    return mismatches


def require_schema(
    actual: StructType, expected: StructType, context: str, allow_extra: bool = False
) -> None:
    """Raise `SchemaMismatchError` listing every mismatch if `actual` does not match `expected`."""
    mismatches = find_schema_mismatches(actual, expected, allow_extra)
    if mismatches:
        raise SchemaMismatchError(f"{context}: {'; '.join(mismatches)}")
