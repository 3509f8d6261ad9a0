"""Bit-pack purchases to halve the row width in full-dataset shuffles.

These shuffles dominate the cost of a large job. For a typical purchase, the date, age and both labels are encoded in
one integer. Purchases that cannot be encoded, such as those with a null or undeclared label, keep the original values.
Packing is lossless either way, and two purchases are equal if and only if their packed forms are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions.values import quote_identifier, sql_string_literal
from tillage.schemas import DECLARED_LABELS, PURCHASE_COLUMNS
from tillage.storage import sizing

# Bit layout, least significant first: four bits per label, eight for the age and the rest for the date.
_LABELS = {
    name: [sql_string_literal(label) for label in labels[:15]]
    for name, labels in DECLARED_LABELS.items()
}
_DECODE_EXPRS = {
    "product_category": f"elt(int(_code & 15), {', '.join(_LABELS['product_category'])})",
    "education": f"elt(int((_code >> 4) & 15), {', '.join(_LABELS['education'])})",
    "age": "int((_code >> 8) & 255)",
    "purchase_date": "date_from_unix_date(int(_code >> 16))",
}


def apply_packed(operation: Callable[..., DataFrame], *dfs: DataFrame) -> DataFrame:
    """Pack DataFrames with the same columns, apply a whole-row operation such as a set operation, and unpack.

    Packing is skipped if any purchase column is missing.
    """
    columns = dfs[0].columns
    if not set(PURCHASE_COLUMNS) <= set(columns):
        return operation(*dfs)
    return _unpack(operation(*map(_pack, dfs)), columns)


def deduplicate_purchases(rows: DataFrame) -> DataFrame:
    """Deduplicate purchase records, comparing all columns."""
    return apply_packed(DataFrame.distinct, rows)


def count_purchases(purchases: DataFrame, count_column: str) -> DataFrame:
    """Return each distinct purchase with its row count in `count_column`."""
    packed_df = _pack(purchases.selectExpr(*PURCHASE_COLUMNS))
    return _unpack(
        packed_df.groupBy(*packed_df.columns).agg(F.count("*").alias(count_column)),
        [*PURCHASE_COLUMNS, count_column],
    )


def rebalance_purchases(rows: DataFrame, bucket: Column) -> DataFrame:
    """Rebalance the purchase columns of `rows` by `bucket`, a numeric key identifying each row's partition."""
    packed_df = _pack(rows.select(*PURCHASE_COLUMNS, bucket.alias("_bucket")))
    return _unpack(sizing.rebalance(packed_df, "_bucket"), PURCHASE_COLUMNS)


def _pack(rows: DataFrame) -> DataFrame:
    # The packed code is null if any bit field is null.
    bit_fields = (
        _label_code_sql("product_category"),
        f"{_label_code_sql('education')} << 4",
        "CASE WHEN age BETWEEN 0 AND 255 THEN age END << 8",
        "bigint(unix_date(purchase_date)) << 16",
    )
    encoded_df = rows.withColumn(
        "_code", F.expr(" | ".join(f"({field})" for field in bit_fields))
    )
    fallback_struct = F.expr(
        f"CASE WHEN _code IS NULL THEN struct({', '.join(_DECODE_EXPRS)}) END"
    )
    return encoded_df.withColumn("_uncoded", fallback_struct).drop(*_DECODE_EXPRS)


def _unpack(packed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpack_exprs = {
        name: f"coalesce({expr}, _uncoded.{name}) AS {name}"
        for name, expr in _DECODE_EXPRS.items()
    }
    return packed_df.selectExpr(
        *(unpack_exprs.get(name, quote_identifier(name)) for name in columns)
    )


def _label_code_sql(name: str) -> str:
    branches = " ".join(
        f"WHEN {label} THEN {code}" for code, label in enumerate(_LABELS[name], 1)
    )
    return f"CASE {name} {branches} END"
