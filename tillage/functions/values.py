"""Column expressions for handling nulls, empty strings, inconsistent labels, NaN and infinity."""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return `text` as a SQL literal, hex-encoded to avoid quoting issues and `${...}` substitution."""
    return f"string(X'{text.encode().hex()}')"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null `condition` to false, so that its negation selects exactly the remaining rows."""
    return F.coalesce(condition, F.lit(False))


def empty_as_null(col_name: str) -> Column:
    """Replace empty strings in the column with null."""
    return F.expr(f"nullif({quote_identifier(col_name)}, '')")


def normalize_label(col_name: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only.

    Unicode lowercasing would also map homoglyphs, such as the Kelvin sign, to ASCII letters.
    """
    return F.translate(F.trim(col_name), string.ascii_uppercase, string.ascii_lowercase)


def is_finite(col_name: str) -> Column:
    """Return false for NaN and infinity. Spark orders NaN above infinity, so one comparison covers both."""
    return F.expr(f"abs(double({quote_identifier(col_name)})) < double('Infinity')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinity with null so that aggregates ignore them."""
    return F.when(is_finite(col_name), F.col(col_name))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return an aggregate expression for the mean of `value_col` weighted by `weight_col`."""
    return F.expr(
        f"sum(double({quote_identifier(value_col)}) * {quote_identifier(weight_col)}) / sum({quote_identifier(weight_col)})"
    )


def matches_values(values: Mapping[str, object]) -> Column:
    """Return true where every named column equals its given value, using null-safe equality."""
    return all_of(
        F.col(col_name).eqNullSafe(value) for col_name, value in values.items()
    )


def null_safe_join_condition(
    left_df: DataFrame, right_df: DataFrame, join_keys: Iterable[str]
) -> Column:
    """Build a join condition on `join_keys` that treats nulls as equal, as `groupBy` does."""
    return all_of(left_df[key].eqNullSafe(right_df[key]) for key in join_keys)
