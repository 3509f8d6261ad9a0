"""Encode and decode partition values used in folder names.

Spark stores a partition in a folder named `column=value`. Raw values are free text, and some are
unsafe as folder names because they are too long or Spark would misinterpret them. These values are
replaced by their SHA-256 digest in the path, and the original is stored in the data files. All other
values use Spark's standard partitioning and partition pruning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillage.functions.values import quote_identifier, sql_string_literal

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_UNLISTED_SUFFIX = "._COPYING_"
_DIGEST_PREFIX = "~sha256~"
_MAX_NAME_BYTES = 255
# Characters that Spark percent-encodes as three bytes (%XX) in a folder name.
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def get_string_partition_columns(
    schema: StructType, partition_by: Sequence[str]
) -> list[str]:
    """Return the names of the string-typed partition columns."""
    return [
        name for name in partition_by if isinstance(schema[name].dataType, StringType)
    ]


def encode_partition_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace values that are unsafe as folder names with digests, keeping the originals in extra columns."""
    if not columns:
        return df
    originals = {
        _get_original_value_column(name): F.expr(
            f"CASE WHEN {_build_needs_digest_sql(name)} THEN {quote_identifier(name)} END"
        )
        for name in columns
    }
    digests = {
        name: F.expr(
            f"'{_DIGEST_PREFIX}' || sha2({quote_identifier(_get_original_value_column(name))}, 256)"
        )
        for name in columns
    }
    return df.withColumns(originals).withColumns(
        {name: F.coalesce(digest, name) for name, digest in digests.items()}
    )


def get_original_value_fields(columns: Sequence[str]) -> list[StructField]:
    """Return the schema fields of the extra columns added by `encode_partition_values`."""
    return [
        StructField(_get_original_value_column(name), StringType()) for name in columns
    ]


def decode_partition_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace digests with the original partition values."""
    return df.withColumns(
        {name: F.coalesce(_get_original_value_column(name), name) for name in columns}
    )


def has_digest(folder: str) -> bool:
    """Return whether any partition value in the folder's path is a digest."""
    return f"={_DIGEST_PREFIX}" in folder


def parse_partition_values(folder: str) -> dict[str, str | None]:
    """Parse the partition values from a data folder's path. Digests are returned as is."""
    _, *parts = folder.split("/")
    raw_values = dict(part.split("=", 1) for part in parts)
    return {
        name: None if value == _NULL_PARTITION_VALUE else unquote(value)
        for name, value in raw_values.items()
    }


def matches_partition(folder: str, partition_values: Mapping[str, object]) -> bool:
    """Return whether the folder matches all the given partition values."""
    stored_values = parse_partition_values(folder)
    return all(
        _matches_partition_value(stored_values[name], value)
        for name, value in partition_values.items()
    )


def _matches_partition_value(stored_value: str | None, value: object) -> bool:
    if value is None or stored_value is None:
        return value is stored_value
    if stored_value.startswith(_DIGEST_PREFIX):
        return (
            stored_value
            == _DIGEST_PREFIX + hashlib.sha256(str(value).encode()).hexdigest()
        )
    return stored_value == str(value)


def _build_needs_digest_sql(name: str) -> str:
    column = quote_identifier(name)
    max_bytes = _MAX_NAME_BYTES - len(f"{name}=".encode())
    size = f"octet_length({column})"
    num_escaped = (
        f"regexp_count({column}, {sql_string_literal(_ESCAPED_CHARS_PATTERN)})"
    )
    conditions = (
        f"3 * {size} > {max_bytes} AND {size} + 2 * {num_escaped} > {max_bytes}",
        f"{column} = '{_NULL_PARTITION_VALUE}'",
        f"endswith({column}, '{_UNLISTED_SUFFIX}')",
        f"startswith({column}, '{_DIGEST_PREFIX}')",
        f"contains({column}, char(0))",
    )
    return " OR ".join(conditions)


def _get_original_value_column(name: str) -> str:
    return f"_full_{name}"
