"""Parse shops' CSV exports and validate each line against the purchase schema.

Spark's CSV reader is too permissive for a load that must quarantine malformed records: it repairs
stray quotes and accepts `NaN`, `1e3` and `2024-1-5`. Each line is matched against a regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType

from tillage.functions.values import all_of
from tillage.schemas import PURCHASE, PURCHASE_COLUMNS

HEADER = ",".join(PURCHASE_COLUMNS)

# Possessive quantifiers keep matching to linear time and constant stack depth on any line.
_TEXT_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_VALUE_PATTERNS = {
    IntegerType(): r"-?[0-9]++",
    DoubleType(): r"-?[0-9]++(?:\.[0-9]++)?+",
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_FIELD_PATTERNS = {
    dtype: f'(?:"(?:{pattern})?"|{pattern}|)'
    for dtype, pattern in _VALUE_PATTERNS.items()
}
_LINE_PATTERN = (
    r"\A"
    + ",".join(_FIELD_PATTERNS.get(field.dataType, _TEXT_PATTERN) for field in PURCHASE)
    + r"\z"
)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` as one row per line, with a `line_id` that is unique within this read."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a `status` (header, loaded or malformed) and the six purchase columns, which are null unless loaded."""
    text = F.col("line_text")
    quoted_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_TEXT_PATTERN}),"), 1
    )
    fields = F.when(text.contains('"'), quoted_fields).otherwise(F.split(text, ","))
    split_df = lines_df.withColumn("_fields", F.when(text.rlike(_LINE_PATTERN), fields))

    unquoted_columns = {
        f"_{name}": _unquote(F.get("_fields", i))
        for i, name in enumerate(PURCHASE_COLUMNS)
    }
    cast_columns = {
        field.name: F.col(f"_{field.name}").try_cast(field.dataType)
        for field in PURCHASE
    }
    typed_df = split_df.withColumns(unquoted_columns).withColumns(cast_columns)

    # The casts catch what the regex cannot: integer overflow in age and invalid calendar dates.
    casts_succeeded = all_of(
        F.col(f"_{name}").isNull() | F.col(name).isNotNull()
        for name in PURCHASE_COLUMNS
    )
    status = F.when(text == HEADER, "header").when(
        F.col("_fields").isNotNull() & casts_succeeded, "loaded"
    )
    values = (
        F.when(F.col("status") == "loaded", F.col(name)).alias(name)
        for name in PURCHASE_COLUMNS
    )
    return typed_df.withColumn("status", status.otherwise("malformed")).select(
        *lines_df.columns, "status", *values
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
