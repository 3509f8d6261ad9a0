"""Read raw Parquet inputs and validate them against their declared schemas."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillage import schemas


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet file or folder, validate its schema and select the declared columns.

    Raises `SchemaMismatchError` on a missing column or a wrong type. Passing the schema to the reader
    instead would silently fill a missing column with nulls.
    """
    df = spark.read.parquet(path)
    schemas.require_schema(df.schema, schema, path, allow_extra=True)
    return df.select(*schema.names)


class RawTable(NamedTuple):
    """An input table stored in a data folder as `<name>.parquet`."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table and validate its schema."""
        return read_validated_parquet(spark, self.path(data_dir), self.schema)


PURCHASES = RawTable("customer_purchases", schemas.PURCHASE)
FEED = RawTable("purchase_feed", schemas.FEED)
CSV_LINES = RawTable("purchase_csv_lines", schemas.CSV_LINE)
REQUESTS = RawTable("scoring_requests", schemas.SCORING_REQUEST)
TRACKING_LOG = RawTable("tracking_log", schemas.RUN_LOG)
