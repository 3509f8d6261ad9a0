"""Plain Parquet tables with Hive-style partitioning, compatible with other tools.

These tables cannot be updated in place atomically: rows would be briefly missing or duplicated. Every result is
written to a new folder, whose path is returned once the write completes, and the source is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillage.schemas import PURCHASE
from tillage.storage.files import Folder, escape_glob_path
from tillage.storage.sizing import rebalance


class PlainTable:
    """A Parquet table at `path`, exposing its data as `rows` and its inferred partition columns as `partition_by`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        inferred_df = spark.read.parquet(escape_glob_path(path))
        data_columns = spark.read.parquet(
            escape_glob_path(unquote(inferred_df.inputFiles()[0]))
        ).columns
        self.partition_by = [
            name for name in inferred_df.columns if name not in data_columns
        ]
        # Spark infers partition column types from folder names, and would read the string 007 as a number.
        declared_fields = {
            name: PURCHASE[name] for name in self.partition_by if name in PURCHASE.names
        }
        schema = StructType(
            [declared_fields.get(field.name, field) for field in inferred_df.schema]
        )
        self.rows = spark.read.schema(schema).parquet(escape_glob_path(path))

    @classmethod
    def write(
        cls, df: DataFrame, parent: str, partition_by: Sequence[str]
    ) -> PlainTable:
        """Write `df` to a new folder under `parent` without repartitioning."""
        folder = Folder(df.sparkSession, parent)
        name = folder.claim("table-")
        df.write.partitionBy(*partition_by).parquet(f"{folder.path}/{name}")
        if partition_by and not folder.glob(f"{name}/*=*"):
            # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
            df.limit(0).write.mode("append").parquet(f"{folder.path}/{name}")
        return cls(df.sparkSession, f"{folder.path}/{name}")

    def compacted(self, parent: str) -> PlainTable:
        """Write a compacted copy under `parent`, with one file per small partition and several per large one."""
        rebalanced_df = (
            rebalance(self.rows, *self.partition_by)
            if self.partition_by
            else self.rows.hint("rebalance")
        )
        return self.write(rebalanced_df, parent, self.partition_by)
