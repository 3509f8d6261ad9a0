"""Streaming Parquet sources: watch a landing folder or replay a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillage.sources.raw import read_validated_parquet
from tillage.storage.files import Folder, escape_glob_path
from tillage.storage.scratch import create_scratch_folder


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder. `path` may also be a single file."""
    source = Folder(spark, path)
    if source.is_file("."):
        # Spark's file stream source accepts only folders and globs, so build a glob that matches just this file.
        parent, _, name = escape_glob_path(source.path).rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, path: str, schema: StructType, increments: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of about `increments` micro-batches.

    A table with at least that many files is streamed in place. Otherwise it is first copied into
    smaller files, preserving row order and without a shuffle.
    """
    df = read_validated_parquet(spark, path, schema)
    num_files = len(df.inputFiles())
    if num_files < increments:
        landing_path = f"{create_scratch_folder(spark, 'replay')}/files"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / increments)
        ).parquet(landing_path)
        path = escape_glob_path(landing_path)
        num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return watch_folder(spark, path, schema, math.ceil(num_files / increments))
