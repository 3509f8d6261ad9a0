"""Target file sizes and rebalancing for partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame

MEGABYTE = 1024 * 1024

# Target 1/16 of the table per file, so that even a modest table is written and read in parallel.
# The target is clamped to the size limits below.
_FILES_PER_TABLE = 16
MIN_FILE_BYTES = 4 * MEGABYTE
MAX_FILE_BYTES = 128 * MEGABYTE

# High enough that keys rarely hash to the same partition, but below the threshold of 2000 at which Spark
# stops tracking the exact block sizes it needs to split a skewed partition evenly.
_SHUFFLE_PARTITIONS = 997


def get_target_file_bytes(table_bytes: int) -> int:
    """Return the target file size in bytes for a table of the given size."""
    return min(max(table_bytes // _FILES_PER_TABLE, MIN_FILE_BYTES), MAX_FILE_BYTES)


def rebalance(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance by `keys`, sending each low-volume key to one task and splitting skewed keys across several.

    `spark.sql.adaptive.advisoryPartitionSizeInBytes` controls the task size, and therefore the file size.
    """
    return df.hint("rebalance", _SHUFFLE_PARTITIONS, *keys) if keys else df
