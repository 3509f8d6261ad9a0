"""Scratch space that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.session import estimated_bytes
from tillage.storage.files import Folder, escape_glob_path

MAX_SMALL_BYTES = 8 * 1024 * 1024


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local mode falls back to a temporary folder."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillage-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits, and return its path."""
    root = Folder(spark, get_scratch_root(spark))
    return f"{root.path}/{root.claim_until_exit(f'tillage-{purpose}-')}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialise `rows` and truncate their lineage by writing them to scratch space and reading them back."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether an already materialised DataFrame is small enough to broadcast."""
    return estimated_bytes(df) <= MAX_SMALL_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a small materialised DataFrame for broadcast. Larger ones use a shuffle join, where AQE handles skew."""
    return F.broadcast(df) if is_broadcastable(df) else df
