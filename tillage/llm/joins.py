"""Join and sharding helpers that tolerate heavy skew, such as one key holding a third of all rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.storage.scratch import broadcast_if_small, stage


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` with a materialized lookup table that has one row per join key.

    A small table is broadcast. A larger one is shuffled, and because it is read directly from files rather than from
    an aggregation, Spark's skew join optimization can split a hot key across many tasks.
    """
    return df.join(
        broadcast_if_small(lookup_df),
        keys if isinstance(keys, str) else list(keys),
        how,
    )


def compute_shard_count(spark: SparkSession, num_rows: int, rows_per_shard: int) -> int:
    """Return a shard count that bounds the rows per shard and is at least the number of shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_rows / rows_per_shard),
    )


def filter_by_ids(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the documents whose `doc_id` is in a materialized table, or drop them for `left_anti`. Null-safe."""
    ids = broadcast_if_small(lookup_df).select(
        F.col("doc_id").alias(id_col := temp_column_name())
    )
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col(id_col)), how)


def filter_by_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    signature_col: str,
    signature_fn: Callable[[str], Column],
) -> DataFrame:
    """Return the rows of `docs` that `decisions` marks as `kept`, preserving all columns.

    `decisions` has one row per row of `docs`. Rows with the same `doc_id` but different decisions are distinguished by
    `signature_col`, which `signature_fn` computes from the text. If the signatures also match, one row is kept.
    """
    dropped_ids = stage(decisions.filter("NOT kept").select("doc_id").distinct())
    unambiguous_docs = filter_by_ids(docs, dropped_ids, "left_anti")
    ambiguous_keys = stage(
        filter_by_ids(decisions.filter("kept"), dropped_ids).select(
            F.struct("doc_id", signature_col).alias("key")
        )
    )
    if ambiguous_keys.isEmpty():
        return unambiguous_docs
    key_col = temp_column_name()
    candidates = filter_by_ids(docs, dropped_ids).withColumn(
        key_col, F.struct("doc_id", signature_fn("text").alias(signature_col))
    )
    return unambiguous_docs.union(
        join_lookup(candidates, ambiguous_keys.toDF(key_col), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid4().hex}"
