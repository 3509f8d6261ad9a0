"""Row numbering within groups that may be too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.storage.scratch import stage


def with_row_index(
    df: DataFrame, group_key: str, order_by: Sequence[Column], index_column: str
) -> DataFrame:
    """Add a zero-based row index per non-null `group_key`, sorted by `order_by`, which must have no ties.

    Rows are range-partitioned. Each partition is numbered independently, then offset by the group's
    row count in the preceding partitions.
    """
    partitioned_df = stage(
        df.repartitionByRange(F.col(group_key), *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset = F.sum("count").over(
        Window.partitionBy(group_key).orderBy("_range")
    ) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy(group_key, "_range")
        .count()
        .select(group_key, "_range", offset.alias("_shift"))
    )
    numbered_df = partitioned_df.withColumn(
        "_place",
        F.row_number().over(Window.partitionBy(group_key, "_range").orderBy(*order_by)),
    )
    row_index = F.col("_shift") + F.col("_place") - 1
    return numbered_df.join(offsets_df, [group_key, "_range"]).select(
        *df.columns, row_index.alias(index_column)
    )
