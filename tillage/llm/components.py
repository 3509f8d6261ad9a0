"""Connected components via iterative joins, based on Liu and Tarjan's labelling algorithms (2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.joins import join_lookup
from tillage.storage.scratch import stage


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges `(high, low)` with `high > low`.

    Root nodes have no output row. A node's parent is its smallest neighbour. Each iteration links every node to its
    grandparent and rewires all other edges to their endpoints' parents, so paths halve and the edge count never grows.
    Each iteration is materialized, so losing an executor recomputes only part of one iteration.
    """
    edges_df = stage(edges_df.distinct())
    while True:
        parents_df = stage(edges_df.groupBy("high").agg(F.min("low").alias("parent")))
        joined_df = join_lookup(
            join_lookup(edges_df, parents_df, "high", "inner"),
            parents_df.toDF("low", "above"),
            "low",
        )
        if joined_df.filter("low != parent OR above IS NOT NULL").isEmpty():
            return parents_df.toDF("node", "root")
        src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("above", "low")
        rewired_df = joined_df.filter(src != dst).select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
        edges_df = stage(rewired_df.distinct())
