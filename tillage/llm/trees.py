"""Train random forests with MLlib and convert their trees to SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.storage.scratch import stage

# MLlib exposes tree nodes to Python only through the debug string, which lists them in preorder.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    """An internal tree node. Leaves are plain floats: the fraction of their training rows with label 1."""

    feature: str
    threshold: float
    at_most: Split | float
    above: Split | float


Tree = Split | float


def bounded_sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most `limit` rows by content hash, so the result is independent of partitioning and row order."""
    # Pre-filter to keep the final sort and limit small regardless of the number of partitions.
    normalized_hash = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(1 << 52)) / (
        1 << 52
    )
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction)
        .orderBy(normalized_hash, *df.columns)
        .limit(limit)
    )


def materialize_sorted(sample_df: DataFrame) -> DataFrame:
    """Materialize a bounded sample as a single sorted file, so that training on the same rows is deterministic."""
    return stage(
        sample_df.repartition(1).sortWithinPartitions(*sample_df.columns)
    ).coalesce(1)


def train_forest(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    num_trees: int,
    max_depth: int,
    seed: int,
) -> list[Tree]:
    """Train a random forest to estimate the probability that the binary `label` is 1, and return its trees.

    With 0/1 labels, minimizing variance is equivalent to minimizing Gini impurity, and leaves hold class probabilities.
    """
    vectors_df = train_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"), "label"
    )
    forest = RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        minInstancesPerNode=2,
        maxBins=64,
    )
    nodes = _NODE_PATTERN.finditer(forest.fit(vectors_df).toDebugString)
    return [_parse_tree(nodes, feature_cols) for _ in range(num_trees)]


def tree_sql(tree: Tree) -> str:
    """Convert the tree to a SQL expression that references each feature by column name."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"IF({tree.feature} <= {tree.threshold!r}D, {tree_sql(tree.at_most)}, {tree_sql(tree.above)})"


def _parse_tree(nodes: Iterator[re.Match], feature_cols: Sequence[str]) -> Tree:
    feature_index, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return float(prediction)
    return Split(
        feature_cols[int(feature_index)],
        float(threshold),
        _parse_tree(nodes, feature_cols),
        _parse_tree(nodes, feature_cols),
    )
