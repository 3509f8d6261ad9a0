"""Pre-aggregate large training sets into sufficient statistics once, instead of at every level of every tree.

MLlib splits a numeric feature only at the edges of `BINS` bins, so rows with the same labels and bins (a cell) reach
the same node of any tree. At each node it uses only the count, sum and sum of squares of the amounts. Two weighted
points that match a cell's three statistics therefore give the same splits, gains and leaves as the original rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.ml.dataset import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET, WEIGHT
from tillage.ml.encoding import FeatureEncoding
from tillage.schemas import PURCHASE_COLUMNS

TREE = "tree"

# MLlib's default number of bins, and the sample size it uses to compute the bin edges.
BINS = 32
_BORDER_ROWS = 10_000

# Cells with more rows than this are salted, which spreads their aggregation across tasks.
MAX_PART_ROWS = 50_000
# Chunks of this size stay in the CPU cache while they are resampled for each tree.
_RUN_ROWS = 10_000


@dataclass(frozen=True)
class FeatureGrid:
    """A discretized feature space, with one representative for each set of values that no tree can distinguish.

    MLlib places thresholds halfway between two values, and the bin edges do the same. A row's actual age and income
    therefore follow the same tree path as its cell. None represents the labels that have no one-hot slot.
    """

    values: dict[str, list]
    borders: dict[str, list[float]]

    @classmethod
    def fit(
        cls, train: DataFrame, row_count: int, encoding: FeatureEncoding
    ) -> FeatureGrid:
        """Compute approximate quantile bins for each numeric feature, independent of partitioning and row order."""
        row_hash = F.xxhash64(
            *(name for name in PURCHASE_COLUMNS if name in train.columns)
        )
        sample_df = train.filter(F.pmod(row_hash, row_count) < _BORDER_ROWS)
        # Fall back to all rows if the sample is empty, which only happens when they are duplicates of a few rows.
        for df in (sample_df, train):
            if value_counts := df.groupBy(*NUMERIC_FEATURES).count().collect():
                break
        *feature_values, counts = np.array(value_counts, float).T
        centres = {
            name: _bin_centres(values, counts)
            for name, values in zip(NUMERIC_FEATURES, feature_values)
        }
        edges = {
            name: [(low + high) / 2 for low, high in pairwise(values)]
            for name, values in centres.items()
        }
        return cls(_labels(encoding) | centres, edges)

    @classmethod
    def cut_at(
        cls, thresholds: Mapping[str, set[float]], encoding: FeatureEncoding
    ) -> FeatureGrid:
        """Build the grid for trained trees that split numeric features only at the given `thresholds`."""
        edges = {name: sorted(thresholds[name]) for name in NUMERIC_FEATURES}
        # Bins include their upper edge. NaN is never <= a threshold, so it follows the same path as the last bin.
        return cls(
            _labels(encoding)
            | {name: [*values, math.nan] for name, values in edges.items()},
            edges,
        )

    def number(self) -> Column:
        """Return the row's `cell` ID, a mixed-radix number with one digit per feature."""
        cell_id = F.lit(0).cast("bigint")
        for name, values in self.values.items():
            digit = (
                _bin_index(name, self.borders[name])
                if name in NUMERIC_FEATURES
                else _label_index(name, values)
            )
            cell_id = cell_id * len(values) + digit
        return cell_id.alias("cell")

    def inputs(self) -> list[Column]:
        """Decode the `cell` ID into its representative feature values."""
        columns, stride = [], 1
        for name, values in reversed(self.values.items()):
            values_array = F.lit(values).cast(
                "array<double>" if name in NUMERIC_FEATURES else "array<string>"
            )
            columns.append(
                F.get(
                    values_array, F.expr(f"int(cell DIV {stride} % {len(values)})")
                ).alias(name)
            )
            stride *= len(values)
        return columns


def repartition_by_cell(
    train: DataFrame, grid: FeatureGrid, counts_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Partition cells and amounts deterministically, salting skewed cells. `counts_df` has each `cell`'s `count`."""
    num_salts = F.ceil(F.col("count") / MAX_PART_ROWS)
    skewed_df = F.broadcast(
        counts_df.filter(num_salts > 1).select("cell", num_salts.alias("parts"))
    )
    hashed_df = train.select(
        grid.number(), TARGET, F.xxhash64(*NUMERIC_FEATURES, TARGET).alias("lot")
    )
    salt = F.pmod("lot", F.coalesce("parts", F.lit(1)))
    salted_df = hashed_df.join(skewed_df, "cell", "left").select(
        "cell", TARGET, salt.alias("part")
    )
    return salted_df.repartition(num_partitions, "cell", "part").drop("part")


def pooled_points(
    dealt: DataFrame, trees: int = 1, seed: int | None = None
) -> DataFrame:
    """Aggregate the cell-partitioned `dealt` rows into weighted points with the same statistics per `tree` and cell.

    If `seed` is given, each tree gets a bootstrap sample as in MLlib: each row is drawn a Poisson(1) number of times.
    """
    column_names = [TREE, "cell", WEIGHT, "mean", "spread"]

    def draw_bootstrap_counts(rng: np.random.Generator, num_rows: int) -> np.ndarray:
        # A Poisson number of uniform draws gives independent Poisson counts, and is faster than drawing each count.
        return np.bincount(
            rng.integers(num_rows, size=rng.poisson(num_rows)), minlength=num_rows
        ).astype(float)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_index, (cells, amounts) in enumerate(_iter_sorted_chunks(batches)):
            unique_cells, starts, lengths = np.unique(
                cells, return_index=True, return_counts=True
            )
            # Scale each cell by a power of two, which is exact and prevents overflow when squaring huge amounts.
            _, exponents = np.frexp(np.maximum.reduceat(np.abs(amounts), starts))
            scaled = np.ldexp(amounts, -np.repeat(exponents, lengths))
            # Centre amounts on their cell's median so that identical amounts have exactly zero variance.
            medians = scaled[starts + lengths // 2]
            offsets = scaled - np.repeat(medians, lengths)
            rng = (
                None
                if seed is None
                else np.random.default_rng([seed % 2**64, partition_id, chunk_index])
            )
            squares, totals = offsets**2, []
            for _ in range(trees):
                counts = (
                    np.ones(len(cells))
                    if rng is None
                    else draw_bootstrap_counts(rng, len(cells))
                )
                totals.append(
                    [
                        np.add.reduceat(term, starts)
                        for term in (counts, counts * offsets, counts * squares)
                    ]
                )
            totals = np.array(totals)
            tree_index, cell_index = np.nonzero(totals[:, 0])
            weights, sums, sum_squares = totals[tree_index, :, cell_index].T
            mean_offsets = sums / weights
            stddevs = np.sqrt(np.maximum(sum_squares / weights - mean_offsets**2, 0))
            yield pa.record_batch(
                [
                    tree_index,
                    unique_cells[cell_index],
                    weights,
                    *np.ldexp(
                        [medians[cell_index] + mean_offsets, stddevs],
                        exponents[cell_index],
                    ),
                ],
                column_names,
            )

    schema = f"{TREE} bigint, cell bigint, {WEIGHT} double, mean double, spread double"
    moments_df = dealt.mapInArrow(compute_moments, schema)
    signs = F.when(F.col("spread") > 0, F.lit([-1, 1])).otherwise(F.lit([0]))
    points_df = moments_df.withColumn(WEIGHT, F.col(WEIGHT) / F.size(signs)).withColumn(
        "side", F.explode(signs)
    )
    amount = F.least(F.expr("mean + side * spread"), F.lit(sys.float_info.max))
    return points_df.select(TREE, "cell", amount.alias(TARGET), WEIGHT)


def _iter_sorted_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a partition's cells and amounts in ascending order, in fixed-size chunks regardless of input batching."""
    # Spark only sorts quickly on the first key, where most of these rows tie. A partition has at most about 1M rows.
    if all_batches := list(batches):
        cells, amounts = (
            column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
        )
        for indices in np.split(
            np.lexsort((amounts, cells)), range(_RUN_ROWS, len(cells), _RUN_ROWS)
        ):
            yield cells[indices], amounts[indices]


def _labels(encoding: FeatureEncoding) -> dict[str, list[str | None]]:
    return {name: [None, *encoding.labels[name][:-1]] for name in CATEGORICAL_FEATURES}


def _bin_centres(values: np.ndarray, counts: np.ndarray) -> list[float]:
    """Return the distinct values or, if there are more than `BINS`, the medians of `BINS` equal-frequency bins."""
    if len(np.unique(values)) > BINS:
        order = np.argsort(values)
        median_ranks = (np.arange(BINS) + 0.5) / BINS * counts.sum()
        values = values[order][np.searchsorted(np.cumsum(counts[order]), median_ranks)]
    return np.unique(values).tolist()


def _bin_index(name: str, edges: list[float]) -> Column:
    """Count the `edges` below the column's value using binary search. NaN and null fall into the last bin."""
    # Spark generates code for each step once. A branch per edge would make the code too large for the JVM to compile.
    value = F.coalesce(F.col(name).cast("double"), F.lit(math.nan))
    edges_array = F.lit(np.array(edges, float))
    index = F.lit(0)
    for bit in reversed(range(len(edges).bit_length())):
        index = index + F.when(
            value > F.get(edges_array, index + (2**bit - 1)), 2**bit
        ).otherwise(0)
    return index


def _label_index(name: str, labels: list[str | None]) -> Column:
    return F.coalesce(
        F.array_position(F.lit(labels[1:]).cast("array<string>"), F.col(name)), F.lit(0)
    )
