"""SparkSession setup and general Spark utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Default Spark configuration for these jobs. Launcher settings take precedence.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partitioned writes split a skewed partition into tasks, and therefore files, of this many shuffle bytes.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # A purchase takes about ten bytes on disk, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Sketches per category and month exceed the default group limit and would fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Tree training shuffles many small objects, which is slow with Java serialisation.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Batch loads and streams repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target on-disk bytes per shuffle partition (about five million purchases), and bounds on the partition count.
_STORED_BYTES_PER_PARTITION = 48 * 1024 * 1024
_MIN_PARTITIONS, _MAX_PARTITIONS = 200, 100_000


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and memory settings are left to the launcher."""
    settings = dict(settings or {})
    if SparkSession.getActiveSession() is None:
        # Settings from spark-submit and spark-defaults.conf can only be read once the JVM is attached.
        SparkContext._ensure_initialized(
            conf=SparkConf().setAll(list(settings.items()))
        )
        settings = DEFAULTS | dict(SparkConf().getAll()) | settings
    return SparkSession.builder.config(map=settings).appName(app_name).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the on-disk input size, unless the launcher has already set it."""
    key = "spark.sql.shuffle.partitions"
    if not spark.sparkContext.getConf().contains(key):
        spark.conf.set(
            key,
            min(
                max(input_bytes // _STORED_BYTES_PER_PARTITION, _MIN_PARTITIONS),
                _MAX_PARTITIONS,
            ),
        )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate without running a job. For a file scan, it is based on file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in memory or on disk until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently (up to `at_once`, if set), wait for all and raise the first error."""
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
