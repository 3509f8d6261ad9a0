"""Find small files and compact them into files of a target size."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillage.session import create_local_df
from tillage.storage.labels import parse_partition_values
from tillage.storage.sizing import get_target_file_bytes
from tillage.storage.table import (
    LOAD_COLUMN,
    WRITE_COLUMN,
    Table,
    get_load_version_column,
)
from tillage.storage.versions import Version

log = logging.getLogger(__name__)

# Rows are distributed in contiguous runs of one row per this many bytes of target file size. Runs are short
# enough to balance the output files, and long enough that each task shuffles its rows to only a few others.
_TARGET_BYTES_PER_SORT_RUN_ROW = 16 * 1024

_REPORT_SCHEMA = (
    "path string, status string, rows_before bigint, rows_after bigint, "
    "files_before bigint, files_after bigint, error string"
)


class CompactionResult(NamedTuple):
    """Table versions before and after compaction. They are the same if there was nothing to compact."""

    before: Version
    after: Version


class _CompactionGroup(NamedTuple):
    """One partition's small-file folders and their target output file count."""

    partition: list[str | None]
    folders: list[str]
    files: int


def list_active_files(table: Table, version: Version) -> DataFrame:
    """List the folder and size of each data file in `version`. Spark lists them in parallel without opening them."""
    if not version.folders:
        return create_local_df(table.spark, [], "folder string, bytes bigint")
    return list_files(table.spark, table.locations(version, version.folders)).drop(
        "modified"
    )


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the `folder`, `bytes` and `modified` time (epoch seconds) of non-hidden files under a table's `paths`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    encoded_folder = F.regexp_extract(
        "_metadata.file_path", f".*/({WRITE_COLUMN}=.*)/", 1
    )
    # A plus sign is literal in a URI path, so escape it to stop url_decode from turning it into a space.
    folder = F.url_decode(F.replace(encoded_folder, F.lit("+"), F.lit("%2B")))
    modified = F.col("modificationTime").cast("double").alias("modified")
    return reader.load(paths).select(
        folder.alias("folder"), F.col("length").alias("bytes"), modified
    )


def get_partition_stats(table: Table, small_file_bytes: int | None = None) -> DataFrame:
    """Return row, file and byte counts per partition, to identify skew and compaction candidates.

    If `small_file_bytes` is set, a `small_files` column counts the files under that size.
    """
    version = table.current()
    partition_columns = version.layout.partition_by
    # Set the size only on each file's first row, to count files once without grouping every row by a long path.
    file_size = F.when(F.col("_metadata.row_index") == 0, F.col("_metadata.file_size"))
    if version.folders:
        df = table.read_folders(version, version.folders, _bytes=file_size)
    else:
        df = table.read(version).withColumn("_bytes", F.lit(0).cast("bigint"))
    small_file_aggs = (
        [F.count_if(F.col("_bytes") < small_file_bytes).alias("small_files")]
        if small_file_bytes
        else []
    )
    return df.groupBy(*partition_columns).agg(
        F.sum(F.lit(1)).alias("row_count"),
        F.count("_bytes").alias("file_count"),
        F.sum("_bytes").alias("total_bytes"),
        F.max("_bytes").alias("largest_file_bytes"),
        *small_file_aggs,
    )


def compact(
    table: Table,
    target_bytes: int | None = None,
    small_share: float = 0.5,
    max_small_files: int = 1,
) -> CompactionResult:
    """Compact each partition's small files in a single Spark job, without changing the data.

    Only folders with an average file size below `small_share` of the target are rewritten, so the cost
    scales with the data appended since the last compaction rather than with table size. The default
    target is derived from the table size. Partitions with at most `max_small_files` small files are skipped.
    """
    if target_bytes is not None and target_bytes <= 0:
        raise ValueError("the target file size must be positive")
    before = table.current()
    # Safe to collect: one row per folder, the same as in the pointer file.
    sizes_df = (
        list_active_files(table, before)
        .groupBy("folder")
        .agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    )
    folder_stats = sorted(sizes_df.collect())
    target_bytes = target_bytes or get_target_file_bytes(
        sum(row.bytes for row in folder_stats)
    )
    candidates = [
        row
        for row in folder_stats
        if row.bytes / row.files < small_share * target_bytes
    ]
    groups = _plan_compaction_groups(candidates, target_bytes, max_small_files)
    if not groups:
        return CompactionResult(before, before)

    folders, task_ranges, num_tasks = [], [], 0
    for group in groups:
        folders += group.folders
        task_ranges.append((group.partition, num_tasks, group.files))
        num_tasks += group.files

    partition = F.array(
        *(F.col(name).cast("string") for name in before.layout.partition_by)
    ).cast("array<string>")
    # Salting by position in the file spreads even duplicate rows evenly and is deterministic across task retries.
    rows_per_run = math.ceil(target_bytes / _TARGET_BYTES_PER_SORT_RUN_ROW)
    salt = F.expr(
        f"xxhash64(_metadata.file_name, _metadata.row_index DIV {rows_per_run})"
    )
    df = table.read_folders(
        before,
        folders,
        _partition=partition,
        _salt=salt,
        **{LOAD_COLUMN: get_load_version_column()},
    )
    plan_df = create_local_df(
        table.spark,
        task_ranges,
        "_partition array<string>, _first_task int, _files int",
    )
    task_id = (F.col("_first_task") + F.pmod("_salt", "_files")).cast("int")
    repartitioned_df = df.join(plan_df, "_partition", "left").repartitionById(
        num_tasks, task_id
    )
    after = table.rewrite_folders(
        before, folders, repartitioned_df.select(*before.schema.names, LOAD_COLUMN)
    )
    log.info(
        "compacted %d folders of %s into %d files", len(folders), table.path, num_tasks
    )
    return CompactionResult(before, after)


def compact_all(
    spark: SparkSession, paths: Iterable[str], target_bytes: int | None = None
) -> DataFrame:
    """Compact the tables sequentially and report on each. A failure is reported and does not stop the others."""
    report = []
    for path in paths:
        try:
            table = Table(spark, path)
            before, after = compact(table, target_bytes)
            rows_before, files_before = _size(table, before)
            rows_after, files_after = (
                (rows_before, files_before) if after is before else _size(table, after)
            )
            report.append(
                (
                    path,
                    "compacted",
                    rows_before,
                    rows_after,
                    files_before,
                    files_after,
                    None,
                )
            )
        except Exception as error:
            log.error("could not compact %s: %s", path, error)
            report.append((path, "failed", None, None, None, None, str(error)))
    return create_local_df(spark, report, _REPORT_SCHEMA)


def _size(table: Table, version: Version) -> tuple[int, int]:
    return table.read(version).count(), list_active_files(table, version).count()


def _plan_compaction_groups(
    candidates: Iterable[Row], target_bytes: int, max_small_files: int
) -> list[_CompactionGroup]:
    """Group folders by partition, keeping groups that exceed `max_small_files` and would compact to fewer files."""
    folders_by_partition = defaultdict(list)
    for row in candidates:
        folders_by_partition[tuple(parse_partition_values(row.folder).values())].append(
            row
        )
    groups = []
    for partition, folder_stats in folders_by_partition.items():
        target_file_count = math.ceil(
            sum(row.bytes for row in folder_stats) / target_bytes
        )
        if max(target_file_count, max_small_files) < sum(
            row.files for row in folder_stats
        ):
            groups.append(
                _CompactionGroup(
                    list(partition),
                    [row.folder for row in folder_stats],
                    target_file_count,
                )
            )
    return groups
