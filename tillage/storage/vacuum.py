"""Find a table's unreferenced data folders and delete those written by the current process.

Overwrites, compactions and aborted writes leave folders behind. These are kept for a retention period,
because a reader may still be using an earlier version or a writer may not have committed yet.

The library only deletes data that it wrote in the current process. Stale folders from earlier
runs are reported as `stale`, for the storage owner's own tooling to delete.
"""

from __future__ import annotations

import logging
import time
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillage.session import create_local_df, union_by_name
from tillage.storage.compaction import list_files
from tillage.storage.files import escape_glob_path
from tillage.storage.table import RETIRED_MARKER_PREFIX, WRITE_COLUMN, Table
from tillage.storage.versions import write_of

log = logging.getLogger(__name__)

RETENTION = timedelta(days=7)


def vacuum(
    table: Table,
    retention: timedelta = RETENTION,
    now: float | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Report the size and deletion status of every folder unreferenced for longer than `retention`.

    Those written by this process are deleted unless `dry_run` is set.
    `now` is the reference time for the retention cutoff, in epoch seconds.
    """
    if retention < timedelta(0):
        raise ValueError("the retention period must not be negative")
    cutoff = (time.time() if now is None else now) - retention.total_seconds()
    report = []
    for folder, file_count, size in sorted(_find_stale_folders(table, cutoff)):
        removed = not dry_run and table.data.remove_if_own(folder)
        report.append(
            (
                f"{table.data.path}/{folder}",
                file_count,
                size,
                "removed" if removed else "stale",
            )
        )
    if stale_sizes := [size for _, _, size, status in report if status == "stale"]:
        log.warning(
            "%s has %d stale folders of %d bytes that are safe to delete",
            table.path,
            len(stale_sizes),
            sum(stale_sizes),
        )
    return create_local_df(
        table.spark,
        report,
        "folder string, file_count bigint, total_bytes bigint, status string",
    )


def _find_stale_folders(table: Table, cutoff: float) -> list[Row]:
    """Return the name, file count and size in bytes of each unreferenced folder.

    Writes that were modified or had a folder retired after `cutoff` are skipped.
    """
    # Retirement markers are written before the commit, so the version must be read before the markers.
    spark, version = table.spark, table.current()
    depths = {write_of(folder): folder.count("/") for folder in version.folders}
    old_writes = [
        write.name
        for write in table.data.entries(f"{WRITE_COLUMN}=*")
        if write.modified <= cutoff
    ]
    candidates = [
        write
        for write in old_writes
        if write not in depths or write in version.partial_writes
    ]
    if not candidates:
        return []
    writes_df = create_local_df(
        spark,
        [(write, depths.get(write, 0) + 1) for write in candidates],
        "write string, levels int",
    )
    active_df = create_local_df(
        spark, [(folder,) for folder in version.folders], "folder string"
    )
    data_files_df = list_files(
        spark, [escape_glob_path(f"{table.data.path}/{write}") for write in candidates]
    )
    # Add a placeholder row per write, so writes with no files are still reported.
    placeholder_df = writes_df.selectExpr("write AS folder", "0 AS files", "0 AS bytes")
    files_df = union_by_name(
        [
            data_files_df.withColumn("files", F.lit(1)),
            _list_hidden_files(table, set(candidates)),
            placeholder_df,
        ]
    )
    files_df = files_df.withColumn("write", F.substring_index("folder", "/", 1)).join(
        writes_df, "write"
    )
    recent_writes_df = (
        files_df.groupBy("write")
        .agg(F.max("modified").alias("modified"))
        .filter(F.col("modified") > cutoff)
    )
    # A write with no active folders is vacuumed entirely. Otherwise only leaf partitions are, never their parents.
    eligible_df = files_df.filter(
        "regexp_like(folder || '/', '^([^/]*=[^/]*/){' || levels || '}')"
    )
    normalized_df = eligible_df.withColumn(
        "folder", F.expr("substring_index(folder, '/', levels)")
    )
    stale_df = normalized_df.join(active_df, "folder", "left_anti").join(
        recent_writes_df, "write", "left_anti"
    )
    return stale_df.groupBy("folder").agg(F.sum("files"), F.sum("bytes")).collect()


def _list_hidden_files(table: Table, writes: set[str]) -> DataFrame:
    """List the entries Spark skips in `writes`: markers, timestamped by file name, and aborted jobs' temp files."""
    rows = []
    for name, modified, size in table.data.entries(f"{WRITE_COLUMN}=*/_*"):
        write, _, basename = name.partition("/")
        if write in writes and "=" not in basename:
            timestamp = (
                float(basename.removeprefix(RETIRED_MARKER_PREFIX))
                if basename.startswith(RETIRED_MARKER_PREFIX)
                else modified
            )
            rows.append(
                (
                    write,
                    timestamp,
                    *(table.data.usage(name) if size is None else (1, size)),
                )
            )
    return create_local_df(
        table.spark, rows, "folder string, modified double, files bigint, bytes bigint"
    )
