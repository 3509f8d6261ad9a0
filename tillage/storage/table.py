"""A versioned Parquet table with atomic commits.

Overwriting a Parquet folder in place destroys the old rows before the new ones exist. Instead, Spark
writes every change to a new folder, and a small version file then commits it::

    <table>/data/_write=<number>-<id>/<partition folders>/part-*.parquet
    <table>/versions/000000000001.json

Uncommitted writes are never visible, and existing files are never modified. Only the latest version
file is read. Every row retains the number of the version that loaded it, in its folder name or, after
compaction, in a hidden column, so downstream layers can read incrementally with a filter.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tillage.functions.values import matches_values
from tillage.schemas import require_schema
from tillage.session import create_local_df, union_by_name
from tillage.storage import labels, sizing
from tillage.storage.files import Folder, escape_glob_path
from tillage.storage.versions import (
    Layout,
    Version,
    Versions,
    parse_version_number,
    write_of,
)

log = logging.getLogger(__name__)

WRITE_COLUMN = "_write"
LOAD_COLUMN = "_load"
# An empty marker file, named with this prefix plus epoch seconds, records when any of a write's folders were retired.
RETIRED_MARKER_PREFIX = "_retired-"

# The last processed offset per source. It is committed with the data, so a rerun can skip completed work.
Progress = Mapping[str, int]


class TableNotFoundError(LookupError):
    """Raised when no committed version exists at the table path."""


class Backlog(NamedTuple):
    """Pending rows from a source table: only the new rows, or a full snapshot if `starts_over` is set."""

    rows: DataFrame
    starts_over: bool
    progress: Progress
    base: Version | None

    @property
    def repeats_rows(self) -> bool:
        """Whether this is a full reload of a previously processed source."""
        return (
            self.starts_over
            and self.base is not None
            and self.progress.keys() <= self.base.progress.keys()
        )


def get_load_version_column() -> Column:
    """Return the version number that loaded each row, for use as an extra column in `Table.read_folders`."""
    return F.coalesce(
        LOAD_COLUMN, F.substring_index(WRITE_COLUMN, "-", 1).cast("bigint")
    )


def get_distinct_partitions(df: DataFrame, version: Version) -> list[dict[str, object]]:
    """Return the distinct values of the table's partition columns in `df`, one dict per partition."""
    return [
        row.asDict()
        for row in df.select(*version.layout.partition_by).distinct().collect()
    ]


class Table:
    """A versioned table at `path`. `layout` applies on create or overwrite, and defaults to the existing layout.

    Writes use optimistic concurrency control: those that depend on existing data take the version
    they read as `base`, and raise `ConcurrentWriteError` if it is no longer the latest.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.data = Folder(spark, f"{path}/data")
        self.versions = Versions(spark, f"{path}/versions")

    def current(self) -> Version:
        """Return the latest committed version, or raise `TableNotFoundError`."""
        version = self.versions.latest()
        if version is None:
            raise TableNotFoundError(f"no table at {self.path}")
        return version

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of `version`, defaulting to the latest. Later commits do not affect the result."""
        version = version or self.current()
        return self.read_folders(version, version.folders)

    def read_partition(self, **partition_spec: object) -> DataFrame:
        """Read the rows matching `partition_spec`. Other partitions are neither listed nor scanned."""
        return self.read_partitions(self.current(), [partition_spec])

    def read_partitions(
        self, version: Version, partitions: Iterable[Mapping[str, object]]
    ) -> DataFrame:
        """Read the given partitions of `version`."""
        return self.read_folders(
            version,
            set().union(*(self._folders_of(version, spec) for spec in partitions)),
        )

    def has_reached(self, progress: Progress) -> bool:
        """Return whether the table has reached every source offset in `progress`."""
        version = self.versions.latest()
        committed_offsets = version.progress if version else {}
        return all(
            committed_offsets.get(source, -1) >= offset
            for source, offset in progress.items()
        )

    def backlog(self, source: Table) -> Backlog | None:
        """Return the unprocessed rows of `source`, or None if this table is up to date."""
        base = self.versions.latest()
        latest = source.current()
        last_processed = base.progress.get(latest.table_id) if base else None
        if last_processed == latest.number:
            return None
        new_df = (
            source.appended_between(last_processed, latest) if last_processed else None
        )
        return Backlog(
            source.read(latest) if new_df is None else new_df,
            new_df is None,
            latest.position,
            base,
        )

    def appended_between(self, after: int, until: Version) -> DataFrame | None:
        """Return the rows in `until` appended since version number `after`, scanning only newer folders.

        Return None if rows were replaced in that range, since appends alone no longer describe the change.
        The consumer must then do a full reload.
        """
        if until.replaced_in > after:
            return None
        new_folders = {
            folder for folder in until.folders if parse_version_number(folder) > after
        }
        if not new_folders:
            return self.read_folders(until, new_folders)
        df = self.read_folders(
            until, new_folders, **{LOAD_COLUMN: get_load_version_column()}
        )
        return df.filter(F.col(LOAD_COLUMN) > after).drop(LOAD_COLUMN)

    def read_folders(
        self, version: Version, folders: Collection[str], **extra_columns: Column
    ) -> DataFrame:
        """Read `folders` and add `extra_columns`, which may reference `_metadata` and partition columns."""
        string_columns = labels.get_string_partition_columns(
            version.schema, version.layout.partition_by
        )
        storage_schema = StructType(
            [*version.schema, *labels.get_original_value_fields(string_columns)]
        )
        storage_schema.add(LOAD_COLUMN, LongType()).add(WRITE_COLUMN, StringType())
        reader = self.spark.read.schema(storage_schema).option(
            "basePath", self.data.path
        )
        # Read folders with hashed partition values separately, so partition pruning still works on the rest.
        hashed = {folder for folder in folders if labels.has_digest(folder)}
        dfs = []
        if unhashed := set(folders) - hashed:
            dfs.append(
                reader.parquet(
                    *self.locations(version, unhashed, beside=hashed)
                ).withColumns(extra_columns)
            )
        if hashed:
            df = reader.parquet(
                *self.locations(version, hashed, beside=unhashed)
            ).withColumns(extra_columns)
            dfs.append(labels.decode_partition_values(df, string_columns))
        if not dfs:
            return create_local_df(self.spark, [], version.schema)
        return union_by_name(
            part_df.select(*version.schema.names, *extra_columns) for part_df in dfs
        )

    def locations(
        self, version: Version, folders: Collection[str], beside: Collection[str] = ()
    ) -> list[str]:
        """Return the fewest paths that cover exactly `folders`, collapsing each fully selected write to its root."""
        excluded_folders = version.folders.union(beside).difference(folders)
        partial_writes = version.partial_writes | {
            write_of(folder) for folder in excluded_folders
        }
        roots = {
            folder if write_of(folder) in partial_writes else write_of(folder)
            for folder in folders
        }
        return [escape_glob_path(f"{self.data.path}/{root}") for root in sorted(roots)]

    def overwrite(
        self,
        df: DataFrame,
        replace_schema: bool = False,
        progress: Progress | None = None,
        base: Version | None = None,
        rebalanced: bool = False,
    ) -> Version:
        """Overwrite the table with `df`. A schema mismatch is rejected unless `replace_schema` is set.

        Set `rebalanced` to skip the shuffle when `df` is already rebalanced by the partition columns.
        """
        base = base or self.versions.latest() or self._blank(df)
        target = replace(base, layout=self.layout or base.layout, progress={})
        if replace_schema:
            target = replace(target, schema=df.schema.toNullable())
        added = self._write(target, self._spread(target, df, rebalanced))
        return self._publish(
            target, "overwrite", added, retired=base.folders, progress=progress
        )

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        base: Version | None = None,
    ) -> Version:
        """Append `df`, creating the table if needed. Existing files are unchanged."""
        base = base or self.versions.latest() or self._blank(df)
        return self._publish(
            base, "append", self._write(base, self._spread(base, df)), progress=progress
        )

    def replace_partitions(self, df: DataFrame, **partition_spec: object) -> Version:
        """Overwrite the partitions matching `partition_spec` with `df`. Fail if any row falls outside them."""
        base = self.current()
        retired = self._folders_of(base, partition_spec)
        error_message = F.lit(f"a row lies outside the partitions {partition_spec}")
        validated_df = df.filter(
            F.assert_true(matches_values(partition_spec), error_message).isNull()
        )
        return self._publish(
            base,
            "replace",
            self._write(base, self._spread(base, validated_df)),
            retired,
        )

    def swap_partitions(
        self,
        base: Version,
        partitions: Iterable[Mapping[str, object]],
        df: DataFrame,
        progress: Progress,
    ) -> Version:
        """Atomically replace the given partitions with `df`. Files in other partitions are unchanged."""
        retired = set().union(*(self._folders_of(base, spec) for spec in partitions))
        return self._publish(
            base,
            "replace",
            self._write(base, self._spread(base, df)),
            retired,
            progress,
        )

    def recreate(self, df: DataFrame, progress: Progress | None = None) -> Version:
        """Overwrite the table's data and schema with `df`, even if its version file is unreadable."""
        try:
            base = self.versions.latest()
        except (ValueError, KeyError, TypeError, Py4JJavaError):
            log.warning(
                "the pointer file of %s is unreadable; starting the table anew",
                self.path,
            )
            base = replace(self._blank(df), number=self.versions.count())
        return self.overwrite(df, replace_schema=True, progress=progress, base=base)

    def rewrite_folders(
        self, base: Version, folders: Collection[str], df: DataFrame
    ) -> Version:
        """Rewrite `folders` from `df` (the same rows with their load versions), one file per task and partition."""
        return self._publish(base, "compact", self._write(base, df), retired=folders)

    def _blank(self, df: DataFrame) -> Version:
        empty: frozenset[str] = frozenset()
        return Version(
            uuid4().hex,
            0,
            "",
            0,
            df.schema.toNullable(),
            self.layout or Layout(),
            empty,
            empty,
            {},
        )

    def _folders_of(self, version: Version, spec: Mapping[str, object]) -> set[str]:
        if not spec or not set(spec) <= set(version.layout.partition_by):
            raise ValueError(
                f"choose partitions of {self.path} by {version.layout.partition_by}, not {tuple(spec)}"
            )
        return {
            folder
            for folder in version.folders
            if labels.matches_partition(folder, spec)
        }

    def _spread(
        self, version: Version, df: DataFrame, rebalanced: bool = False
    ) -> DataFrame:
        require_schema(df.schema, version.schema, f"rows for {self.path}")
        return df if rebalanced else sizing.rebalance(df, *version.layout.partition_by)

    def _write(self, version: Version, df: DataFrame) -> list[str]:
        partition_by = version.layout.partition_by
        date_column = version.layout.date_column
        encoded_df = labels.encode_partition_values(
            df, labels.get_string_partition_columns(version.schema, partition_by)
        )
        if date_column:
            encoded_df = encoded_df.sortWithinPartitions(*partition_by, date_column)
        write_dir = self.data.claim(f"{WRITE_COLUMN}={version.number + 1}-")
        encoded_df.write.partitionBy(*partition_by).parquet(
            f"{self.data.path}/{write_dir}"
        )
        return self.data.glob(
            "/".join([write_dir, *(f"{name}=*" for name in partition_by)])
        )

    def _publish(
        self,
        base: Version,
        operation: str,
        added: Collection[str],
        retired: Collection[str] = (),
        progress: Progress | None = None,
    ) -> Version:
        retained = base.folders.difference(retired)
        affected_writes = set(map(write_of, retired))
        for write_dir in affected_writes:
            self.data.mark(f"{write_dir}/{RETIRED_MARKER_PREFIX}{int(time.time())}")
        version = replace(
            base,
            number=base.number + 1,
            operation=operation,
            replaced_in=(
                base.replaced_in
                if operation in ("append", "compact")
                else base.number + 1
            ),
            folders=retained.union(added),
            partial_writes=base.partial_writes.union(affected_writes).intersection(
                map(write_of, retained)
            ),
            progress={**base.progress, **(progress or {})},
        )
        self.versions.publish(version)
        return version
