"""The commit log: numbered version files that list the Parquet folders in a table."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillage.storage.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. The failed write leaves the table unchanged and can be retried."""


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: partitioned by `partition_by`, with each file sorted by `date_column`.

    Sorting lets Parquet skip pages when a read or merge filters by date. The column must be a date,
    because Spark does not push down predicates on timestamps without a time zone to Parquet.
    """

    partition_by: tuple[str, ...] = ()
    date_column: str | None = None


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot of a table."""

    table_id: str
    number: int
    operation: str
    # The last version that overwrote or replaced rows. All later versions are appends or compactions.
    replaced_in: int
    schema: StructType
    layout: Layout
    # The active folders, as `<write>/<partition>`, and the writes with only some of their folders still active.
    folders: frozenset[str]
    partial_writes: frozenset[str]
    # The last processed offset for each source stream or table.
    progress: dict[str, int]

    @property
    def position(self) -> dict[str, int]:
        """The progress that a downstream table records after processing this version."""
        return {self.table_id: self.number}

    def to_json(self) -> str:
        """Serialize this version to the JSON stored in its version file."""
        fields = {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
        }
        return json.dumps(fields, default=sorted)

    @classmethod
    def from_json(cls, text: str) -> Version:
        """Deserialize a version from the contents of a version file."""
        fields = json.loads(text)
        fields.update(
            schema=StructType.fromJson(fields["schema"]),
            layout=Layout(
                tuple(fields["layout"]["partition_by"]), fields["layout"]["date_column"]
            ),
            folders=frozenset(fields["folders"]),
            partial_writes=frozenset(fields["partial_writes"]),
        )
        return cls(**fields)


class Versions:
    """A table's version files, numbered consecutively from 1 so none is overwritten. Only the latest is read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> Version | None:
        """Return the latest version, or None if the log is empty."""
        count = self.count()
        return (
            Version.from_json(self._folder.read_text(_format_version_file_name(count)))
            if count
            else None
        )

    def count(self) -> int:
        """Return the latest version number, using binary search to avoid listing the folder."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_free
        )

    def publish(self, version: Version) -> None:
        """Commit `version`, making it visible to readers."""
        try:
            self._folder.create_text(
                _format_version_file_name(version.number), version.to_json()
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"another writer has published {exc}") from exc

    def _is_free(self, version_number: int) -> bool:
        return not self._folder.exists(_format_version_file_name(version_number))


def write_of(folder: str) -> str:
    """Return the top-level write directory of a data folder."""
    return folder.partition("/")[0]


def parse_version_number(folder: str) -> int:
    """Parse the version number from a data folder's path."""
    return int(folder.partition("=")[2].partition("-")[0])


def _format_version_file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"
