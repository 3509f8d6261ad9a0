"""Insert and delete rows, pruning scans to the affected dates and minimising shuffles."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions.values import null_as_false, quote_identifier
from tillage.operators.packing import apply_packed
from tillage.session import cached, union_by_name
from tillage.storage.scratch import stage
from tillage.storage.table import Progress, Table
from tillage.storage.versions import Version

# Maximum number of incoming rows per broadcast, each represented by an 8-byte hash.
MAX_BROADCAST_ROWS = 4_000_000
# Maximum number of date ranges covering the incoming rows. Parquet evaluates them for each page.
_MAX_SPANS = 8
# Maximum chunk size when expanding a row's duplicates. Chunks are distributed across tasks.
_COPIES_PER_RUN = 10_000


def insert_missing(
    table: Table,
    rows: DataFrame,
    derive_columns: Callable[[DataFrame], DataFrame] | None = None,
    progress: Progress | None = None,
    key: str | None = None,
) -> None:
    """Append the distinct `rows` that are not already in the table, using null-safe comparison.

    `derive_columns` adds the table's remaining columns to the new rows, so those columns are neither read nor shuffled.
    If `key` names a unique, non-null column, only that column and the date are read from the table.
    """
    base_version = table.versions.latest()
    with cached(rows):
        new_df = missing_rows(table, base_version, rows, key)
        table.append(
            derive_columns(new_df) if derive_columns else new_df, progress, base_version
        )


def missing_rows(
    table: Table, version: Version | None, rows: DataFrame, key: str | None = None
) -> DataFrame:
    """Return the distinct `rows` missing from a table version. The scan is prefiltered to candidate matches."""
    if version is None or not version.folders:
        return apply_packed(DataFrame.distinct, rows)
    match_columns = [key] if key else rows.columns
    candidates_df = find_candidate_matches(
        table.read(version), rows, version.layout.date_column, match_columns
    )
    if key:
        return (
            apply_packed(DataFrame.distinct, rows)
            .join(candidates_df, key, "left_anti")
            .select(*rows.columns)
        )
    return apply_packed(distinct_except, rows, candidates_df)


def find_candidate_matches(
    target_df: DataFrame,
    rows: DataFrame,
    date_column: str | None,
    match_columns: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return target rows matching `rows` on date and `match_columns`, with few false positives and no shuffle.

    The result contains `match_columns` and `carried`. Late-arriving data touches many days with a few rows each, so
    days are batched up to `MAX_BROADCAST_ROWS` incoming rows, whose hashes are broadcast to a scan of just that batch.
    Each affected day is filtered once, and the output scales with `rows` rather than the table. A single day that
    exceeds the limit is returned unfiltered, as is a table without a date column.
    """
    columns = [quote_identifier(name) for name in (*match_columns, *carried)]
    if date_column is None:
        return target_df.select(*columns)
    row_hash = F.xxhash64(
        *(
            F.col(quote_identifier(name)).cast(target_df.schema[name].dataType)
            for name in match_columns
        )
    )

    def semi_join_batch(days: list[int | None]) -> DataFrame:
        is_in_batch = _is_on_days(date_column, days)
        hashes_df = F.broadcast(
            rows.filter(is_in_batch).select(row_hash.alias("_digest"))
        )
        return (
            target_df.filter(is_in_batch)
            .join(hashes_df, row_hash == F.col("_digest"), "left_semi")
            .select(*columns)
        )

    daily_counts = _count_rows_per_day(rows, date_column)
    broadcastable = {
        day: count for day, count in daily_counts.items() if count <= MAX_BROADCAST_ROWS
    }
    oversized_df = target_df.filter(
        _is_on_days(date_column, daily_counts.keys() - broadcastable.keys())
    ).select(*columns)
    # Stage batches after the first one at a time, so their broadcasts are never needed simultaneously.
    return union_by_name(
        [
            oversized_df,
            *(
                stage(semi_join_batch(days)) if i else semi_join_batch(days)
                for i, days in enumerate(_batch_days(broadcastable))
            ),
        ]
    )


def _batch_days(daily_counts: Mapping[int | None, int]) -> Iterator[list[int | None]]:
    """Yield sorted days in batches whose total row count fits the broadcast limit."""
    batch, batch_rows = [], 0
    for day in sorted(daily_counts, key=lambda day: (day is None, day)):
        if batch_rows + daily_counts[day] > MAX_BROADCAST_ROWS:
            yield batch
            batch, batch_rows = [], 0
        batch.append(day)
        batch_rows += daily_counts[day]
    if batch:
        yield batch


def distinct_except(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Return the distinct `rows` that are not in `known`.

    `DataFrame.subtract` shuffles once for a join, which sends all duplicates of a row to one task, and again to
    deduplicate. A single aggregation does both, and combines duplicates map-side before its shuffle.
    """
    combined_df = rows.withColumn("_known", F.lit(False)).unionByName(
        known.withColumn("_known", F.lit(True))
    )
    deduplicated_df = combined_df.groupBy(*rows.columns).agg(
        F.bool_or("_known").alias("_known")
    )
    return deduplicated_df.filter("NOT _known").drop("_known")


def subtract_rows(
    target_df: DataFrame, leaving: DataFrame, date_column: str
) -> DataFrame:
    """Remove one matching row from `target_df` per row in `leaving`. Rows on unaffected days are not shuffled."""
    is_affected = _is_on_days(date_column, _count_rows_per_day(leaving, date_column))
    return target_df.filter(~null_as_false(is_affected)).unionByName(
        apply_packed(_except_all, target_df.filter(is_affected), leaving)
    )


def _except_all(rows: DataFrame, leaving: DataFrame) -> DataFrame:
    """Compute `DataFrame.exceptAll` without the skew of emitting all remaining duplicates of a row in one task."""
    signed_df = rows.withColumn("_copies", F.lit(1)).unionByName(
        leaving.withColumn("_copies", F.lit(-1))
    )
    counts_df = signed_df.groupBy(*rows.columns).agg(F.sum("_copies").alias("_copies"))
    copies = F.col("_copies")
    chunk_size = F.lit(_COPIES_PER_RUN)
    offsets_df = counts_df.filter(copies > chunk_size).withColumn(
        "_start", F.explode(F.sequence(F.lit(0), copies - 1, chunk_size))
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = offsets_df.repartition(num_partitions, "_start").withColumn(
        "_copies", F.least(chunk_size, copies - F.col("_start"))
    )
    bounded_df = counts_df.filter(copies.between(1, chunk_size)).unionByName(
        chunks_df.drop("_start")
    )
    return bounded_df.withColumn(
        "_copies", F.explode(F.sequence(F.lit(1), copies))
    ).drop("_copies")


def _count_rows_per_day(rows: DataFrame, date_column: str) -> dict[int | None, int]:
    """Collect the row count per epoch day. The result size is bounded by the number of distinct dates."""
    return dict(rows.groupBy(F.unix_date(date_column)).count().collect())


def _is_on_days(date_column: str, days: Collection[int | None]) -> Column:
    if not days:
        return F.lit(False)
    # The range predicates let Parquet skip pages. The IN list then filters out other days within those ranges.
    in_list = ", ".join("NULL" if day is None else str(day) for day in days)
    is_listed = F.expr(f"unix_date({quote_identifier(date_column)}) IN ({in_list})")
    return _is_in_spans(date_column, days) & (F.isnull(date_column) | is_listed)


def _is_in_spans(date_column: str, days: Collection[int | None]) -> Column:
    """Build a range predicate that covers the given epoch days and excludes the largest gaps between them."""
    quoted_column = quote_identifier(date_column)
    conditions = [f"{quoted_column} IS NULL"] if None in days else []
    if sorted_days := sorted(day for day in days if day is not None):
        gaps = (
            (prev_day, next_day)
            for prev_day, next_day in pairwise(sorted_days)
            if next_day - prev_day > 1
        )
        largest_gaps = sorted(
            nlargest(_MAX_SPANS - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        range_starts = [sorted_days[0], *(next_day for _, next_day in largest_gaps)]
        range_ends = [*(prev_day for prev_day, _ in largest_gaps), sorted_days[-1]]
        for start, end in zip(range_starts, range_ends):
            conditions.append(
                f"({quoted_column} BETWEEN date_from_unix_date({start}) AND date_from_unix_date({end}))"
            )
    return F.expr(" OR ".join(conditions))
