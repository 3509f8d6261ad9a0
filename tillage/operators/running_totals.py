"""Summary tables maintained incrementally by aggregating only the new rows of a source table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.functions.values import null_safe_join_condition
from tillage.storage.scratch import stage
from tillage.storage.table import Progress, Table, get_distinct_partitions

log = logging.getLogger(__name__)


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


@dataclass(frozen=True)
class RunningTotals:
    """An incremental aggregation. `sums` computes additive measures and `finish` derives further columns from them."""

    keys: Sequence[str]
    sums: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] | None = None

    def update(self, table: Table, source: Table) -> None:
        """Bring `table` up to date with `source`.

        If the source changes are append-only, only the new rows are read and their groups upserted. Otherwise
        the table is rebuilt. The source version is committed with the aggregates to prevent double counting.
        If the table is partitioned by some of the keys, partitions without new rows are not rewritten.
        """
        backlog = table.backlog(source)
        if backlog is None:
            return
        sums, base = self.sums(backlog.rows), backlog.base
        if backlog.starts_over:
            table.overwrite(self._finished(sums), progress=backlog.progress, base=base)
        elif partition_by := base.layout.partition_by:
            sums, existing_df = stage(sums), table.read(base)
            affected_df = existing_df.join(
                sums,
                null_safe_join_condition(existing_df, sums, partition_by),
                "left_semi",
            )
            table.swap_partitions(
                base,
                get_distinct_partitions(sums, base),
                self._merged(affected_df, sums),
                backlog.progress,
            )
        else:
            table.overwrite(
                self._merged(table.read(base), sums),
                progress=backlog.progress,
                base=base,
            )
        log.info("%s %s", "rebuilt" if backlog.starts_over else "updated", table.path)

    def recount(
        self,
        table: Table,
        affected_groups: DataFrame,
        source_df: DataFrame,
        progress: Progress,
    ) -> None:
        """Recompute `affected_groups` from `source_df`, which must contain all their remaining rows.

        Groups with no rows left are deleted. Subtracting the removed rows instead would be incorrect,
        because a NaN sum stays NaN after the NaN input is removed.
        """
        base = table.current()
        groups = affected_groups.select(*self.keys).distinct()
        sums = self.sums(source_df)
        recomputed_df = self._finished(
            sums.join(
                groups, null_safe_join_condition(sums, groups, self.keys), "left_semi"
            )
        )

        def replace_groups(df: DataFrame) -> DataFrame:
            return df.join(
                groups, null_safe_join_condition(df, groups, self.keys), "left_anti"
            ).unionByName(recomputed_df)

        if base.layout.partition_by:
            partitions = get_distinct_partitions(groups, base)
            table.swap_partitions(
                base,
                partitions,
                replace_groups(table.read_partitions(base, partitions)),
                progress,
            )
        else:
            table.overwrite(
                replace_groups(table.read(base)), progress=progress, base=base
            )
        log.info("corrected %s", table.path)

    def _merged(self, existing_df: DataFrame, sums: DataFrame) -> DataFrame:
        return self._finished(
            sum_by_keys(existing_df.select(*sums.columns).union(sums), self.keys)
        )

    def _finished(self, sums: DataFrame) -> DataFrame:
        return self.finish(sums) if self.finish else sums
