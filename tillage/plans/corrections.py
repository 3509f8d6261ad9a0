"""Jobs that correct stored data by retracting loaded batches and repairing non-canonical labels.

Only the affected partitions are rewritten, and only the affected gold groups are recomputed.
Each table commits its progress with its data, so a rerun resumes an interrupted job without applying changes twice.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from tillage.functions.bands import MONTH_COLUMNS
from tillage.operators.aggregates import BUYER_KEYS
from tillage.operators.cleaning import (
    enrich,
    find_label_variants,
    canonicalise_labels,
    filter_valid_purchases,
)
from tillage.operators.merge import (
    distinct_except,
    missing_rows,
    find_candidate_matches,
    subtract_rows,
)
from tillage.operators.packing import apply_packed
from tillage.plans.bronze import append_feed_records
from tillage.plans.gold import GOLD_TABLES, recompute_gold_groups, update_gold
from tillage.plans.silver import update_silver
from tillage.schemas import DECLARED_LABELS, PURCHASE_COLUMNS
from tillage.session import create_local_df
from tillage.storage.lake import Lake
from tillage.storage.scratch import broadcast_if_small, stage
from tillage.storage.table import Progress, Table, get_distinct_partitions
from tillage.storage.versions import Version

log = logging.getLogger(__name__)


def retract_batches(
    lake: Lake,
    batches: DataFrame | Iterable[int],
    gold_tables: Collection[str] = GOLD_TABLES,
) -> None:
    """Remove batches, given as ids or a `batch_id` column, from bronze, silver and gold as if they were never loaded.

    Each retracted record deletes one bronze row. A purchase is deleted from silver only if no remaining bronze row
    matches it, either as ingested or as corrected by `repair_labels`. Unknown and already retracted ids are ignored.
    The records stay in the ingestion ledger, so a redelivery does not reinsert them.
    """
    if not isinstance(batches, DataFrame):
        batches = create_local_df(
            lake.spark, [(batch_id,) for batch_id in batches], "batch_id bigint"
        )
    append_feed_records(lake)
    _apply_pending_retractions(lake, gold_tables)

    ledger_df = lake.feed_records.read()
    base = lake.withdrawn_records.versions.latest()
    batch_ids = broadcast_if_small(stage(batches.select("batch_id").distinct()))
    records = ledger_df.join(batch_ids, "batch_id", "left_semi").select(
        *ledger_df.columns
    )
    new_retractions = stage(
        missing_rows(lake.withdrawn_records, base, records, key="record_id")
    )
    if new_retractions.isEmpty():
        return
    lake.withdrawn_records.append(new_retractions, base=base)
    _apply_pending_retractions(lake, gold_tables)
    log.info("withdrew batches from %s", lake.root)


def repair_labels(lake: Lake, gold_tables: Collection[str] = GOLD_TABLES) -> None:
    """Normalise the case and padding of silver's labels, deduplicate the resulting purchases and update gold.

    Bronze keeps the raw labels, so rerun this after silver is rebuilt or ingests more non-canonical labels.
    """
    _sync_gold(lake, gold_tables)
    base = lake.silver.current()
    label_variants = stage(
        find_label_variants(lake.silver.read(base).select(*PURCHASE_COLUMNS))
    )
    if label_variants.isEmpty():
        return
    _correct_silver(
        lake,
        base,
        label_variants,
        stage(missing_rows(lake.silver, base, canonicalise_labels(label_variants))),
        {},
    )
    _sync_gold(lake, gold_tables)
    log.info("repaired the labels of %s", lake.silver.path)


def _apply_pending_retractions(lake: Lake, gold_tables: Collection[str]) -> None:
    if lake.withdrawn_records.versions.latest():
        _retract_from_bronze(lake)
        _retract_from_silver(lake)
    update_silver(lake)
    _sync_gold(lake, gold_tables)


def _retract_from_bronze(lake: Lake) -> None:
    backlog = lake.bronze.backlog(lake.withdrawn_records)
    if backlog is None:
        return
    deletes = backlog.rows.select(*PURCHASE_COLUMNS)
    partitions = get_distinct_partitions(deletes, backlog.base)
    remaining_df = subtract_rows(
        lake.bronze.read_partitions(backlog.base, partitions), deletes, "purchase_date"
    )
    lake.bronze.swap_partitions(
        backlog.base, partitions, remaining_df, backlog.progress
    )


def _retract_from_silver(lake: Lake) -> None:
    backlog = lake.silver.backlog(lake.withdrawn_records)
    if backlog is None:
        return
    bronze_version = lake.bronze.current()
    retracted_df = filter_valid_purchases(backlog.rows)
    bronze_df = filter_valid_purchases(
        _find_candidates_ignoring_labels(lake.bronze.read(bronze_version), retracted_df)
    )
    deletes = stage(
        _find_orphaned_purchases(
            retracted_df,
            bronze_df,
            _find_candidates_ignoring_labels(
                lake.silver.read(backlog.base), retracted_df
            ),
        )
    )

    # Mark silver as up to date with bronze only if the retraction is the sole unprocessed bronze change.
    is_only_change = bronze_version.operation == "replace" and lake.silver.has_reached(
        {bronze_version.table_id: bronze_version.number - 1}
    )
    progress = {
        **backlog.progress,
        **(bronze_version.position if is_only_change else {}),
    }
    _correct_silver(lake, backlog.base, deletes, deletes.limit(0), progress)


def _find_candidates_ignoring_labels(
    existing_df: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return the rows of `existing_df` that may match one of the `purchases` on all non-label columns."""
    non_label_columns = [
        name for name in PURCHASE_COLUMNS if name not in DECLARED_LABELS
    ]
    matches = find_candidate_matches(
        existing_df,
        purchases,
        "purchase_date",
        non_label_columns,
        carried=list(DECLARED_LABELS),
    )
    return stage(matches.select(*PURCHASE_COLUMNS))


def _find_orphaned_purchases(
    retracted_df: DataFrame, bronze_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Return the purchases in `silver_df` that derive from `retracted_df` and have no source row left in `bronze_df`."""
    # A bronze label variant that is missing from silver has been repaired, so it now maps to the canonical row.
    repaired_df = canonicalise_labels(
        distinct_except(find_label_variants(bronze_df), find_label_variants(silver_df))
    )
    delete_candidates = retracted_df.unionByName(
        canonicalise_labels(find_label_variants(retracted_df))
    )
    return silver_df.intersect(
        apply_packed(
            distinct_except, delete_candidates, bronze_df.unionByName(repaired_df)
        )
    )


def _correct_silver(
    lake: Lake,
    base: Version,
    deletes: DataFrame,
    inserts: DataFrame,
    progress: Progress,
) -> None:
    """Apply `deletes` and `inserts` to silver. Affected groups are saved first so gold can recover after a failure."""
    affected_groups = (
        enrich(deletes.unionByName(inserts))
        .select(*BUYER_KEYS, *MONTH_COLUMNS)
        .distinct()
    )
    groups_table = _corrected_groups_table(lake)
    groups_version = groups_table.overwrite(affected_groups, progress=base.position)
    partitions = get_distinct_partitions(groups_table.read(groups_version), base)
    existing_df = lake.silver.read_partitions(base, partitions).select(
        *PURCHASE_COLUMNS
    )
    corrected_df = enrich(
        subtract_rows(existing_df, deletes, "purchase_date").unionByName(inserts)
    )
    lake.silver.swap_partitions(
        base, partitions, corrected_df, {**progress, **groups_version.position}
    )


def _sync_gold(lake: Lake, tables: Collection[str]) -> None:
    """Recompute the corrected groups if their correction is silver's latest commit, then apply any other changes."""
    groups_table = _corrected_groups_table(lake)
    silver_version = lake.silver.current()
    groups_version = groups_table.versions.latest()
    if (
        groups_version
        and groups_version.progress
        == {silver_version.table_id: silver_version.number - 1}
        and lake.silver.has_reached(groups_version.position)
    ):
        recompute_gold_groups(
            lake, groups_table.read(groups_version), since=groups_version.progress
        )
    update_gold(lake, tables)


def _corrected_groups_table(lake: Lake) -> Table:
    return lake.table("silver/corrected_groups")
