"""Incremental exact deduplication of a corpus ingested in batches.

Texts are duplicates if they are identical after ASCII lowercasing. A new `Batch` first groups its own duplicates by
SHA-256. Earlier batches are immutable `Snapshot`s, each with static binary fuse filters over its digests. The filters
use just over one byte per text and have a false positive rate of 1 in 256. Only digests that pass the filter are joined
with the snapshot's index, and only the matching texts are fetched and compared byte for byte.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.llm.blocks import map_text_blocks
from tillage.llm.fuse_filter import FuseFilter
from tillage.llm.joins import filter_by_decisions, join_lookup, compute_shard_count
from tillage.session import union_by_name
from tillage.storage.files import escape_glob_path
from tillage.storage.scratch import broadcast_if_small, create_scratch_folder, stage

KEYS_PER_FILTER = 500_000


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of the ASCII-lowercased text."""
    return map_text_blocks(
        lambda texts: [hashlib.sha256(text.lower()).digest() for text in texts],
        "binary",
        text,
    )


@dataclass(frozen=True)
class Batch:
    """A batch of incoming documents, grouped by digest.

    `rows` holds each document's `digest` and `member`, a struct of its id and a number that identifies the row even
    among duplicates. `groups` holds each digest's `size` and `leader`, the largest member.
    """

    docs: DataFrame
    rows: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> Batch:
        """Hash `docs` and group them by digest. Map-side aggregation keeps duplicate texts from becoming hot keys."""
        member = F.struct("doc_id", F.monotonically_increasing_id().alias("number"))
        digests = docs.select("doc_id", text_digest("text").alias("digest"))
        rows = stage(digests.select(member.alias("member"), "digest"))
        groups = rows.groupBy("digest").agg(
            F.max("member").alias("leader"), F.count("*").alias("size")
        )
        return cls(docs, rows, stage(groups))

    def seal(self, path: str, keys_per_filter: int = KEYS_PER_FILTER) -> Snapshot:
        """Write the batch's index and filters to a new folder. The texts are not copied and must not change."""
        num_shards = compute_shard_count(
            self.docs.sparkSession, self.groups.count(), keys_per_filter
        )

        def build_filter(shard_keys: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.of(shard_keys["key"].to_numpy())
            return pa.Table.from_pylist(
                [
                    {
                        "shard": shard_keys["shard"][0].as_py(),
                        "shards": num_shards,
                        **fuse_filter._asdict(),
                    }
                ]
            )

        schema = "shard bigint, shards bigint, seed bigint, segment_length bigint, cells binary"
        filters = (
            _with_key_and_shard(self.groups, num_shards)
            .select("shard", "key")
            .groupBy("shard")
            .applyInArrow(build_filter, schema)
        )
        self.groups.write.parquet(f"{path}/index")
        filters.write.parquet(f"{path}/filters")
        return Snapshot.open(self.docs, path)


@dataclass(frozen=True)
class Snapshot:
    """An immutable, persisted batch: its documents, its groups as the `index`, and one filter per digest shard."""

    docs: DataFrame
    index: DataFrame
    filters: DataFrame

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> Snapshot:
        """Load the snapshot of `docs` written to `path`."""
        reader = docs.sparkSession.read
        folder = escape_glob_path(path)
        return cls(
            docs, reader.parquet(f"{folder}/index"), reader.parquet(f"{folder}/filters")
        )

    def screen(
        self, groups: DataFrame, rows_per_task: int = KEYS_PER_FILTER
    ) -> DataFrame:
        """Return the `groups` whose digest passes its shard's filter.

        The filters grow with the corpus, so they are cogrouped with the digests rather than broadcast. If a shard
        would get more than `rows_per_task` digests, it is split and its filter is replicated to each split.
        """
        metadata = self.filters.select("shards").first()
        if metadata is None:
            return groups.limit(0)
        num_splits = max(math.ceil(groups.count() / metadata.shards / rows_per_task), 1)
        probes = _with_key_and_shard(groups, metadata.shards).withColumn(
            "part", F.pmod(F.hash("digest"), F.lit(num_splits))
        )
        replicated_filters = self.filters.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(num_splits - 1)))
        )
        columns = groups.columns

        def apply_filter(probe_table: pa.Table, filter_table: pa.Table) -> pa.Table:
            if not len(filter_table) or not len(probe_table):
                return probe_table.select(columns).slice(0, 0)
            fuse_filter = FuseFilter(
                **filter_table.select(FuseFilter._fields).to_pylist()[0]
            )
            return probe_table.select(columns).filter(
                fuse_filter.may_hold(probe_table["key"].to_numpy())
            )

        return (
            probes.groupBy("shard", "part")
            .cogroup(replicated_filters.groupBy("shard", "part"))
            .applyInArrow(apply_filter, groups.schema)
        )

    def copies_in(self, batch: Batch) -> DataFrame:
        """Return each batch `digest` whose text is already in the snapshot, with the leader and size of both groups."""
        group = F.struct("leader", "size")
        candidates = self.screen(batch.groups).select("digest", group.alias("incoming"))
        pairs = stage(
            candidates.join(self.index.select("digest", group.alias("known")), "digest")
        )

        def fetch_texts(docs: DataFrame, side: str) -> DataFrame:
            is_leader = F.col("doc_id").eqNullSafe(F.col(f"{side}.leader.doc_id"))
            leader_docs = docs.select("doc_id", "text").join(
                broadcast_if_small(pairs), is_leader
            )
            lowercased = map_text_blocks(
                lambda texts: [text.lower() for text in texts], "binary", "text"
            )
            return leader_docs.select(
                *pairs.columns, lowercased.alias("bytes"), F.lit(side).alias("side")
            )

        by_text = (
            fetch_texts(batch.docs, "incoming")
            .union(fetch_texts(self.docs, "known"))
            .groupBy(*pairs.columns, "bytes")
        )
        return (
            by_text.agg((F.min("side") != F.max("side")).alias("equal"))
            .filter("equal")
            .select(*pairs.columns)
        )


def find_exact_duplicates(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's `digest` for each row of `docs`.

    The documents are split into `num_batches` id ranges, each matched against the snapshots of the earlier ones.
    The result does not depend on the number of batches.

    Among duplicate texts, including null and empty ones, the row with the largest id is kept; null ids sort lowest.
    Exactly one row per group is kept, even if the rows are identical. Empty input gives an empty result.
    """
    batches = [
        Batch.of(batch_docs)
        for batch_docs in _split_by_id_range(docs.select("doc_id", "text"), num_batches)
    ]
    snapshots = [
        batch.seal(create_scratch_folder(docs.sparkSession, "snapshot"))
        for batch in batches[:-1]
    ]
    groups = stage(_merge_duplicate_groups(batches, snapshots))
    rows = union_by_name(
        batch.rows.withColumn("batch", F.lit(batch_idx))
        for batch_idx, batch in enumerate(batches)
    )
    leader = F.coalesce("leader", "member")
    return join_lookup(rows, groups, ["digest", "batch"]).select(
        "member.doc_id",
        leader["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (leader == F.col("member")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Deduplicate `docs` to the rows that `find_exact_duplicates` marks as `kept`, preserving all columns."""
    return filter_by_decisions(
        docs, find_exact_duplicates(docs, num_batches), "digest", text_digest
    )


def find_new_documents(batch: Batch, snapshots: Iterable[Snapshot]) -> DataFrame:
    """Return the row with the largest id for each text in `batch` that is in no snapshot of the published corpus."""
    new_groups = batch.groups
    for snapshot in snapshots:
        new_groups = new_groups.join(snapshot.copies_in(batch), "digest", "left_anti")
    is_kept = F.col("member").eqNullSafe(F.col("leader")).alias("kept")
    decisions = join_lookup(batch.rows, stage(new_groups), "digest").select(
        "member.doc_id", "digest", is_kept
    )
    return filter_by_decisions(batch.docs, decisions, "digest", text_digest)


def _merge_duplicate_groups(
    batches: Sequence[Batch], snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Compute the cross-batch `leader` and `size` for each `digest` and `batch` whose text has duplicates."""
    group_dfs = []
    for batch_idx, batch in enumerate(batches):
        group_dfs.append(
            batch.groups.filter("size > 1").selectExpr(
                "*", f"{batch_idx} AS batch", "false AS linked"
            )
        )
        for snapshot_idx, snapshot in enumerate(snapshots[:batch_idx]):
            matches = snapshot.copies_in(batch).selectExpr(
                "digest", f"explode(map({snapshot_idx}, known, {batch_idx}, incoming))"
            )
            group_dfs.append(
                matches.selectExpr(
                    "digest", "value.*", "key AS batch", "true AS linked"
                )
            )
    # Each digest has only a few rows per batch here, so the aggregation and the window can share one shuffle.
    by_digest = union_by_name(group_dfs).repartition("digest")
    groups = by_digest.groupBy("digest", "batch", "leader", "size").agg(
        F.bool_or("linked").alias("linked")
    )
    text_window = Window.partitionBy("digest", F.when(~F.col("linked"), F.col("batch")))
    leader = F.max("leader").over(text_window)
    size = F.sum("size").over(text_window)
    return groups.select("digest", "batch", leader.alias("leader"), size.alias("size"))


def _split_by_id_range(docs: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split `docs` into at most `num_batches` id ranges of roughly equal size. Null ids go in the first range."""
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        sorted(set(docs.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []))
        if quantiles
        else []
    )
    if not bounds:
        return [docs]
    doc_id = F.col("doc_id")
    inner_ranges = (
        (doc_id > low) & (doc_id <= high) for low, high in zip(bounds, bounds[1:])
    )
    return [
        docs.filter(in_range)
        for in_range in (
            doc_id.isNull() | (doc_id <= bounds[0]),
            *inner_ranges,
            doc_id > bounds[-1],
        )
    ]


def _with_key_and_shard(groups: DataFrame, num_shards: int) -> DataFrame:
    return groups.withColumn("key", F.xxhash64("digest")).withColumn(
        "shard", F.pmod("key", F.lit(num_shards))
    )
