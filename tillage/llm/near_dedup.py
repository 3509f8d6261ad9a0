"""Find near duplicates by SimHash, using an inverted index of positional bytes with a count filter.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their eight byte positions. The index has a
posting list for each position and byte value. Pairs that co-occur in enough lists become candidates, which are then
verified by exact Hamming distance.

A single index over the whole corpus would have only 2,048 lists and pair each fingerprint with about 1/30 of the rest,
so it is split into buckets. A bucket holds the fingerprints that match on a set of fixed bytes and indexes their
remaining (free) bytes. The fixed bytes are chosen so that every pair within the distance shares at least one bucket,
so there are no false negatives.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.blocks import map_text_blocks, chunk_by_weight, concat_ranges
from tillage.llm.components import find_connected_components
from tillage.llm.joins import filter_by_decisions, join_lookup, compute_shard_count
from tillage.session import union_by_name
from tillage.storage.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 2_000

_SEED = 42
_ENTRIES_PER_TASK = 500_000
_PAIRS_PER_BATCH = 1_000_000


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash. Each bit is set if it is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count each time. A text
    shorter than `shingle_words` is treated as one shingle. Null texts and texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_text_blocks(
        lambda texts: [_compute_simhash(text, shingle_words) for text in texts],
        "bigint",
        text,
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `component_size` and `kept` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, so all texts without words share a component.
    `component_id` is the smallest id in the connected component, and is null only if all its ids are null. Exactly one
    row with that id is kept per component, even if there are duplicate rows. Empty input produces an empty result.
    """
    return group_fingerprints(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` marks as kept, preserving all columns."""
    decisions = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_by_decisions(
        docs, decisions, "fingerprint", partial(simhash, shingle_words=shingle_words)
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group rows by precomputed `fingerprint`, as in `find_near_duplicates`. Split buckets above `max_bucket_size`."""
    if not 0 <= max_distance < 8:
        raise ValueError(
            "fingerprints are only sure to share a byte at distances from 0 to 7"
        )
    member = F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.monotonically_increasing_id().alias("number"),
    )
    members = stage(
        fingerprints.select(
            member.alias("member"),
            F.coalesce("fingerprint", F.lit(0)).alias("fingerprint"),
        )
    )
    # Identical fingerprints are combined map-side and indexed only once.
    exact_groups = stage(
        members.groupBy("fingerprint").agg(
            F.min("member").alias("leader"), F.count("*").alias("size")
        )
    )
    roots = find_connected_components(
        _build_edges(exact_groups.select("fingerprint"), max_distance, max_bucket_size)
    ).toDF("fingerprint", "root")

    def add_root(df: DataFrame) -> DataFrame:
        return join_lookup(df, roots, "fingerprint").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    components = (
        add_root(exact_groups)
        .groupBy("root")
        .agg(F.min("leader").alias("leader"), F.sum("size").alias("size"))
    )
    representative = F.coalesce("leader", "member")
    return join_lookup(
        add_root(members), stage(components.filter("size > 1")), "root"
    ).select(
        "member.doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (representative == F.col("member")).alias("kept"),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _build_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build edges with the same connectivity as all pairs within `max_distance`, at most one per index entry."""
    # Differing bits affect at most `max_distance` of the four byte pairs. Leave those free and fix the rest.
    byte_pairs = [(start, start + 1) for start in range(0, 8, 2)]
    layouts = {
        sum(free_pairs, ())
        for free_pairs in combinations(byte_pairs, min(max_distance, 4))
    }
    num_shards = compute_shard_count(
        fingerprints.sparkSession,
        len(layouts) * fingerprints.count(),
        _ENTRIES_PER_TASK,
    )
    entries = _assign_buckets(fingerprints, _byte_masks_column(layouts))
    finalized_dfs = []

    # A matching pair also shares one of any `max_distance + 1` free bytes. Split oversized buckets on each in turn.
    for _ in range(min(2 * max_distance, 8) - max_distance - 1):
        oversized_buckets = stage(
            entries.groupBy("cell")
            .count()
            .filter(F.col("count") > max_bucket_size)
            .select("cell")
        )
        if oversized_buckets.isEmpty():
            break
        finalized_dfs.append(
            join_lookup(entries, oversized_buckets, "cell", "left_anti")
        )
        sublayouts = {
            layout: {layout[:i] + layout[i + 1 :] for i in range(max_distance + 1)}
            for layout in layouts
        }
        masks = F.coalesce(
            *(
                F.when(
                    F.col("free") == _byte_mask(layout), _byte_masks_column(children)
                )
                for layout, children in sublayouts.items()
            )
        )
        entries = stage(
            _assign_buckets(
                join_lookup(entries, oversized_buckets, "cell", "left_semi"), masks
            ).distinct()
        )
        layouts = set().union(*sublayouts.values())

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        return _find_bucket_edges(
            shard["fingerprint"].to_numpy(), shard["free"].to_numpy(), max_distance
        )

    sharded_df = union_by_name([*finalized_dfs, entries]).select(
        "fingerprint", "free", F.pmod("cell", F.lit(num_shards)).alias("task")
    )
    return sharded_df.groupBy("task").applyInArrow(
        find_shard_edges, "high bigint, low bigint"
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("free"))
    return entries.withColumn("cell", F.expr("xxhash64(free, fingerprint & ~free)"))


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(255 * (position in positions) for position in range(8)), signed=True
    )


def _byte_masks_column(layouts: set[tuple[int, ...]]) -> Column:
    return F.lit(sorted(map(_byte_mask, layouts))).cast("array<bigint>")


def _find_bucket_edges(
    fingerprints: np.ndarray, free_masks: np.ndarray, max_distance: int
) -> pa.Table:
    """Count, filter and verify candidate pairs in complete buckets, and return a spanning forest of the matches."""
    postings = [
        _Postings(fingerprints, free_masks, _byte_mask((position,)))
        for position in range(8)
    ]
    num_fixed_bytes = 8 - np.bitwise_count(free_masks.view(np.uint64)) // 8
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for batch in chunk_by_weight(
        sum(index.partner_counts for index in postings), _PAIRS_PER_BATCH
    ):
        pairs, match_counts = np.unique(
            np.concatenate([index.pairs(batch) for index in postings]),
            return_counts=True,
        )
        pairs = pairs[match_counts + num_fixed_bytes[pairs >> 32] >= 8 - max_distance]
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(
            roots, node_ids[left[is_match]], node_ids[right[is_match]]
        )
    has_parent = nodes != nodes[roots]
    return pa.table({"high": nodes[has_parent], "low": nodes[roots[has_parent]]})


class _Postings:
    """Posting lists for one byte position. Each list holds the entries that share a bucket and a byte value."""

    def __init__(
        self, fingerprints: np.ndarray, free_masks: np.ndarray, position_mask: int
    ) -> None:
        keys = fingerprints & (~free_masks | position_mask)
        indexed = np.flatnonzero(free_masks & position_mask)
        self._entries = order = indexed[
            np.lexsort((keys[indexed], free_masks[indexed]))
        ]
        is_last = np.ones(len(order), bool)
        is_last[:-1] = (np.diff(keys[order]) != 0) | (np.diff(free_masks[order]) != 0)
        offsets = np.arange(len(order))
        last_offsets = np.flatnonzero(is_last)
        # Pair each entry only with the entries that follow it in its posting list.
        self._first_partner, self.partner_counts = np.zeros(
            (2, len(fingerprints)), np.int64
        )
        self._first_partner[order] = offsets + 1
        self.partner_counts[order] = (
            last_offsets[np.searchsorted(last_offsets, offsets)] - offsets
        )

    def pairs(self, entries: slice) -> np.ndarray:
        """Return candidate pairs packed as int64, with the entry in the high 32 bits and its partner in the low 32."""
        counts = self.partner_counts[entries]
        partners = self._entries[concat_ranges(self._first_partner[entries], counts)]
        return (
            np.repeat(np.arange(entries.start, entries.stop), counts) << 32
        ) | partners


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and return the smallest node in each node's component."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
