"""Update token counts incrementally after edits, without re-encoding the whole document.

Each document has a segment tree. A leaf stores the character and token counts of a run of whole pre-tokens, and an
internal node stores the sums of its two children. An edit locates the affected leaves, re-encodes only those, and
updates their ancestors. The root always holds the exact count for the whole text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.blocks import decoded, limit_arrow_batch_size, map_text_blocks
from tillage.llm.joins import join_lookup
from tillage.llm.vocabulary import SPLIT_PATTERN, Ranks, build_tiktoken_encoder
from tillage.storage.scratch import stage

LEAF_CHARS = 256

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_EDITS_SCHEMA = "array<struct<start: bigint, removed: bigint, inserted: string>>"

# Matches two characters that always have a pre-token boundary between them, so both sides encode independently.
# Leaves end only at these boundaries, so one character of context on each side of an edit is enough.
_SAFE_BOUNDARY_PATTERN = regex.compile(r"\S\s|[\p{L}\p{N}][!-/:-@、。，！？]")
# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_MAX_LIBRARY_SPLIT_CHARS = 10_000


class SegmentTree(NamedTuple):
    """Sums in heap order: the root at 1, the children of `n` at `2n` and `2n + 1`, the leaves in the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[tuple[int, int]]) -> SegmentTree:
        """Build a tree from (character count, token count) pairs, padded to a power of two with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * (2 * width), [0] * (2 * width))
        for sums, values in zip(tree, zip(*leaves)):
            sums[width : width + len(values)] = values
        tree._add_up(width, 2 * width - 1)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing `position`, clamped to the text bounds."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while (node := 2 * node) < len(self.chars):
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node // 2, start

    def with_leaves(
        self, first: int, last: int, leaves: list[tuple[int, int]]
    ) -> SegmentTree:
        """Replace leaves `first` through `last` in place, or return a rebuilt tree if the new `leaves` do not fit."""
        free_slots = last - first + 1 - len(leaves)
        if free_slots < 0:
            nodes = list(zip(*self))
            return self.over(
                [
                    leaf
                    for leaf in nodes[len(nodes) // 2 : first]
                    + leaves
                    + nodes[last + 1 :]
                    if leaf[0]
                ]
            )
        self.chars[first : last + 1], self.tokens[first : last + 1] = zip(
            *leaves, *[(0, 0)] * free_slots
        )
        self._add_up(first, last)
        return self

    def _add_up(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for sums in self:
                for node in range(first, last + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


class TokenCounter:
    """Builds and updates segment trees for individual texts."""

    def __init__(self, ranks: Ranks, leaf_chars: int = LEAF_CHARS) -> None:
        if leaf_chars < 1:
            raise ValueError("a leaf needs at least one character")
        self._ranks, self._leaf_chars = ranks, leaf_chars

    def build(self, text: str) -> SegmentTree:
        """Build the segment tree for `text`."""
        return SegmentTree.over(self._leaves(text, self._leaf_chars))

    def edit(
        self, text: str, tree: SegmentTree, start: int, removed: int, inserted: str
    ) -> tuple[str, SegmentTree, int]:
        """Apply one edit and return the updated text, its tree and the number of re-encoded characters."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        (first, region_start), (last, last_start) = tree.locate(start - 1), tree.locate(
            end
        )
        region = (
            text[region_start:start]
            + inserted
            + text[end : last_start + tree.chars[last]]
        )
        # Leaves may grow to twice the target size before splitting, so most edits update the tree in place.
        chars_per_leaf = math.ceil(len(region) / (last - first + 1))
        leaves = self._leaves(
            region,
            (
                chars_per_leaf
                if self._leaf_chars < chars_per_leaf <= 2 * self._leaf_chars
                else self._leaf_chars
            ),
        )
        return (
            text[:start] + inserted + text[end:],
            tree.with_leaves(first, last, leaves),
            len(region),
        )

    def _leaves(self, text: str, leaf_chars: int) -> list[tuple[int, int]]:
        leaves, start = [], 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + leaf_chars - 1)
            end = boundary.start() + 1 if boundary else len(text)
            leaves.append((end - start, self._count(text[start:end])))
            start = end
        return leaves

    def _count(self, text: str) -> int:
        if len(text) <= _MAX_LIBRARY_SPLIT_CHARS:
            return len(self._text_encoder.encode_ordinary(text))
        return sum(
            len(self._word_encoder.encode_ordinary(pre_token))
            for pre_token in regex.findall(SPLIT_PATTERN, text)
        )

    @cached_property
    def _text_encoder(self):
        return build_tiktoken_encoder(self._ranks, SPLIT_PATTERN)

    @cached_property
    def _word_encoder(self):
        return build_tiktoken_encoder(self._ranks)


def count_tokens(
    docs: DataFrame, ranks: Ranks, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return `doc_id`, `text`, `tree` and `n_tokens` for every row of `docs`, including duplicates and null ids.

    Persist the result to apply edits to it later. Null or empty text has zero tokens. No shuffle is required.
    """
    limit_arrow_batch_size(docs.sparkSession)
    counter = TokenCounter(ranks, leaf_chars)
    tree = map_text_blocks(
        lambda texts: [tuple(counter.build(text)) for text in decoded(texts)],
        _TREE_SCHEMA,
        "text",
    )
    return _with_token_count(docs.select("doc_id", "text", tree.alias("tree")))


def apply_edits(
    counts_df: DataFrame, edits: Column, ranks: Ranks, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply `edits` to the output of `count_tokens`, adding `n_tokens_before` and `encoded_chars` (re-encoding cost).

    `edits` is an array column of `(start, removed, inserted)` structs, applied sequentially. Each replaces `removed`
    characters at the zero-based offset `start` with `inserted`. Ranges are clamped to the text bounds. A null array or
    edit is a no-op, and a null field defaults to 0 or the empty string. The tree is rebuilt if it is null or does not
    match the text length. No shuffle is required.
    """
    return _apply_row_edits(
        _init_edit_metrics(counts_df).withColumn("edits", edits),
        TokenCounter(ranks, leaf_chars),
    )


def apply_edit_log(
    counts_df: DataFrame,
    edit_log_df: DataFrame,
    ranks: Ranks,
    leaf_chars: int = LEAF_CHARS,
    revisions_per_pass: int = 10_000,
) -> DataFrame:
    """Apply edits from a log table of `doc_id`, `revision`, `start`, `removed` and `inserted`, as in `apply_edits`.

    Each document's edits are applied in `revision` order. Each revision is deduplicated to its maximum edit struct, so
    a redelivered edit is applied once. Rows with a null `doc_id` or `revision` are skipped. Each pass applies at most
    `revisions_per_pass` edits per document, which avoids loading a hot document's entire history into memory.
    """
    counter = TokenCounter(ranks, leaf_chars)
    counts_df = _init_edit_metrics(counts_df)
    revision_groups = edit_log_df.filter(
        "doc_id IS NOT NULL AND revision IS NOT NULL"
    ).groupBy("doc_id", "revision")
    pending_df = stage(
        revision_groups.agg(
            F.max(F.struct("start", "removed", "inserted")).alias("edit")
        )
    )
    while True:
        min_revisions_df = stage(
            pending_df.groupBy("doc_id").agg(F.min("revision").alias("oldest"))
        )
        joined_df = join_lookup(pending_df, min_revisions_df, "doc_id")
        is_in_batch = F.col("revision") - F.col("oldest") < revisions_per_pass
        sorted_edits = F.sort_array(F.collect_list(F.struct("revision", "edit")))[
            "edit"
        ]
        batch_df = stage(
            joined_df.filter(is_in_batch)
            .groupBy("doc_id")
            .agg(sorted_edits.alias("edits"))
        )
        counts_df = _apply_row_edits(
            join_lookup(counts_df.drop("edits"), batch_df, "doc_id"), counter
        )
        pending_df = stage(joined_df.filter(~is_in_batch).drop("oldest"))
        if pending_df.isEmpty():
            return counts_df
        counts_df = stage(counts_df)


def _init_edit_metrics(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumns(
        {"n_tokens_before": F.col("n_tokens"), "encoded_chars": F.lit(0)}
    )


def _apply_row_edits(df: DataFrame, counter: TokenCounter) -> DataFrame:
    def update_document(
        text: str, stored_tree: dict | None, edits: list[dict | None] | None
    ) -> tuple:
        if stored_tree and stored_tree["chars"][1] == len(text):
            tree, cost = SegmentTree(**stored_tree), 0
        else:
            tree, cost = counter.build(text), len(text)
        for edit in filter(None, edits or []):
            start, removed, inserted = edit.values()
            text, tree, encoded_chars = counter.edit(
                text, tree, start or 0, removed or 0, inserted or ""
            )
            cost += encoded_chars
        return text, tuple(tree), cost

    def update_batch(texts: list[bytes], trees: list, edits: list) -> list[tuple]:
        return list(map(update_document, decoded(texts), trees, edits))

    limit_arrow_batch_size(df.sparkSession)
    edit_result = map_text_blocks(
        update_batch,
        f"text string, tree {_TREE_SCHEMA}, cost bigint",
        "text",
        "tree",
        F.col("edits").cast(_EDITS_SCHEMA),
    )
    updated_df = df.select(
        "doc_id", "n_tokens_before", "encoded_chars", edit_result.alias("new")
    )
    total_cost = (F.col("encoded_chars") + F.col("new.cost")).alias("encoded_chars")
    return _with_token_count(
        updated_df.select(
            "doc_id", "new.text", "new.tree", total_cost, "n_tokens_before"
        )
    )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", F.col("tree.tokens")[1].cast("bigint"))
