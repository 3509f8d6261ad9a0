"""Format conversations for training and parse them back, using only Spark expressions.

A conversation's turns are collected and sorted, consecutive turns with the same role are merged into a block, and the
blocks are wrapped in their role's markers and concatenated::

    <s>[INST]Hello[MORE]Anyone there?[/INST][REPLY]Yes.</s>

Control strings in the text are escaped, so text cannot close its block or open another, and every turn can be
recovered exactly. The loss mask covers the text of the trained roles and excludes all markers.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.llm.expressions import let, running_sum, text_or_empty
from tillage.llm.joins import join_lookup
from tillage.storage.scratch import stage

TURNS_PER_CHUNK = 1024

_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that define a chat format.

    `markers` maps each known role to its opening and closing markers. Any other role's name is written between the
    first two strings of `other_role`, and the third closes its block. `separator` delimits the turns within a block.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    separator: str = "[MORE]"
    trained_roles: Collection[str] = ("assistant",)

    def __post_init__(self) -> None:
        non_closers = [
            self.begin,
            self.separator,
            *self.other_role[:2],
            *(opener for opener, _ in self.markers.values()),
        ]
        if len(set(non_closers) - set(self._closers)) < len(non_closers):
            raise ValueError("only closing markers may be shared")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for left, right in product(self.controls, repeat=2):
            if (
                left != right
                and right in left
                or any(right.startswith(left[i:]) for i in range(1, len(left)))
            ):
                raise ValueError(
                    f"{left!r} and {right!r} overlap, so a text could complete one of them"
                )

    @property
    def controls(self) -> list[str]:
        """All distinct control strings, sorted."""
        return sorted(
            {self.begin, self.separator, *self.other_role}.union(*self.markers.values())
        )

    def escape(self, text: Column) -> Column:
        """Double each backslash, then insert a backslash after the first character of each control string."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse `escape` to recover the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opener(self, role: Column) -> Column:
        """Return the opening marker for `role`."""
        cases = (
            F.when(role == name, opener) for name, (opener, _) in self.markers.items()
        )
        return F.coalesce(
            *cases,
            F.concat(
                F.lit(self.other_role[0]), self.escape(role), F.lit(self.other_role[1])
            ),
        )

    def closer(self, role: Column) -> Column:
        """Return the closing marker for `role`."""
        cases = (
            F.when(role == name, closer) for name, (_, closer) in self.markers.items()
        )
        return F.coalesce(*cases, F.lit(self.other_role[2]))

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, splitting merged turns."""
        prefix, suffix, _ = map(re.escape, self.other_role)
        openers = "|".join(
            [
                *(re.escape(opener) for opener, _ in self.markers.values()),
                f"{prefix}.*?{suffix}",
            ]
        )
        pattern = F.lit(
            f"(?s)({openers})(.*?)(?:{'|'.join(map(re.escape, self._closers))})"
        )

        def parse_block(opener: Column, body: Column) -> Column:
            cases = (
                F.when(opener == marker, name)
                for name, (marker, _) in self.markers.items()
            )
            role = F.coalesce(
                *cases,
                self.unescape(F.regexp_extract(opener, f"(?s){prefix}(.*){suffix}", 1)),
            )
            texts = F.split(body, re.escape(self.separator))
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        return F.flatten(
            F.zip_with(
                *(F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)),
                parse_block,
            )
        )

    def read_loss_text(
        self, formatted: Column | str, loss_spans: Column | str
    ) -> Column:
        """Concatenate the text covered by the loss mask, without separators, and unescape it."""
        span_texts = F.transform(
            loss_spans,
            lambda span: F.substr(formatted, span["start"] + 1, span["length"]),
        )
        return self.unescape(F.array_join(span_texts, ""))

    @property
    def _closers(self) -> list[str]:
        return [*(closer for _, closer in self.markers.values()), self.other_role[2]]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `piece`, `formatted` and `loss_spans`.

    Each loss span gives one trained turn's `start` (zero-based within its chunk) and `length`, in characters. A
    conversation with up to `turns_per_piece` turns produces one row. Longer ones might not fit in a task's memory, so
    they are split into chunks of at most that many turns. Concatenating the chunks in `piece` order gives exactly the
    full conversation text. The `piece` struct holds the zero-based chunk `number`, the `total` chunk count, and
    `resumes`, the role whose block continues from the previous chunk, if any.

    Null roles and texts are treated as empty strings, and rows with a null `conv_id` form one conversation. Null turn
    numbers sort last. Rows are not deduplicated. Ties are broken by role, then text. Empty input produces an empty
    result.
    """
    role = text_or_empty("role").alias("role")
    text = text_or_empty("text").alias("text")
    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias(
        "said"
    )
    chunks_df = _chunk_conversations(
        turns_df.select(F.struct("conv_id").alias("conversation"), turn),
        turns_per_piece,
    )
    segments = _build_segments(
        _blocks(F.col("turns"), template), F.col("piece"), F.col("stays_open"), template
    )
    segments_df = chunks_df.select(
        "conversation.conv_id", "piece", segments.alias("parts")
    )

    def build_loss_span(segment: Column, end: Column) -> Column:
        length = F.length(segment["text"])
        return F.when(
            segment["trained"],
            F.struct((end - length).alias("start"), length.alias("length")),
        )

    end_offsets = running_sum(
        F.transform("parts.text", lambda segment_text: F.length(segment_text))
    )
    loss_spans = F.array_compact(F.zip_with("parts", end_offsets, build_loss_span))
    formatted = F.array_join("parts.text", "")
    return segments_df.select(
        "conv_id", "piece", formatted.alias("formatted"), loss_spans.alias("loss_spans")
    )


def audit_conversations(
    chunks_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from formatted chunks, to reconcile with the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` hashes the text covered
    by the loss mask. Partial digests cannot be combined, so this check collects each conversation into one row.
    Only multi-chunk conversations are shuffled.
    """
    turns = template.read_turns(
        _balance_markers(F.col("formatted"), F.col("piece"), template)
    ).alias("turns")
    loss_text = template.read_loss_text("formatted", "loss_spans").alias("loss")
    conv_key = F.struct("conv_id").alias("conversation")
    parsed_df = chunks_df.select(
        conv_key,
        "piece",
        turns,
        loss_text,
        F.length("formatted").cast("bigint").alias("chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    texts = F.struct(
        "piece", F.array_join(serialized_turns, "").alias("listing"), "loss"
    )
    serialized_df = parsed_df.select(
        "conversation",
        F.size("turns").cast("bigint").alias("n_turns"),
        texts.alias("texts"),
        "chars",
    )

    single_chunk_df = serialized_df.filter("texts.piece.total = 1").withColumn(
        "texts", F.array("texts")
    )
    multi_chunk_groups = serialized_df.filter("texts.piece.total > 1").groupBy(
        "conversation"
    )
    multi_chunk_df = multi_chunk_groups.agg(
        F.sum("n_turns").alias("n_turns"),
        F.sort_array(F.collect_list("texts")).alias("texts"),
        F.sum("chars").alias("chars"),
    )
    return single_chunk_df.unionByName(multi_chunk_df).selectExpr(
        "conversation.conv_id",
        "n_turns",
        "sha2(array_join(texts.listing, ''), 256) AS turns_sha256",
        "bigint(length(array_join(texts.loss, ''))) AS loss_chars",
        "sha2(array_join(texts.loss, ''), 256) AS loss_sha256",
        "chars AS formatted_chars",
    )


def _balance_markers(
    formatted: Column, chunk: Column, template: ChatTemplate
) -> Column:
    """Add markers to open a chunk's first block and close its last. The parser ignores a redundant closing marker."""
    reopened = F.concat(
        template.opener(chunk["resumes"]),
        F.substr(formatted, F.lit(len(template.separator) + 1)),
    )
    return F.concat(
        F.when(chunk["resumes"].isNull(), formatted).otherwise(reopened),
        F.lit(template.other_role[2]),
    )


def _chunk_conversations(df: DataFrame, turns_per_piece: int) -> DataFrame:
    """Return one row per `conversation` chunk: `piece`, sorted `turns`, and whether its last block `stays_open`."""
    if turns_per_piece < 1:
        raise ValueError("a piece needs room for at least one turn")
    turns = F.sort_array(F.collect_list("said")).alias("turns")
    long_keys_df = stage(
        df.groupBy("conversation")
        .count()
        .filter(F.col("count") > turns_per_piece)
        .drop("count")
    )
    single_chunk = F.expr(
        "named_struct('number', 0, 'total', 1L, 'resumes', string(NULL))"
    ).alias("piece")
    short_df = join_lookup(df, long_keys_df, "conversation", "left_anti")
    single_chunk_df = short_df.groupBy("conversation").agg(
        turns, single_chunk, F.lit(False).alias("stays_open")
    )
    if long_keys_df.isEmpty():
        return single_chunk_df

    # A range-partitioned sort spreads a conversation across tasks and preserves its order, even for tied turns. The source
    # partition id breaks ties between duplicates. Chunk boundaries depend on sampling, so materialize them before use.
    long_df = join_lookup(df, long_keys_df, "conversation", "left_semi").withColumn(
        "task", F.spark_partition_id()
    )
    chunk_id = F.expr(f"monotonically_increasing_id() DIV {turns_per_piece}").alias(
        "run"
    )
    chunked_df = stage(
        long_df.orderBy("conversation.conv_id", "said", "task").select(
            "conversation", "said", chunk_id
        )
    )
    by_chunk = chunked_df.groupBy("conversation", "run")
    roles_df = by_chunk.agg(
        F.min("said")["role"].alias("opening"), F.max("said")["role"].alias("closing")
    )
    conv_window = Window.partitionBy("conversation")
    ordered_window = conv_window.orderBy("run")
    chunk = F.struct(
        (F.row_number().over(ordered_window) - 1).alias("number"),
        F.count("*").over(conv_window).alias("total"),
        F.when(
            F.lag("closing").over(ordered_window) == F.col("opening"), F.col("opening")
        ).alias("resumes"),
    )
    stays_open = F.lead("opening").over(ordered_window).eqNullSafe(F.col("closing"))
    metadata_df = stage(
        roles_df.select(
            "conversation", "run", chunk.alias("piece"), stays_open.alias("stays_open")
        )
    )
    return single_chunk_df.unionByName(
        join_lookup(by_chunk.agg(turns), metadata_df, ["conversation", "run"]).drop(
            "run"
        )
    )


def _blocks(turns: Column, template: ChatTemplate) -> Column:
    """Group consecutive turns with the same role into blocks of escaped texts."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        text = F.array(template.escape(turn["text"]))
        is_same_role = last_block["role"] == turn["role"]
        prev_blocks = F.when(
            is_same_role, F.slice(blocks, 1, F.size(blocks) - 1)
        ).otherwise(blocks)
        texts = F.when(is_same_role, F.concat(last_block["texts"], text)).otherwise(
            text
        )
        return F.concat(
            prev_blocks,
            F.array(F.struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _build_segments(
    blocks: Column, chunk: Column, stays_open: Column, template: ChatTemplate
) -> Column:
    """Build a chunk's ordered marker and text segments, each with a `trained` flag for the loss mask."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_block(block: Column, is_first: Column, is_last: Column) -> Column:
        role = block["role"]
        is_resumed = is_first & chunk["resumes"].isNotNull()

        def render_turn(text: Column, index: Column) -> Column:
            prefix = F.when(
                (index == 0) & ~is_resumed, template.opener(role)
            ).otherwise(template.separator)
            return F.array(
                make_segment(prefix),
                make_segment(text, role.isin(*template.trained_roles)),
            )

        closer = F.when(is_last & stays_open, "").otherwise(template.closer(role))
        return F.concat(
            F.flatten(F.transform(block["texts"], render_turn)),
            F.array(make_segment(closer)),
        )

    def render_blocks(blocks_col: Column) -> Column:
        return F.flatten(
            F.transform(
                blocks_col,
                lambda block, i: render_block(
                    block, i == 0, i == F.size(blocks_col) - 1
                ),
            )
        )

    begin_marker = F.when(chunk["number"] == 0, template.begin).otherwise("")
    return F.concat(F.array(make_segment(begin_marker)), let(blocks, render_blocks))
