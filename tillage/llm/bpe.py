"""Byte-level BPE encoding and decoding, with merges implemented using Spark's higher-order functions.

A word (pre-token) is encoded with an `aggregate` over its bytes: each step merges the adjacent pair with the lowest
rank in a literal map. This is too slow to run for every occurrence, and joining every occurrence to its encoding
would shuffle several times the corpus size. So only distinct words are encoded:

1. Count the words in the corpus, encode the most frequent ones once, and send them to all tasks as a cache.
2. Encode each document's distinct uncached words within its row. No document text is shuffled.

The choice of cached words affects only performance, never the token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions.values import quote_identifier
from tillage.llm.blocks import (
    TextBlock,
    Words,
    decoded,
    limit_arrow_batch_size,
    map_text_blocks,
    chunk_by_weight,
)
from tillage.llm.expressions import let, text_or_empty
from tillage.llm.joins import temp_column_name
from tillage.llm.vocabulary import Ranks, build_tiktoken_encoder, pre_tokenize
from tillage.session import create_local_df
from tillage.storage.scratch import stage

MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 48
# Merging is quadratic in word length. Longer words, such as a page of whitespace, fall back to tiktoken, which
# produces the same ids.
MAX_FOLDED_BYTES = 2048

_BLOCK_BYTES = 2 << 20
# Spark map lookups are linear scans, so the rank map is bucketed by CRC32 into maps of about this many tokens.
_TOKENS_PER_MAP = 3
_NO_RANK = (1 << 31) - 1

_Encoder = Callable[[Column], Column]


def encode_documents(
    docs_df: DataFrame, ranks: Ranks, max_cached_words: int = MAX_CACHED_WORDS
) -> DataFrame:
    """Tokenize each document, adding or replacing the `token_ids` column. Special tokens are not recognised.

    Each row is encoded from its text alone, so duplicates and null ids are safe. Null or empty text yields no tokens.
    Up to `max_cached_words` words, of at most 48 bytes each, are collected to the driver and sent to the tasks.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    cache_df = encode_words(_get_frequent_words(docs_df, max_cached_words), ranks)
    partial_schema = (
        "runs array<array<int>>, slots array<int>, rare_words array<binary>"
    )
    partial_expr = map_text_blocks(
        _PartialEncoder(cache_df.toArrow(), ranks),
        partial_schema,
        "text",
        block_bytes=_BLOCK_BYTES,
    )
    partial_col = F.col("token_ids")

    def insert_rare_ids(rare_ids: Column) -> Column:
        def append_rare_word(run: Column, slot: Column) -> Column:
            return F.when(slot.isNull(), F.array(run)).otherwise(
                F.array(run, rare_ids[slot])
            )

        return F.flatten(
            F.flatten(
                F.zip_with(partial_col["runs"], partial_col["slots"], append_rare_word)
            )
        )

    def finish_encoding(encode_word: _Encoder) -> Column:
        return let(F.transform(partial_col["rare_words"], encode_word), insert_rare_ids)

    return _with_word_encoder(
        docs_df.withColumn("token_ids", partial_expr),
        "token_ids",
        ranks,
        finish_encoding,
    )


def encode_words(words_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Add an `ids` column with the token ids of each `word`, which must be a pre-token and therefore non-empty."""
    return _with_word_encoder(
        words_df,
        "ids",
        ranks,
        lambda encode_word: let(F.col("word").cast("binary"), encode_word),
    )


def decode_documents(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` to bytes, adding or replacing the `decoded` column.

    An unknown or null id decodes to U+FFFD, and a null array decodes to null.
    """
    tokens_by_id = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens_by_id[rank] = token
    # array_join only accepts strings. Casting binary to string and back preserves every byte.
    vocab_df = create_local_df(
        encoded_df.sparkSession, [(tokens_by_id,)], "pieces array<binary>"
    )

    def decode_ids(vocab: Column) -> Column:
        return F.array_join(
            F.transform("token_ids", lambda id_: F.get(vocab, id_)), "", "\ufffd"
        ).cast("binary")

    return _with_literal(
        encoded_df,
        "decoded",
        vocab_df.select(F.col("pieces").cast("array<string>")),
        decode_ids,
    )


def _with_word_encoder(
    df: DataFrame, col_name: str, ranks: Ranks, build_expr: Callable[[_Encoder], Column]
) -> DataFrame:
    """Add a column by calling `build_expr` with an encoder that maps a word's bytes to its token ids."""
    buckets = [{} for _ in range(len(ranks) // _TOKENS_PER_MAP)]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) % len(buckets)][token] = rank
    ranks_df = create_local_df(
        df.sparkSession, [(buckets,)], "maps array<map<binary, int>>"
    )
    return _with_literal(
        df,
        col_name,
        ranks_df,
        lambda maps: build_expr(
            lambda word: _BpeMerger(word, maps, len(buckets)).ids()
        ),
    )


def _with_literal(
    df: DataFrame,
    col_name: str,
    literal_df: DataFrame,
    build_expr: Callable[[Column], Column],
) -> DataFrame:
    """Add a column by calling `build_expr` with the single large value in `literal_df`.

    An inline literal would add megabytes to every query plan that Spark logs and retains. A scalar subquery becomes
    a literal only at execution time. Higher-order functions accept a subquery only through a column reference, which
    the optimiser then inlines. Exploding a one-element array stops it from being pushed into an earlier projection
    instead, where it would be copied for every row.
    """
    temp_col = temp_column_name()
    with_literal_df = df.withColumn(temp_col, F.explode(F.lit([0]))).withColumn(
        temp_col, literal_df.scalar()
    )
    columns = {c: F.col(quote_identifier(c)) for c in df.columns} | {
        col_name: let(F.col(temp_col), build_expr).alias(col_name)
    }
    return with_literal_df.select(*columns.values())


class _BpeMerger:
    """Builds the expression that applies BPE merges to one word's bytes.

    The state is an array with one packed 64-bit entry per piece. The high 32 bits hold the rank of merging the piece
    with the next, and the low 32 bits hold its start offset. The minimum entry is therefore the next merge, with ties
    going to the leftmost. Two sentinels pad the array: a leading null and a trailing entry for the word's end offset.
    """

    def __init__(self, word: Column, rank_maps: Column, map_count: int) -> None:
        self._word = word
        self._rank_maps = rank_maps
        self._map_count = map_count

    def ids(self) -> Column:
        size = F.length(self._word)

        def init_entry(start: Column) -> Column:
            return F.when(
                start >= 0, self._cell(start, F.when(start + 2 <= size, start + 2))
            )

        state = F.transform(F.sequence(F.lit(-1), size), init_entry)
        merged = F.aggregate(
            F.array_repeat(F.lit(0), size - 1),
            state,
            self._merge_once,
            self._piece_ranks,
        )
        return let(
            self._rank(F.lit(0), size),
            lambda rank: F.when(rank.isNull(), merged).otherwise(F.array(rank)),
        )

    def _merge_once(self, state: Column, _: Column) -> Column:
        def merge_at(pos: Column) -> Column:
            prev_entry = self._cell(
                _piece_start(state, pos - 2), _piece_start(state, pos + 1)
            )
            merged_entry = self._cell(
                _piece_start(state, pos - 1), _piece_start(state, pos + 2)
            )
            tail = F.slice(state, pos + 2, F.size(state))
            return F.concat(
                F.slice(state, 1, pos - 2), F.array(prev_entry, merged_entry), tail
            )

        best = F.array_min(state)
        return F.when(
            best < _NO_RANK << 32,
            let(F.array_position(state, best).cast("int"), merge_at),
        ).otherwise(state)

    def _piece_ranks(self, state: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(state) - 2)
        return F.transform(
            indices,
            lambda i: self._rank(_piece_start(state, i), _piece_start(state, i + 1)),
        )

    def _cell(self, start: Column, end: Column) -> Column:
        return (
            F.shiftleft(
                F.coalesce(self._rank(start, end), F.lit(_NO_RANK)).cast("bigint"), 32
            )
            + start
        )

    def _rank(self, start: Column, end: Column) -> Column:
        def lookup_rank(piece: Column) -> Column:
            return F.get(
                self._rank_maps, (F.crc32(piece) % self._map_count).cast("int")
            )[piece]

        return let(F.substring(self._word, start + 1, end - start), lookup_rank)


def _piece_start(state: Column, index: Column) -> Column:
    return F.get(state, index).bitwiseAND(0xFFFFFFFF).cast("int")


def _get_frequent_words(docs_df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent words in `docs_df` that are short enough to cache."""

    def count_words(batches):
        for batch in batches:
            for row_slice in chunk_by_weight(
                pc.binary_length(batch[0]).to_numpy(), _BLOCK_BYTES
            ):
                words = pre_tokenize(
                    TextBlock(decoded(batch[0][row_slice].to_pylist()))
                )
                yield pa.record_batch(
                    {
                        "word": words.spellings.cast(pa.string()),
                        "uses": np.bincount(words.codes),
                    }
                )
        pa.default_memory_pool().release_unused()

    partial_df = docs_df.select(text_or_empty("text").cast("binary")).mapInArrow(
        count_words, "word string, uses bigint"
    )
    totals_df = (
        partial_df.filter(F.octet_length("word") <= _MAX_CACHED_WORD_BYTES)
        .groupBy("word")
        .sum("uses")
    )
    # Bucket counts on a log scale: four levels per doubling, so at most 256. Level 0 holds words that occur once.
    words_df = stage(
        totals_df.select(
            "word", F.floor(4 * F.log2("sum(uses)")).alias("level")
        ).filter("level > 0")
    )
    cutoff_level = 0
    for level, count in sorted(
        words_df.groupBy("level").count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            cutoff_level = level
            break
    return words_df.filter(F.col("level") > cutoff_level).select("word")


class _PartialEncoder:
    """Looks up token ids for a text's cached words and lists the words that still need encoding.

    Each result holds `runs` of ids. Every run `i` except the last is followed by the word `rare_words[slots[i]]`.
    """

    def __init__(self, cache: pa.Table, ranks: Ranks) -> None:
        # Compress the cache because it is copied several times when sent to the tasks.
        sink = pa.BufferOutputStream(pa.system_memory_pool())
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, cache.schema, options=options) as writer:
            writer.write_table(cache)
        self._packed, self._ranks = sink.getvalue(), ranks

    def __call__(self, texts: list[bytes]) -> pa.Array:
        words = pre_tokenize(TextBlock(decoded(texts)))
        ids = self._known_ids(words).take(words.codes)
        id_offsets = np.append(
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        rare_indices = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
        rare_offsets = np.searchsorted(rare_indices, words.firsts)
        text_indices = np.arange(len(texts) + 1)

        rare_text_indices = words.owners(rare_indices)
        unique_keys, inverse = np.unique(
            (rare_text_indices << 32) | words.codes[rare_indices], return_inverse=True
        )
        unique_offsets = np.searchsorted(unique_keys >> 32, text_indices)
        id_runs = _to_list_array(
            id_offsets[np.sort(np.append(words.firsts, rare_indices))], ids.flatten()
        )
        fields = {
            "runs": _to_list_array(text_indices + rare_offsets, id_runs),
            "slots": _to_list_array(
                rare_offsets, pa.array(inverse - unique_offsets[rare_text_indices])
            ),
            "rare_words": _to_list_array(
                unique_offsets, words.spellings.take(unique_keys & 0xFFFFFFFF)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    def _known_ids(self, words: Words) -> pa.Array:
        """Return the token ids of each distinct word, or null for words left for Spark to encode."""
        cached_words, cached_ids = self._shared
        codes = pc.index_in(cached_words, words.spellings)
        oversized = np.flatnonzero(
            pc.binary_length(words.spellings).to_numpy() > MAX_FOLDED_BYTES
        )
        fallback_ids = [
            self._library.encode_ordinary(word)
            for word in words.spellings.take(oversized).to_pylist()
        ]
        ids = pa.concat_arrays(
            [
                cached_ids.filter(codes.is_valid()),
                pa.array([*fallback_ids, None], cached_ids.type),
            ]
        )
        indices = np.full(len(words.spellings), len(ids) - 1)
        indices[np.append(codes.drop_null().to_numpy(), oversized)] = np.arange(
            len(ids) - 1
        )
        return ids.take(indices)

    @cached_property
    def _shared(self) -> tuple[pa.Array, pa.Array]:
        cache = pa.ipc.open_stream(self._packed).read_all()
        return (
            cache["word"].combine_chunks().cast(pa.large_string()),
            cache["ids"].combine_chunks(),
        )

    @cached_property
    def _library(self):
        return build_tiktoken_encoder(self._ranks)


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
