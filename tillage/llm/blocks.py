"""Executor-side processing of whole texts in size-bounded blocks, represented as byte and word arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillage.llm.expressions import text_or_empty

BLOCK_BYTES = 1 << 20

# Character classes, in capture group order. Classes up to and including MARK are word characters.
# UNSPACED letters belong to scripts without spaces between words, so each is treated as a separate word.
CHAR_CLASSES = UNSPACED, CAPITAL, LETTER, DIGIT, MARK, SPACE, PUNCTUATION, SYMBOL = (
    range(8)
)
_CHAR_CLASS_PATTERN = regex.compile(
    r"(?s)((?=\p{L})[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|(\p{Lu})|(\p{L})|(\p{N})|(\p{M})|(\s)|(\p{P})|(.)"
)


def _classify_code_points(code_points: Sequence[int]) -> bytes:
    return bytes(
        _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex - 1
        for code_point in code_points
    )


_BYTE_CHAR_CLASSES = _classify_code_points(range(256))


def map_text_blocks(
    func: Callable[..., Sequence | pa.Array],
    return_type: str,
    text_col: Column | str,
    *extra_cols: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of texts in an Arrow UDF and return the result column.

    `func` takes a list of UTF-8 encoded texts, plus one list per column in `extra_cols`, and returns one value per text.
    Each call receives about `block_bytes` of text, which bounds its memory usage. Texts are never split.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice in chunk_by_weight(
            pc.binary_length(columns[0]).to_numpy(), block_bytes
        ):
            values = func(*(column[row_slice].to_pylist() for column in columns))
            results.append(
                values.cast(arrow_type)
                if isinstance(values, pa.Array)
                else pa.array(values, arrow_type)
            )
        # Spark reuses Python workers, so Arrow would otherwise retain this operator's peak memory during later ones.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return apply_in_blocks(text_or_empty(text_col).cast("binary"), *extra_cols)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit.

    Use this for operators whose output is as large as their input, since several copies of a batch are in memory at once.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, "8m")


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total weight, excluding the last element, is below `limit`."""
    chunk_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def decoded(texts: Sequence[bytes]) -> list[str]:
    """Decode the texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts]


class Words(NamedTuple):
    """The words of a block, in order. Text `t` covers the word indices `firsts[t]:firsts[t + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    # Dictionary encoding: the distinct words, and each occurrence's index into them.
    spellings: pa.Array
    codes: np.ndarray

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def between(self, start: int, stop: int) -> list[str]:
        """Return the words in the index range `[start, stop)` as strings."""
        return self.spellings.take(self.codes[start:stop]).to_pylist()


class TextBlock:
    """Texts concatenated into one UTF-8 buffer. Text `t` covers the bytes `bounds[t]:bounds[t + 1]`."""

    def __init__(self, texts: Sequence[str]) -> None:
        encoded = [text.encode() for text in texts]
        self.raw = b"".join(encoded)
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = np.cumsum([0, *map(len, encoded)])

    @cached_property
    def leads(self) -> np.ndarray:
        """Boolean mask of the bytes that start a UTF-8 character."""
        return (self.data & 0xC0) != 0x80

    @cached_property
    def kinds(self) -> np.ndarray:
        """For each byte, the class of the character it belongs to."""
        classes = np.frombuffer(self.raw.translate(_BYTE_CHAR_CLASSES), np.uint8).copy()
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        unique, inverse = np.unique(code_points, return_inverse=True)
        classes[non_ascii] = np.frombuffer(
            _classify_code_points(unique.tolist()), np.uint8
        )[inverse][np.cumsum(self.leads[non_ascii]) - 1]
        return classes

    @cached_property
    def words(self) -> Words:
        """The block's words: contiguous sequences of letters, digits and marks."""
        in_word = self.kinds <= MARK
        unspaced = self.kinds == UNSPACED
        continues = np.zeros(len(self.data) + 1, bool)
        continues[1:-1] = (
            in_word[1:]
            & in_word[:-1]
            & ~((unspaced[1:] | unspaced[:-1]) & self.leads[1:])
        )
        continues[self.bounds] = False
        return self.cut(
            np.flatnonzero(in_word & ~continues[:-1]),
            np.flatnonzero(in_word & ~continues[1:]) + 1,
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Words:
        """Extract words from the given byte ranges, which must be sorted and non-overlapping."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        with_gaps = pa.LargeStringArray.from_buffers(
            2 * len(starts), pa.py_buffer(offsets), pa.py_buffer(self.raw)
        )
        encoded = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
        return Words(
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
            encoded.dictionary,
            encoded.indices.to_numpy(),
        )

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the block to character offsets."""
        return byte_offsets - np.searchsorted(self._trailing_bytes, byte_offsets)

    @cached_property
    def _trailing_bytes(self) -> np.ndarray:
        return np.flatnonzero(~self.leads)
