"""Language-agnostic, document-level text statistics for quality filtering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillage.llm.blocks import (
    CAPITAL,
    DIGIT,
    CHAR_CLASSES,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    TextBlock,
    decoded,
    map_text_blocks,
)

STATISTICS = (
    "characters",
    "capital_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "mean_line_length",
    "repeated_line_share",
    "finished_line_share",
)

_MAX_SHORT_WORD_LENGTH = 3
_SENTENCE_ENDS = tuple('.!?"”。！？')


def text_statistics(text: Column | str) -> Column:
    """Compute the `STATISTICS` as a struct column. All values are finite, and zero for null or empty text."""
    return map_text_blocks(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS), text
    )


def _compute_statistics(raw: list[bytes]) -> pa.Array:
    texts = decoded(raw)
    block = TextBlock(texts)
    stats = (
        _compute_character_statistics(block)
        | _compute_word_statistics(block)
        | _compute_line_statistics(texts)
    )
    return pa.StructArray.from_arrays(
        [np.asarray(stats[name], float) for name in STATISTICS], STATISTICS
    )


def _compute_character_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    char_counts = np.diff(block.characters_before(block.bounds))
    bin_indices = (
        np.repeat(np.arange(len(char_counts)) * len(CHAR_CLASSES), char_counts)
        + block.kinds[block.leads]
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(char_counts) * len(CHAR_CLASSES)
    ).reshape(-1, len(CHAR_CLASSES))
    class_fractions = class_counts.T / np.maximum(char_counts, 1)
    return {
        "characters": char_counts,
        "capital_share": class_fractions[CAPITAL],
        "digit_share": class_fractions[DIGIT],
        "space_share": class_fractions[SPACE],
        "punctuation_share": class_fractions[PUNCTUATION],
        "symbol_share": class_fractions[SYMBOL],
    }


def _compute_word_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    words = block.words
    word_counts = np.diff(words.firsts)
    word_doc_indices = np.repeat(np.arange(len(word_counts)), word_counts)

    def average_per_word(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(
            doc_indices, weights, minlength=len(word_counts)
        ) / np.maximum(word_counts, 1)

    word_lengths = block.characters_before(words.ends) - block.characters_before(
        words.starts
    )
    # A term is a distinct (document, word) pair.
    terms, term_ids, term_counts = np.unique(
        (word_doc_indices << 32) | words.codes, return_inverse=True, return_counts=True
    )
    term_doc_indices = terms >> 32
    max_term_counts = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_term_counts, term_doc_indices, term_counts)
    bigrams, bigram_counts = np.unique(
        (term_ids[:-1] << 32) | term_ids[1:], return_counts=True
    )
    return {
        "mean_word_length": average_per_word(word_doc_indices, word_lengths),
        "short_word_share": average_per_word(
            word_doc_indices[word_lengths <= _MAX_SHORT_WORD_LENGTH]
        ),
        "distinct_word_share": average_per_word(term_doc_indices),
        "top_word_share": max_term_counts / np.maximum(word_counts, 1),
        "stutter_share": average_per_word(
            word_doc_indices[1:][term_ids[1:] == term_ids[:-1]]
        ),
        "repeated_pair_share": average_per_word(
            term_doc_indices[bigrams >> 32], bigram_counts - 1
        ),
    }


def _compute_line_statistics(texts: list[str]) -> dict[str, np.ndarray]:
    doc_totals = []
    for text in texts:
        lines = list(filter(None, map(str.strip, text.split("\n"))))
        punctuated_count = sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        doc_totals.append(
            (
                len(lines),
                punctuated_count,
                sum(map(len, lines)),
                sum(map(len, set(lines))),
            )
        )
    lines, punctuated_count, total_length, distinct_length = np.array(doc_totals).T
    return {
        "mean_line_length": total_length / np.maximum(lines, 1),
        "repeated_line_share": (total_length - distinct_length)
        / np.maximum(total_length, 1),
        "finished_line_share": punctuated_count / np.maximum(lines, 1),
    }
