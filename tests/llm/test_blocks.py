"""Test that block-level word splitting and pre-tokenization match a regular expression applied to each text."""

from itertools import accumulate, pairwise

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_from_texts
from tillage.llm.blocks import TextBlock, map_text_blocks, chunk_by_weight
from tillage.llm.expressions import cut_at, running_sum
from tillage.llm.vocabulary import SPLIT_PATTERN, pre_tokenize
from tillage.session import create_local_df


def group_words_by_text(words):
    return [words.between(*bounds) for bounds in pairwise(words.firsts)]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text(), max_size=4))
def test_pre_tokenize_matches_split_pattern(texts):
    assert group_words_by_text(pre_tokenize(TextBlock(texts))) == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


def test_words_split_at_text_boundaries_and_cjk_characters():
    texts = ["Déjà vu, 2x", "y", "", "我是a b_c"]
    assert group_words_by_text(TextBlock(texts).words) == [
        ["Déjà", "vu", "2x"],
        ["y"],
        [],
        ["我", "是", "a", "b", "c"],
    ]


def test_chunk_by_weight_covers_input_and_splits_after_oversized_element():
    assert list(chunk_by_weight(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(chunk_by_weight(np.array([], int), 10)) == []


def test_map_text_blocks_does_not_split_texts_across_blocks(spark):
    texts = ["abc", None, "x" * 100, "", "de"]
    length_col = map_text_blocks(
        lambda block: list(map(len, block)), "int", "text", block_bytes=4
    )
    assert [
        row[0]
        for row in make_documents_from_texts(spark, texts)
        .coalesce(1)
        .select(length_col)
        .collect()
    ] == [3, 0, 100, 0, 2]


def test_running_sum_handles_varying_array_lengths(spark):
    arrays = [list(range(1, size + 1)) for size in range(19)]
    df = create_local_df(spark, [(array,) for array in arrays], "numbers array<int>")
    sums_df = df.select(running_sum(F.col("numbers")))
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(array)) for array in arrays
    ]


def test_cut_at_returns_character_offsets_not_byte_offsets(spark):
    splits_df = make_documents_from_texts(spark, ["😀é12 b3", "", "7"]).select(
        cut_at(F.col("text"), F.lit(r"\d+"))
    )
    assert [tuple(row[0]) for row in splits_df.collect()] == [
        (["12", "3"], ["😀é", " b", ""], [2, 6]),
        ([], [""], []),
        (["7"], ["", ""], [0]),
    ]
