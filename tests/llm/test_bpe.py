"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_documents_from_texts,
    get_executed_plan,
    generate_text,
    read_texts,
)
from tillage.llm import bpe
from tillage.llm.queries import bpe_round_trip
from tillage.session import create_local_df

# Synthetic texts covering Unicode scripts, whitespace, ties between equal pairs, and words exceeding MAX_FOLDED_BYTES.
TEXTS = [
    None,
    "",
    " ",
    "Hello world, it's 2024!  They'RE here\r\n\n\tok ",
    "<|endoftext|> aaaaaaa abababab ======= 1111111",
    "Привет, мир! 你好，世界。 مرحبا 👩‍👩‍👧 é \0\x7f�",
    "z" * bpe.MAX_FOLDED_BYTES + " " + "q" * 100_000 + " " * 5000 + "end",
    generate_text(1, 30_000),
    *(
        "".join(random.Random(seed).choices("ab éß中'\n7.", k=200))
        for seed in range(20)
    ),
]


@pytest.mark.parametrize("max_shared_words", [0, 50, bpe.MAX_CACHED_WORDS])
def test_token_ids_match_tiktoken_regardless_of_cache_size(
    spark, ranks, tokenizer, max_shared_words
):
    docs = make_documents_df(spark, [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])])
    encoded_df = bpe.encode_documents(docs, ranks, max_shared_words)
    assert (
        encoded_df.columns == docs.columns
        and len(get_executed_plan(encoded_df)) < 50_000
    )
    round_trip_df = bpe.decode_documents(encoded_df, ranks).select(
        "text", "token_ids", "decoded"
    )
    assert not re.search(
        r" AS _[0-9a-f]{32}", get_executed_plan(round_trip_df)
    ), "a table would be copied into every row"
    rows = round_trip_df.collect()
    assert len(rows) == len(TEXTS) + 2
    for text, ids, decoded in rows:
        assert ids == tokenizer.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_lowest_rank_merges_first_and_whole_word_tokens_skip_merging(spark):
    tiny_ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
        b"xyz": 259,
    }
    words_df = create_local_df(
        spark,
        [(word,) for word in ("abc", "aaa", "abab", "xyz", "xyzx", "a")],
        "word string",
    )
    expected = [[97, 256], [258, 97], [257, 257], [259], [120, 121, 122, 120], [97]]
    assert [
        row.ids for row in bpe.encode_words(words_df, tiny_ranks).collect()
    ] == expected
    assert "Exchange" not in get_executed_plan(
        bpe.encode_documents(make_documents_from_texts(spark, ["abc abc"]), tiny_ranks)
    )
    assert (
        bpe.encode_documents(make_documents_from_texts(spark, []), tiny_ranks).collect()
        == []
    )


def test_decode_preserves_partial_characters_and_replaces_unknown_ids(spark, ranks):
    ids_df = create_local_df(
        spark,
        [([ranks[b"\xc3"]],), ([-1, None, 10**6],), (None,)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode_documents(ids_df, ranks).collect()] == [
        b"\xc3",
        "���".encode(),
        None,
    ]


def test_corpus_round_trips(spark, medium_dir, tokenizer):
    rows_by_id = collect_by_id(bpe_round_trip(spark, medium_dir))
    texts = read_texts(medium_dir)
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = tokenizer.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        assert tuple(rows_by_id[doc_id]) == (doc_id, len(ids), *digests)
