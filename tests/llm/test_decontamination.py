"""Test sliding SimHash and the Hamming index against brute force, and leak detection on synthetic documents."""

import math
import random
import re
from collections import Counter
from itertools import product
from unittest import mock

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    collect_ids_and_texts,
    make_documents_from_texts,
    get_executed_plan,
    generate_text,
    read_texts,
)
from tests.support import assert_same_rows
from tillage.llm.decontamination import (
    HammingIndex,
    LeakSearchConfig,
    SlidingSimHash,
    drop_contaminated,
    find_leaks,
)
from tillage.llm.fuse_filter import mix64
from tillage.llm.queries import benchmark_leaks
from tillage.session import create_local_df


def make_benchmark_df(spark, rows):
    return create_local_df(
        spark,
        [(*row, "extra") for row in rows],
        "item_id bigint, text string, share string",
    )


@pytest.mark.parametrize("size", [2, 9, 255, 700])
def test_sliding_simhash_matches_per_window_majority_vote(size):
    word_hashes = np.random.default_rng(size).integers(0, 2**64, 1500, np.uint64)
    bits = (
        mix64(word_hashes[:-1] * np.uint64(31) + word_hashes[1:])[:, None]
        >> np.arange(64, dtype=np.uint64)
    ) & 1
    votes = (
        2 * bits[i : i + size - 1].sum(axis=0) > size - 1
        for i in range(len(word_hashes) - size + 1)
    )
    expected = [sum(1 << int(bit) for bit in np.flatnonzero(vote)) for vote in votes]
    assert SlidingSimHash(word_hashes, size).windows(size).tolist() == expected
    assert len(SlidingSimHash(word_hashes[: size - 1], size).windows(size)) == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 10])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: rng.integers(radius + 3)])
        for _ in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = {
        (*pair, distances[tuple(pair)])
        for pair in np.argwhere(distances <= radius).tolist()
    }
    assert HammingIndex(fingerprints, radius).search(queries) == expected


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(size_step=1, max_share_bytes=3000)]
)
def test_finds_items_of_varying_length_at_correct_offsets(spark, search):
    lengths = [5, 6, 11, 14, 26, 40, 59, 130, 300, 700]
    items = [
        (i, generate_text(100 + i, num_words)) for i, num_words in enumerate(lengths)
    ]
    texts = [
        f"{generate_text(i, 7 * i)} {item} {generate_text(50 + i, 9 - i)}"
        for i, item in items
    ]
    docs = make_documents_from_texts(spark, [*texts, generate_text(99, 500)])
    benchmark_df = make_benchmark_df(spark, items)
    expected = [(i, i, 1.0, 7 * i, num_words) for i, num_words in enumerate(lengths)]
    assert_same_rows(find_leaks(docs, benchmark_df, search), expected)
    assert collect_ids_and_texts(drop_contaminated(docs, benchmark_df, search)) == [
        (10, generate_text(99, 500))
    ]


def test_finds_reformatted_and_edited_items_but_not_fragments(spark):
    item = generate_text(7, 60)
    words = item.split()
    edited_texts = [
        " ".join([*words[:i], "swapped", *words[i + 1 :]]) for i in range(60)
    ]
    clean_texts = [
        " ".join(words[:30]),
        " ".join(words[30:]),
        " ".join(reversed(words)),
    ]
    texts = [" |\n".join(words).upper(), *edited_texts, *clean_texts]
    docs = make_documents_from_texts(
        spark,
        [
            f"{generate_text(seed)} {text} {generate_text(seed + 99)}"
            for seed, text in enumerate(texts, 10)
        ],
    )
    similarity_by_id = {
        row.doc_id: row.similarity
        for row in find_leaks(docs, make_benchmark_df(spark, [(1, item)])).collect()
    }
    assert (
        similarity_by_id[0] == 1
        and max(similarity_by_id) <= 60
        and len(similarity_by_id) >= 0.9 * 61
    )
    assert min(similarity_by_id.values()) == pytest.approx(51 / 56)


def find_leaks_brute_force(texts, items, threshold):
    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def compute_normalized_tfidf(words):
        weights = {
            key: n * math.log1p(len(items) / max(doc_freq[key], 1))
            for key, n in count_shingles(words).items()
        }
        norm = math.hypot(*weights.values())
        return {key: weight / norm for key, weight in weights.items()}

    def iter_passages(text, item):
        yield from (
            text[start : start + len(item)]
            for start in range(max(len(text) - len(item), 0) + 1)
        )
        pairs = product(range(len(text) - 4), range(len(item) - 4))
        aligned_starts = {
            i - offset
            for i, offset in pairs
            if text[i : i + 5] == item[offset : offset + 5]
        }
        yield from (text[max(start, 0) : start + len(item)] for start in aligned_starts)

    doc_freq = Counter(key for item in items for key in count_shingles(item))
    leaks = {}
    for item_id, item in enumerate(items):
        item_vector = compute_normalized_tfidf(item)
        for doc_id, text in enumerate(texts):
            if item_vector.keys() & count_shingles(text).keys():
                vectors = map(compute_normalized_tfidf, iter_passages(text, item))
                max_similarity = max(
                    sum(
                        weight * item_vector.get(key, 0)
                        for key, weight in vector.items()
                    )
                    for vector in vectors
                )
                if round(max_similarity, 9) >= threshold:
                    leaks[doc_id, item_id] = max_similarity
    return leaks


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(min_similarity=0.5, max_share_bytes=2000)],
)
def test_find_leaks_matches_brute_force_on_edited_and_truncated_items(spark, search):
    # The items and their edits are synthetic. Some items are repetitive and some share a prefix.
    def generate_words(seed, count):
        return re.findall(r"\w+", generate_text(seed, count).casefold())

    items = [generate_words(size, size) for size in (5, 15, 26, 38, 47, 59, 90)]
    items += [
        generate_words(1, 3) * 9,
        generate_words(2, 7) * 3 + generate_words(3, 9),
        *(generate_words(4, 20) + generate_words(seed, 12) for seed in (6, 7, 8)),
    ]
    rng, texts = random.Random(0), []
    for item in items * 3:
        pos, num_trimmed = rng.randrange(len(item)), rng.randint(1, len(item) // 3)
        edits = [
            item[:pos] + ["changed"] * inserted + item[pos + deleted :]
            for deleted, inserted in ((3, 3), (0, 2), (2, 0))
        ]
        for passage in (
            *edits,
            item[num_trimmed:],
            item[:-num_trimmed],
            item[:-num_trimmed] * 2,
        ):
            prefix, suffix = (
                generate_words(rng.random(), rng.choice([0, 2, 30])) for _ in range(2)
            )
            texts.append(prefix + passage + suffix)
    leaks_df = find_leaks(
        make_documents_from_texts(spark, map(" ".join, texts)),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
        search,
    )
    expected = find_leaks_brute_force(texts, items, search.min_similarity)
    assert len(expected) > 50
    assert {
        (row.doc_id, row.item_id): row.similarity for row in leaks_df.collect()
    } == pytest.approx(expected)


def test_finds_item_from_any_of_its_windows(spark):
    search = LeakSearchConfig(radius=0)
    window_size = search.window_words(200)
    words = generate_text(3, window_size + 30).split()
    assert search.window_words(len(words)) == window_size
    docs = make_documents_from_texts(
        spark, [" ".join(words[i : i + window_size]) for i in range(31)]
    )
    leaks_df = find_leaks(
        docs, make_benchmark_df(spark, [(1, " ".join(words))]), search
    )
    assert sorted(row.doc_id for row in leaks_df.collect()) == list(range(31))


def test_finds_very_long_item_at_correct_offset(spark):
    item = generate_text(4, 20_000)
    docs = make_documents_from_texts(
        spark,
        [
            f"{generate_text(5, 100)} {item} {generate_text(6, 100)}",
            generate_text(7, 30_000),
        ],
    )
    assert_same_rows(
        find_leaks(docs, make_benchmark_df(spark, [(1, item)])),
        [(0, 1, 1.0, 100, 20_000)],
    )


def test_idf_downweights_phrases_shared_by_many_items(spark):
    preamble = generate_text(1, 54)
    benchmark_df = make_benchmark_df(
        spark, [(i, f"{preamble} {generate_text(10 + i, 9)}") for i in range(20)]
    )
    docs = make_documents_from_texts(spark, [f"{preamble} {generate_text(99, 9)}"])
    shared_sq_norm = 50 * math.log(2) ** 2
    unique_sq_norm = 9 * math.log(21) ** 2
    permissive_search = LeakSearchConfig(radius=20, min_similarity=0.1)
    assert max(
        row.similarity
        for row in find_leaks(docs, benchmark_df, permissive_search).collect()
    ) == pytest.approx(shared_sq_norm / (shared_sq_norm + unique_sq_norm), abs=0.01)
    assert find_leaks(docs, benchmark_df).collect() == []


def test_indexes_benchmark_without_collecting_to_driver(spark):
    benchmark_df = make_benchmark_df(spark, [(i, generate_text(i)) for i in range(30)])
    docs = make_documents_from_texts(
        spark, [generate_text(3), generate_text(17), generate_text(99)]
    )
    collected_rows = []
    original_collect = type(benchmark_df).collect

    def collect_spy(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    with mock.patch.object(type(benchmark_df), "collect", collect_spy):
        leaks_df = find_leaks(
            docs, benchmark_df, LeakSearchConfig(max_share_bytes=5000)
        )
    assert len(collected_rows) <= 1
    assert_same_rows(leaks_df, [(0, 3, 1.0, 0, 60), (1, 17, 1.0, 0, 60)])


def test_handles_null_empty_duplicate_long_and_cjk_inputs(spark):
    item = generate_text(1, 20)
    chinese_item = "下列哪一项是正确的答案"
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, chinese_item),
            (2, None),
            (3, ""),
            (4, "too few words"),
        ],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too few words here and now"),
        (6, item[:60]),
        (7, item[60:]),
    ]
    long_text = f"{generate_text(2, 200_000)} {item}"
    docs = make_documents_df(
        spark,
        [
            *clean_rows,
            (None, long_text),
            (4, f"{item} {item}"),
            (4, f"{item} {item}"),
            (5, f"问{chinese_item}吗"),
        ],
    )
    expected = [
        (None, 1, 1.0, 200_000, 20),
        (4, 1, 1.0, 0, 20),
        (4, 1, 1.0, 0, 20),
        (5, None, 1.0, 1, 11),
    ]
    assert_same_rows(find_leaks(docs.coalesce(1), benchmark_df), expected)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (
        clean_df.columns == docs.columns
        and collect_ids_and_texts(clean_df) == clean_rows
        and "Exchange" not in get_executed_plan(clean_df)
    )
    assert (
        find_leaks(docs, make_benchmark_df(spark, [])).collect()
        == find_leaks(make_documents_df(spark, []), benchmark_df).collect()
        == []
    )


def test_exact_corpus_leaks_match_substring_search(spark, medium_dir):
    def read_normalized_texts(table):
        texts = read_texts(medium_dir, table)
        return {
            key: " ".join(["", *re.findall(r"\w+", text.casefold()), ""])
            for key, text in texts.items()
        }

    items = read_normalized_texts("benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents").items()
        for item_id in items
        if items[item_id] in text
    }
    leaks = benchmark_leaks(spark, medium_dir).collect()
    assert (
        expected
        and {(row.doc_id, row.item_id) for row in leaks if row.similarity == 1}
        == expected
    )
