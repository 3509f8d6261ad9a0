"""Compare SimHash fingerprints and connected components with brute-force reference implementations."""

import random
import re
from unittest import mock

import pytest
import xxhash

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    collect_ids_and_texts,
    make_documents_from_texts,
    generate_text,
    read_texts,
)
from tests.support import assert_same_rows, setting
from tillage.llm.components import find_connected_components
from tillage.llm.near_dedup import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
    simhash,
)
from tillage.llm.queries import near_duplicate_groups
from tillage.session import create_local_df
from tillage.storage import scratch


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components_brute_force(fingerprints, max_distance):
    component_ids = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        for doc_id in queue:
            for candidate_id in fingerprints.keys() - component_ids.keys():
                if (
                    fingerprints[doc_id] ^ fingerprints[candidate_id]
                ).bit_count() <= max_distance:
                    component_ids[candidate_id] = root_id
                    queue.append(candidate_id)
    return component_ids


def test_simhash_matches_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "É é\xa0x \x1c y",
        "a b c d",
        "a b c " * 300,
        generate_text(1, 70_000),
    ]
    actual = [
        row[0] % 2**64
        for row in make_documents_from_texts(spark, texts)
        .select(simhash("text"))
        .collect()
    ]
    assert actual == list(map(plain_simhash, texts))


@pytest.mark.parametrize(
    "max_distance, max_cell", [(0, 2000), (1, 2000), (2, 2000), (2, 2), (3, 2), (5, 50)]
)
def test_components_match_brute_force(spark, max_distance, max_cell):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1]
    while len(values) < 500:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_distance + 1))
        )
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in enumerate(values)
    ]
    fingerprints_df = create_local_df(
        spark, signed_rows, "doc_id long, fingerprint long"
    )
    rows = collect_by_id(group_fingerprints(fingerprints_df, max_distance, max_cell))
    expected = find_components_brute_force(dict(enumerate(values)), max_distance)
    assert {doc_id: row.component_id for doc_id, row in rows.items()} == expected
    assert all(
        row.component_size == list(expected.values()).count(row.component_id)
        for row in rows.values()
    )
    assert {doc_id for doc_id, row in rows.items() if row.kept} == set(
        expected.values()
    )


def test_connects_long_chain_and_star_graphs_without_broadcast_joins(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (999, low) for low in range(500, 600)
    ]
    with mock.patch.object(scratch, "MAX_SMALL_BYTES", -1), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        roots = dict(
            find_connected_components(
                create_local_df(spark, edges, "high long, low long")
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_handles_nulls_blank_texts_and_duplicate_ids(spark):
    text = generate_text(1, 3000)
    duplicate_text = generate_text(2)
    unique_text = generate_text(3)
    retained_rows = [(1, None), (3, text), (5, duplicate_text), (None, unique_text)]
    docs_df = make_documents_df(
        spark,
        [
            *retained_rows,
            (2, " "),
            (4, text + " more"),
            (None, text),
            (5, duplicate_text),
            (3, ""),
        ],
    )
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (3, 3, 3), (4, 3, 3), (None, 3, 3)]
    expected += [(5, 5, 2), (5, 5, 2), (None, None, 1)]
    assert_same_rows(
        find_near_duplicates(docs_df).select(
            "doc_id", "component_id", "component_size"
        ),
        expected,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_ids_and_texts(
        deduplicated_df
    ) == sorted(retained_rows, key=repr)
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_corpus_groups_match_brute_force(spark, medium_dir):
    fingerprints = {
        doc_id: plain_simhash(text) for doc_id, text in read_texts(medium_dir).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root_id)
        for doc_id, root_id in find_components_brute_force(fingerprints, 2).items()
    ]
    assert_same_rows(
        near_duplicate_groups(spark, medium_dir).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )
