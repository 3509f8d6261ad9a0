"""Test exact deduplication: fuse filters, snapshots and duplicate groups."""

import hashlib
from unittest import mock

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    collect_ids_and_texts,
    make_documents_from_texts,
)
from tests.support import assert_same_rows, setting
from tillage.llm.exact_dedup import (
    Batch,
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_new_documents,
)
from tillage.llm.fuse_filter import FuseFilter
from tillage.llm.queries import exact_duplicate_groups
from tillage.llm.sql import EXACT_DUPLICATE_GROUPS
from tillage.storage import scratch

LONG_TEXT = "word " * 200_000

# Input id and text, followed by the expected canonical id, group size and whether the row is kept.
CASES = [
    (1, "Same", 20, 3, False),
    (9, "sAME", 20, 3, False),
    (20, "same", 20, 3, True),
    (2, "É", 2, 1, True),
    (3, "é", 3, 1, True),
    (4, None, 19, 2, False),
    (19, "", 19, 2, True),
    (5, "same ", 5, 1, True),
    (6, LONG_TEXT + "a", 18, 2, False),
    (7, LONG_TEXT + "b", 7, 1, True),
    (18, LONG_TEXT + "A", 18, 2, True),
    (10, "twice", 10, 2, True),
    (10, "twice", 10, 2, False),
    (None, "no id", 12, 2, False),
    (12, "no id", 12, 2, True),
    (None, "alone", None, 1, True),
]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000), [size]
    )
    fuse_filter = FuseFilter.of(np.tile(keys, 2))
    assert fuse_filter.may_hold(keys).all()
    assert fuse_filter.may_hold(absent_keys).mean() == pytest.approx(1 / 256, rel=0.3)
    assert size < 100_000 or len(fuse_filter.cells) < 1.2 * size


@pytest.mark.parametrize("batches", [1, 3])
def test_duplicate_groups_are_independent_of_batch_count(spark, batches):
    expected = [
        (case[0], *case[2:], hashlib.sha256((case[1] or "").encode().lower()).digest())
        for case in CASES
    ]
    assert_same_rows(
        find_exact_duplicates(
            make_documents_df(spark, [case[:2] for case in CASES]), batches
        ),
        expected,
    )


def test_keeps_one_full_row_per_text_with_broadcast_disabled(spark):
    docs = make_documents_df(spark, [case[:2] for case in CASES])
    with mock.patch.object(scratch, "MAX_SMALL_BYTES", -1), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        deduplicated_df = drop_exact_duplicates(docs)
        assert deduplicated_df.columns == docs.columns
        assert collect_ids_and_texts(deduplicated_df) == sorted(
            (case[:2] for case in CASES if case[4]), key=repr
        )


def test_empty_input_returns_empty_result(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_snapshots_prefilter_new_batch_and_confirm_duplicates_by_bytes(spark, tmp_path):
    existing_df = make_documents_from_texts(spark, [f"old {i}" for i in range(2000)])
    Batch.of(existing_df).seal(str(tmp_path / "old"), keys_per_filter=100)
    snapshot = Snapshot.open(existing_df, str(tmp_path / "old"))
    assert snapshot.filters.count() == 20

    new_rows = [(5000 + i, f"new {i}") for i in range(2000)]
    batch = Batch.of(
        make_documents_df(
            spark,
            [
                *new_rows,
                (9000, "OLD 7"),
                (9001, "old 7"),
                (9002, "old 8"),
                (1, "NEW 0"),
            ],
        )
    )
    assert 2 <= snapshot.screen(batch.groups, rows_per_task=30).count() < 30
    empty_snapshot = Batch.of(make_documents_df(spark, [])).seal(
        str(tmp_path / "empty")
    )
    assert collect_ids_and_texts(
        find_new_documents(batch, [empty_snapshot, snapshot])
    ) == sorted(new_rows, key=repr)

    # Simulate a hash collision (same digest, different text) by swapping the snapshot's documents.
    collision_snapshot = Snapshot.open(
        make_documents_df(spark, [(7, "other bytes"), (8, "old 8")]),
        str(tmp_path / "old"),
    )
    assert [
        row.known.leader.doc_id for row in collision_snapshot.copies_in(batch).collect()
    ] == [8]


def test_corpus_duplicate_groups_match_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(EXACT_DUPLICATE_GROUPS)
    result_df = exact_duplicate_groups(spark, medium_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
