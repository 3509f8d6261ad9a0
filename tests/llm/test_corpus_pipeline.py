"""End-to-end pipeline tests on a synthetic corpus with one case per stage, plus edge-case rows."""

import pytest

import corpus_pipeline
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import write_parquet
from tillage.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tillage.storage.scratch import stage

ITEM = generate_text(900, 30)
LONG = generate_text(901, 5000)
CLEAN_TEXTS = {seed: generate_text(seed, 40 + 9 * seed) for seed in range(60)} | {
    None: generate_text(902),
    300: LONG,
}
LOW_QUALITY_TEXTS = {
    100 + seed: f"{generate_text(seed, 1)}$$$ " * (10 + 9 * seed) for seed in range(60)
}
LOW_QUALITY_TEXTS |= {200 + seed: "" if seed % 2 else None for seed in range(30)}
CASES = {
    -1: CLEAN_TEXTS[5].replace("a", "A", 1),
    301: LONG + " Appended.",
    302: f"{generate_text(903)} {ITEM}",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (doc_id, text, None, "web", None)
        for doc_id, text in (CLEAN_TEXTS | LOW_QUALITY_TEXTS | CASES).items()
    ]
    write_parquet(DOCUMENTS.path(data_dir), [*rows, rows[7]], DOCUMENTS.schema)
    write_parquet(
        LABELS.path(data_dir),
        [
            (doc_id, int(doc_id in CLEAN_TEXTS))
            for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
        ],
        LABELS.schema,
    )
    write_parquet(BENCHMARK.path(data_dir), [(1, ITEM)], BENCHMARK.schema)
    return data_dir


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs = with_conflicting_columns(DOCUMENTS.read(spark, corpus_dir))
    remaining_ids = {*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *CASES}
    for (_, apply_stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(LOW_QUALITY_TEXTS), {-1}, {301}, {302}]
    ):
        filtered_df = stage(apply_stage(spark, docs, corpus_dir))
        remaining_ids -= removed_ids
        assert (
            filtered_df.dtypes == docs.dtypes
            and {row.doc_id for row in filtered_df.collect()} == remaining_ids
        )
        docs = filtered_df
    assert corpus_pipeline.tokenize(spark, docs, corpus_dir).count() == len(CLEAN_TEXTS)


def test_run_returns_tokenized_clean_documents(spark, corpus_dir, tokenizer):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert len(rows) == len(CLEAN_TEXTS) and all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in rows
    )
    assert all(
        row.token_ids == tokenizer.encode_ordinary(CLEAN_TEXTS[row.doc_id])
        for row in rows
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        write_parquet(table.path(tmp_path), [], table.schema)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
