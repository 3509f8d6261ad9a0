"""Tests for the quality rule ensemble: text statistics, rule extraction and held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    collect_ids_and_texts,
    make_documents_from_texts,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tillage.llm.quality import (
    RuleEnsemble,
    drop_low_quality,
    fit_lasso_logistic,
    score_documents,
    train_rule_ensemble,
    extract_rules,
)
from tillage.llm.queries import quality_scores
from tillage.llm.tables import LABELS
from tillage.llm.text_statistics import STATISTICS, text_statistics
from tillage.llm.trees import Split, bounded_sample
from tillage.session import create_local_df

# Every third text is low quality: a single repeated word.
TEXTS = [
    generate_text(seed) if seed % 3 else f"{generate_text(seed, 1)} " * 50
    for seed in range(90)
]


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, quality int")
    )


@pytest.fixture(scope="module")
def known(spark):
    edge_cases = [(None, 1), (70, None), (71, 5), (1, 1), (999, 0)]
    return labels(spark, [(seed, int(seed % 3 > 0)) for seed in range(60)] + edge_cases)


@pytest.fixture(scope="module")
def model(spark, known):
    return train_rule_ensemble(make_documents_from_texts(spark, TEXTS), known)


def test_text_statistics_match_hand_computed_values(spark):
    rows = (
        make_documents_from_texts(spark, ["Go go go 42!\nnews $\nnews $", None, ""])
        .select(text_statistics("text"))
        .collect()
    )
    expected = [
        26,
        1 / 26,
        2 / 26,
        7 / 26,
        1 / 26,
        2 / 26,
        16 / 6,
        4 / 6,
        4 / 6,
        2 / 6,
        2 / 6,
        0,
        8,
        6 / 24,
        1 / 3,
    ]
    assert list(rows[0][0]) == pytest.approx(expected)
    assert list(rows[1][0]) == list(rows[2][0]) == [0] * len(STATISTICS)


def test_extracts_one_rule_per_non_root_node():
    tree = Split("a", 5.0, Split("a", 2.0, 0.0, 1.0), 1.0)
    assert list(extract_rules(tree)) == [
        (("a", "<=", 5.0),),
        (("a", "<=", 2.0),),
        (("a", "<=", 5.0), ("a", ">", 2.0)),
        (("a", ">", 5.0),),
    ]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    counts = np.full(400, 10)
    penalty = 0.02
    rule_matrix = rng.random((400, 30)) < 0.4
    positive_counts = rng.binomial(
        counts, 1 / (1 + np.exp(1 - 3 * rule_matrix[:, 0] + 2 * rule_matrix[:, 1]))
    )
    intercept, weights = fit_lasso_logistic(
        rule_matrix, positive_counts, counts, penalty
    )
    residuals = (
        counts / (1 + np.exp(-intercept - rule_matrix @ weights)) - positive_counts
    ) / counts.sum()
    assert np.flatnonzero(weights).tolist() == [
        0,
        1,
    ] and residuals.sum() == pytest.approx(0, abs=1e-8)
    assert (residuals @ rule_matrix)[:2] == pytest.approx(
        [-penalty, penalty]
    ) and np.abs(residuals @ rule_matrix)[2:].max() < penalty


def test_classifies_unseen_texts_without_shuffle(spark, model):
    scored_df = score_documents(make_documents_from_texts(spark, TEXTS), model)
    assert [row.predicted for _, row in sorted(collect_by_id(scored_df).items())] == [
        int(seed % 3 > 0) for seed in range(90)
    ]
    assert "Exchange" not in get_executed_plan(scored_df)
    assert get_executed_plan(scored_df).count("ArrowEvalPython") == 1


def test_scoring_sums_weights_of_matching_rules(spark):
    rules = (
        (("characters", ">", 2.0),),
        (("characters", "<=", 4.0), ("digit_share", ">", 0.0)),
    )
    scored_df = score_documents(
        make_documents_from_texts(spark, ["a", "1", "a 1", "abcde1"]),
        RuleEnsemble(-1.0, rules, (1.0, 2.5)),
    )
    expected = [1 / (1 + math.exp(-log_odds)) for log_odds in (-1, 1.5, 2.5, 0)]
    assert [row.score for row in scored_df.collect()] == pytest.approx(expected)
    assert [row.predicted for row in scored_df.collect()] == [0, 1, 1, 1]


def test_model_is_independent_of_partitioning_and_round_trips_through_json(
    spark, model, known
):
    retrained_model = train_rule_ensemble(
        make_documents_from_texts(spark, TEXTS).repartition(5), known.repartition(3)
    )
    assert retrained_model == model == RuleEnsemble.from_json(model.to_json())
    assert len(model.describe().splitlines()) == len(model.rules) + 1


def test_high_penalty_eliminates_all_rules(spark, known):
    assert (
        train_rule_ensemble(
            make_documents_from_texts(spark, TEXTS), known, penalty=1.0
        ).rules
        == ()
    )


@pytest.mark.parametrize(
    "rows, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, score):
    docs_df = make_documents_from_texts(spark, TEXTS[:3])
    scored_df = score_documents(
        docs_df, train_rule_ensemble(docs_df, labels(spark, rows))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    rows = [
        (None, TEXTS[1]),
        (1, None),
        (2, ""),
        (3, TEXTS[2]),
        (3, TEXTS[2]),
        (4, "spam " * 400_000),
    ]
    docs_df = make_documents_df(spark, rows)
    scores = [row.score for row in score_documents(docs_df, model).collect()]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[1] == scores[2]
        and scores[5] < 0.5
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_ids_and_texts(filtered_df) == sorted(
        (row for row, score in zip(rows, scores) if score >= 0.5), key=repr
    )
    assert score_documents(make_documents_df(spark, []), model).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 100, seed=1).collect()
        for num_partitions in (1, 7)
    )
    assert len(single_partition_sample) == 100 and sorted(
        single_partition_sample
    ) == sorted(multi_partition_sample)


def test_held_out_recall_on_corpus(spark, medium_dir):
    held_out_df = (
        quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(LABELS.read(spark, medium_dir), "doc_id")
    )
    recalls = dict(
        held_out_df.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert recalls[0] >= 0.85 and recalls[1] >= 0.97
