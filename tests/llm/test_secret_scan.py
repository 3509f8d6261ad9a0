"""Tests for secret candidates, their features and the forest classifier. All credentials are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_native_plan,
    make_documents_df,
    make_documents_from_texts,
    get_executed_plan,
    generate_text,
)
from tillage.llm.secret_scan import (
    finding_features,
    scan_secrets,
    find_secret_candidates,
    train_secret_forest,
)
from tillage.llm.trees import Split, tree_sql
from tillage.session import create_local_df

SCHEMA = "candidate string, path string, before string, after string, is_secret boolean"


def random_key(seed, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=24 + seed % 16))


def finding(seed):
    """Return a labelled finding: a secret, or a false positive that differs only in its words, path or context."""
    key = random_key(seed)
    digest = random_key(seed, "0123456789abcdef")
    return [
        (key, "web", 'api_key = "', '"', True),
        (digest, "web", 'token = "', '"', True),
        (digest, "web", 'commit = "', '"', False),
        (key, "tests/data.py", 'api_key = "', '"', False),
        ("your_secret_token_here", "web", 'token = "', '"', False),
        (
            random_key(seed, "aeiounrst"),
            "web",
            generate_text(seed, 4) + " ",
            " and so on",
            False,
        ),
    ][seed % 6]


@pytest.fixture(scope="module")
def forest(spark):
    edge_cases = [
        (None, None, None, None, False),
        ("unlabelled", "web", "", "", None),
        finding(0),
    ]
    return train_secret_forest(
        create_local_df(spark, [*map(finding, range(600)), *edge_cases], SCHEMA),
        max_examples=400,
    )


def test_candidates_include_offset_and_context(spark):
    key = random_key(0)
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{random_key(1)}\n-----END RSA PRIVATE KEY-----"
    texts = [
        f"é😀 my_long_variable_name={key} end",
        "password: 'p@ss;word' or short: abc, see https://app:hunter2222@host",
        f"{pem_block} and {key}==.",
    ]
    candidates = find_secret_candidates(
        make_documents_from_texts(spark, texts)
    ).collect()
    expected = [
        "my_long_variable_name",
        key,
        "p@ss;word",
        "hunter2222",
        pem_block,
        f"{key}==",
    ]
    assert [row.candidate for row in candidates] == expected
    assert all(
        texts[row.doc_id][row.start :].startswith(row.candidate) for row in candidates
    )
    assert (candidates[1].before, candidates[1].after, candidates[1].path) == (
        "é😀 my_long_variable_name=",
        " end",
        "web",
    )


def test_finding_features_match_hand_computed_values(spark):
    df = create_local_df(
        spark,
        [("yourKey_77", "docs/a.yml", 'a sample: sha1 token = "', '"', None)],
        SCHEMA,
    )
    features = df.select(finding_features()).first()[0].asDict()
    assert {name: value for name, value in features.items() if value} == pytest.approx(
        {
            "candidate_length": 10,
            "digit_share": 0.2,
            "capital_share": 0.1,
            "hex_share": 0.3,
            "case_transitions": 0.1,
            "sign_transitions": 0.2,
            "standstills": 0.1,
            "dictionary_coverage": 0.7,
            **dict.fromkeys(
                ["is_assigned", "is_quoted", "sample_path", "config_path"], 1
            ),
            **dict.fromkeys(["secret_word_before", "digest_word_before"], 1),
            **dict.fromkeys(
                ["secret_word_nearby", "digest_word_nearby", "example_word_nearby"], 1
            ),
        }
    )


def test_tree_sql_takes_lower_branch_at_threshold(spark):
    tree = Split("id", 1.0, 0.25, Split("id", 2.5, 1e-05, 1.0))
    assert [
        row[0] for row in spark.range(4).select(F.expr(tree_sql(tree))).collect()
    ] == [0.25, 0.25, 1e-05, 1.0]


def test_classifies_held_out_findings(spark, forest):
    scored_rows = forest.score(
        create_local_df(spark, list(map(finding, range(1000, 1300))), SCHEMA)
    ).collect()
    assert sum((row.probability >= 0.5) == row.is_secret for row in scored_rows) >= 297


def test_scan_filters_false_positives_and_handles_edge_cases(spark, forest):
    key = random_key(5000)
    secret_text = f'api_key = "{key}"'
    benign_text = f'commit = "{random_key(5001, "0123456789abcdef")}" ' + "a" * 200_000
    long_text = generate_text(1, 100_000)
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, benign_text),
            (4, secret_text),
            (4, secret_text),
            (None, f"{long_text} {secret_text}"),
        ],
    )
    findings_df = scan_secrets(
        docs_df.withColumn("source", F.when(F.col("doc_id") < 4, "web")), forest
    )
    expected_locations = [(4, 11), (4, 11), (None, len(long_text) + 12)]
    assert [tuple(row)[:4] for row in findings_df.collect()] == [
        (*location, len(key), key[:3]) for location in expected_locations
    ]
    assert_native_plan(findings_df)
    assert "Exchange" not in get_executed_plan(findings_df)
    assert scan_secrets(make_documents_df(spark, []), forest).collect() == []


def test_untrained_forest_treats_candidates_as_secrets(spark):
    untrained_forest = train_secret_forest(create_local_df(spark, [], SCHEMA))
    assert (
        scan_secrets(
            make_documents_from_texts(spark, ["incomprehensibilities"]),
            untrained_forest,
        )
        .first()
        .probability
        == 1
    )
