"""Tests for data splits, feature encoding, models, run tracking and scoring."""

import math
from datetime import date
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from tests.awkward_tables import LABEL_EDGE_CASES
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_purchase,
    make_purchases_df,
    record,
    run_sql,
    setting,
    write_tables,
)
from tillage.ml import dataset, queries, training
from tillage.ml.encoding import MAX_LABELS_SETTING, FeatureEncoding, TooManyLabelsError
from tillage.ml.models import ForestSize, fit_forest
from tillage.ml.sql import BASELINE_ERRORS, MODEL_ROWS
from tillage.operators.cleaning import clean
from tillage.operators.sql import SILVER, analytics_subquery
from tillage.plans.queries import gold_job
from tillage.schemas import PURCHASE_COLUMNS, RUN_LOG
from tillage.sources.raw import PURCHASES, REQUESTS
from tillage.streaming.queries import stream_score_requests

SMALL_FOREST = ForestSize(num_trees=5, max_depth=5)
INPUTS = ["age", "income", "education", "product_category"]
AGES = range(20, 100)
SEGMENT_KEYS = ["age_group", "income_category"]

TRAINING_QUERIES = [
    queries.forest_predictions,
    queries.boosted_predictions,
    queries.forest_feature_importance,
    queries.forest_time_backtest,
    stream_score_requests,
    gold_job,
]


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return queries.training_data(spark, small_dir)


@pytest.fixture(scope="module")
def model(data):
    return fit_forest(data.train, data.encoding, SMALL_FOREST)


@pytest.fixture(scope="module")
def bar(small_dir):
    """Return the RMSE threshold a model must beat: 90% of the category-mean baseline's error."""
    return (
        0.9
        * {row[0]: row[2] for row in run_sql(BASELINE_ERRORS, small_dir).fetchall()}[
            "category_mean"
        ]
    )


def rmse(pdf):
    return math.sqrt(((pdf.prediction - pdf.purchase_amount) ** 2).mean())


def test_split_holds_out_20_percent_of_each_group(spark, medium_dir):
    split_df = queries.train_test_split(spark, medium_dir)
    expected = run_sql(
        f"SELECT {', '.join(PURCHASE_COLUMNS)} FROM {MODEL_ROWS}", medium_dir
    ).fetchall()
    assert_same_rows(split_df.drop("data_split"), expected)
    for key in (F.lit("all"), "product_category", "education", F.year("purchase_date")):
        counts_df = split_df.groupBy(key).agg(
            F.count("*"), F.expr("count_if(data_split = 'test')")
        )
        for _, count, test_count in counts_df.collect():
            assert abs(test_count - 0.2 * count) <= 2 * math.sqrt(count) + 1


def test_split_depends_on_seed_not_partitioning_or_duplicates(spark, small_dir):
    raw_df = PURCHASES.read(spark, small_dir)

    def collect_test_rows(df, **options):
        split_df = dataset.with_split(dataset.filter_model_rows(clean(df)), **options)
        return set(split_df.where(dataset.in_split("test")).collect())

    assert collect_test_rows(raw_df) == collect_test_rows(
        raw_df.union(raw_df).repartition(13)
    )
    assert collect_test_rows(raw_df) == collect_test_rows(raw_df, validation_share=0.25)
    assert collect_test_rows(raw_df) != collect_test_rows(raw_df, seed=7)


def test_validation_split_takes_requested_fraction_of_training_rows(data):
    sizes = dict(
        dataset.with_split(data.train, validation_share=0.25)
        .groupBy("data_split")
        .count()
        .collect()
    )
    count = data.train.count()
    assert sizes["train"] + sizes["validation"] == count
    assert abs(sizes["validation"] - 0.25 * count) <= 2 * math.sqrt(count)


def test_encoding_matches_mllib_pipeline(spark, data):
    input_cols = list(dataset.CATEGORICAL_FEATURES)
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in input_cols] for suffix in ("rank", "hot")
    )
    stages = [
        StringIndexer(inputCols=input_cols, outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *dataset.NUMERIC_FEATURES], outputCol="stock"
        ),
    ]
    mllib_df = Pipeline(stages=stages).fit(data.rows).transform(data.rows)
    for encoder in (data.encoding, data.encoding.to_pipeline_model(spark)):
        assert all(
            row.features == row.stock for row in encoder.transform(mllib_df).collect()
        )


def test_one_hot_encoding_drops_last_unseen_and_constant_labels(spark):
    train_rows = [
        make_purchase(category="b", amount=1.0),
        *(make_purchase(category=label) for label in "bca"),
    ]
    encoding = FeatureEncoding.fit(clean(make_purchases_df(spark, *train_rows)))
    encoded_df = encoding.transform(
        clean(
            make_purchases_df(
                spark, *(make_purchase(category=label) for label in "abcz")
            )
        )
    )
    vectors = {
        row.product_category: row.features.toArray().tolist()
        for row in encoded_df.collect()
    }
    expected_one_hot = {"b": [1, 0], "a": [0, 1], "c": [0, 0], "z": [0, 0]}
    assert vectors == {
        label: [*one_hot, 40, 50000] for label, one_hot in expected_one_hot.items()
    }


@pytest.mark.parametrize("more", [0, 60])
def test_encodes_arbitrary_strings_at_low_and_high_cardinality(spark, more):
    labels = sorted(
        [
            *filter(None, LABEL_EDGE_CASES),
            "it's",
            "${env:HOME}",
            *(f"label {i}" for i in range(more)),
        ]
    )
    encoding = FeatureEncoding.fit(
        clean(
            make_purchases_df(
                spark, *(make_purchase(category=label) for label in labels)
            )
        )
    )
    df = clean(
        make_purchases_df(
            spark, *(make_purchase(category=label) for label in [*labels, "unseen"])
        )
    )
    for label, features in df.select("product_category", encoding.features()).collect():
        assert features == [
            *(float(label == known_label) for known_label in labels[:-1]),
            40,
            50000,
        ]


def test_rejects_too_many_labels(spark, data):
    with pytest.raises(TooManyLabelsError):
        FeatureEncoding.fit(data.rows, max_labels=10)
    with setting(spark, MAX_LABELS_SETTING, "10"), pytest.raises(TooManyLabelsError):
        training.TrainingData.prepare(data.rows)


def least_squares_by_segment(data_dir):
    pdf = run_sql(f"FROM {MODEL_ROWS}", data_dir).df()
    if pdf.empty:
        return []
    design_matrix = (
        pd.get_dummies(pdf[[*INPUTS, *SEGMENT_KEYS]]).assign(constant=1).to_numpy(float)
    )
    design_matrix /= np.abs(design_matrix).max(0)
    pdf["prediction"] = (
        design_matrix
        @ np.linalg.lstsq(design_matrix, pdf.purchase_amount.to_numpy())[0]
    )
    return [
        (
            *segment,
            len(group),
            float(group.purchase_amount.mean()),
            float(group.prediction.mean()),
            rmse(group),
        )
        for segment, group in pdf.groupby(SEGMENT_KEYS)
    ]


def test_linear_model_matches_least_squares_fit(spark, any_data_dir):
    assert_same_rows(
        queries.linear_amount_model(spark, any_data_dir),
        least_squares_by_segment(any_data_dir),
        1e-7,
    )


@pytest.mark.parametrize("count", [1, 2, 7, 200])
def test_linear_model_handles_collinear_features(spark, tmp_path, count):
    samples = np.random.default_rng(count).integers(1, 70, size=(count, 3)).tolist()
    rows = [
        make_purchase(18 + a, 2500.0 * a, f"e{b % 4}", float(c), category=f"c{b % 4}")
        for a, b, c in samples
    ]
    data_dir = write_tables(tmp_path, customer_purchases=rows)
    assert_same_rows(
        queries.linear_amount_model(spark, data_dir),
        least_squares_by_segment(data_dir),
        1e-7,
    )


@pytest.mark.parametrize(
    "query", [queries.forest_predictions, queries.boosted_predictions]
)
def test_tree_models_beat_category_mean_baseline_on_test_set(
    spark, small_dir, data, bar, query
):
    predictions_df = query(spark, small_dir)
    assert_same_rows(
        predictions_df.drop("prediction"),
        data.rows.select(*PURCHASE_COLUMNS, "data_split"),
    )
    pdf = predictions_df.toPandas()
    test_pdf = pdf[pdf.data_split == "test"]
    assert (pdf.prediction.isna() == (pdf.data_split == "train")).all()
    assert test_pdf.groupby(INPUTS).prediction.nunique().max() == 1
    assert 0 < rmse(test_pdf) < bar


def test_forest_is_independent_of_partitioning(data, model):
    refitted_model = fit_forest(data.train.repartition(3), data.encoding, SMALL_FOREST)
    assert_same_rows(refitted_model.predict(data.test), model.predict(data.test))


def test_feature_importances_sum_to_one_and_rank_category_first(spark, small_dir, data):
    rows = queries.forest_feature_importance(spark, small_dir).collect()
    importances = {row.column_name: row.importance for row in rows}
    assert sum(importances.values()) == pytest.approx(1)
    assert max(importances, key=importances.get) == "product_category"
    assert importances["income"] > importances["education"] >= 0
    one_hot_sizes = {
        name: data.rows.select(name).distinct().count() - 1
        for name in dataset.CATEGORICAL_FEATURES
    }
    assert {row.column_name: row.slots for row in rows} == {
        **one_hot_sizes,
        "age": 1,
        "income": 1,
    }


def test_gold_job_returns_tables_and_rmse_below_threshold(spark, small_dir, bar):
    result_df = gold_job(spark, small_dir)
    statement = f"""SELECT * EXCLUDE (distinct_ages), if(table_name = 'product_analytics', distinct_ages, NULL), NULL
        FROM {analytics_subquery(SILVER)}"""
    assert_same_rows(
        result_df.where("table_name <> 'model'"),
        run_sql(statement, small_dir).fetchall(),
    )
    (row,) = result_df.where("table_name = 'model'").collect()
    assert set(row[1:-1]) == {None}
    assert 0 < row.rmse < bar


def test_only_test_rows_are_scored(data, model):
    predictions_df = data.with_predictions(model).where("prediction IS NOT NULL")
    assert_same_rows(predictions_df, model.predict(data.test), tolerance=0)


def test_backtest_beats_category_mean_baseline(spark, small_dir, data, bar):
    predictions_df = queries.forest_time_backtest(spark, small_dir)
    assert_same_rows(
        predictions_df.drop("prediction"),
        data.rows.where("purchase_year = 2024").select(*PURCHASE_COLUMNS),
    )
    assert rmse(predictions_df.toPandas()) < bar


def test_backtest_does_not_leak_data_from_outside_training_window(spark):
    train_rows = [
        make_purchase(age=age, amount=7.0, day=date(2020 + age % 4, 1, 1))
        for age in range(20, 60)
    ]
    excluded_rows = [
        make_purchase(amount=900.0, day=day)
        for day in (None, date(2019, 12, 31), date(2025, 1, 1))
    ]
    test_row = make_purchase(amount=500.0, day=date(2024, 1, 1), category="unseen")
    predictions_df = training.backtest_forest(
        clean(make_purchases_df(spark, *train_rows, *excluded_rows, test_row)),
        2020,
        2024,
        SMALL_FOREST,
    )
    assert_same_rows(
        predictions_df.select(*PURCHASE_COLUMNS, "prediction"), [(*test_row, 7.0)]
    )


def test_forest_trained_on_tiny_dataset_predicts_within_target_range(spark):
    df = clean(
        make_purchases_df(
            spark, make_purchase(amount=100.0), make_purchase(amount=101.0)
        )
    )
    for row in fit_forest(df, FeatureEncoding.fit(df)).predict(df).collect():
        assert 100 <= row.prediction <= 101


def test_predict_does_not_shuffle(data, model):
    assert "Exchange" not in get_final_plan(model.predict(data.rows))


def test_forest_scores_identical_inputs_contiguously_and_matches_mllib(data, model):
    mllib_df = model.regressor.transform(data.encoding.transform(data.rows)).drop(
        "features"
    )
    assert_same_rows(model.predict(data.rows), mllib_df, tolerance=0)
    feature_rows = [
        row[:-1]
        for row in model.predict(data.rows.coalesce(1))
        .select(*INPUTS, "prediction")
        .collect()
    ]
    assert (
        len(list(groupby(feature_rows))) == len(set(feature_rows)) < len(feature_rows)
    )


@pytest.mark.parametrize("query", TRAINING_QUERIES, ids=lambda query: query.__name__)
def test_empty_training_set_yields_no_predictions_or_rmse(spark, empty_dir, query):
    for row in query(spark, empty_dir).collect():
        assert all(
            value is None
            for name, value in row.asDict().items()
            if name.endswith(("rmse", "prediction"))
        )
