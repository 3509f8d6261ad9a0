"""Trees trained on feature grid cell aggregates match those MLlib trains on individual rows."""

import math
import sys
from unittest import mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressionModel
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_feed_df,
    get_final_plan,
    make_purchase,
    make_purchases_df,
    record,
    setting,
)
from tillage.ml import models, pooling, queries, training
from tillage.ml.dataset import SEED, TARGET
from tillage.ml.encoding import FeatureEncoding
from tillage.ml.models import (
    MIN_POOLED_ROWS_SETTING,
    BoostingParams,
    ForestSize,
    fit_boosted_trees,
    fit_forest,
    fit_forests,
)
from tillage.operators.aggregates import label_counts
from tillage.operators.cleaning import clean, enrich
from tillage.plans.gold import build_gold
from tillage.plans.silver import write_silver
from tillage.schemas import PURCHASE_COLUMNS
from tillage.storage.scratch import stage
from tillage.streaming.queries import stream_score_requests
from tillage.streaming.scoring import get_live_predictions_table, score_stream

ROWS = 6000
SIZE = ForestSize(num_trees=3, max_depth=4)


def silver(spark, incomes):
    rng = np.random.default_rng(1)
    customers = zip(
        rng.choice([22, 40, 70], ROWS).tolist(), rng.choice(incomes, ROWS).tolist()
    )
    rows = [
        make_purchase(
            age,
            income,
            amount=age + income / 500 + 70 * (i % 2) + 30 * rng.random(),
            category="ab"[i % 2],
        )
        for i, (age, income) in enumerate(customers)
    ]
    return stage(clean(make_purchases_df(spark, *rows)))


@pytest.fixture(autouse=True, scope="module")
def pooled(spark):
    with setting(spark, MIN_POOLED_ROWS_SETTING, "1"):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    return silver(spark, np.linspace(1e4, 2e5, 2001))


@pytest.fixture(scope="module")
def forest(rows):
    return fit_forest(rows, FeatureEncoding.fit(rows), SIZE)


@pytest.fixture
def looked_up():
    """Spy on `AmountModel._predict_by_cell` to track per-cell prediction lookups."""
    original = models.AmountModel._predict_by_cell
    with mock.patch.object(
        models.AmountModel, "_predict_by_cell", autospec=True, side_effect=original
    ) as spy:
        yield spy


@pytest.fixture(scope="module")
def requests(spark):
    records = [
        record(i, age=10 + i, income=2000.0 * i, category=["a", "b", "c", None][i % 4])
        for i in range(90)
    ]
    return make_feed_df(spark, *records).selectExpr(
        "record_id AS request_id", "age", "income", "education", "product_category"
    )


def disable_pooling(spark):
    return setting(spark, MIN_POOLED_ROWS_SETTING, str(10**18))


def predict_with_mllib(model, rows):
    return model.regressor.transform(model.encoding.transform(rows)).drop("features")


def predict_holdout(model, data):
    return predict_with_mllib(model, data.test).unionByName(
        data.train, allowMissingColumns=True
    )


def build_pooled_points(rows, encoding, **bootstrap_options):
    grid = pooling.FeatureGrid.fit(rows, ROWS, encoding)
    partitioned_df = pooling.repartition_by_cell(
        rows, grid, rows.groupBy(grid.number()).count(), 2
    )
    return (
        grid,
        partitioned_df,
        pooling.pooled_points(partitioned_df, **bootstrap_options),
    )


def test_pooling_preserves_totals_of_cells_split_across_partitions(
    rows, forest, monkeypatch
):
    monkeypatch.setattr(pooling, "MAX_PART_ROWS", 5)
    grid, partitioned_df, points_df = build_pooled_points(rows, forest.encoding)
    agg_exprs = [
        F.expr(f"sum(purchases * pow({TARGET}, {power}))") for power in range(3)
    ]
    unpooled_df = rows.select(grid.number(), TARGET, F.lit(1.0).alias("purchases"))
    assert_same_rows(
        points_df.groupBy("cell").agg(*agg_exprs),
        unpooled_df.groupBy("cell").agg(*agg_exprs),
    )
    assert (
        partitioned_df.select("cell", F.spark_partition_id()).distinct().count()
        > partitioned_df.select("cell").distinct().count()
    )


def test_each_tree_bootstraps_rows_not_cells(spark):
    amounts = np.arange(ROWS, dtype=float)
    rows = clean(
        make_purchases_df(
            spark, *(make_purchase(amount=amount) for amount in amounts.tolist())
        )
    )
    *_, points_df = build_pooled_points(
        rows, FeatureEncoding.fit(rows), trees=1000, seed=SEED
    )
    tree_stats_df = points_df.groupBy("tree").agg(
        F.sum("purchases"), F.expr(f"sum(purchases * {TARGET}) / sum(purchases)")
    )
    _, counts, means = np.array(tree_stats_df.collect()).T
    assert [counts.mean(), means.mean()] == pytest.approx(
        [ROWS, amounts.mean()], rel=0.002
    )
    assert [counts.var(), means.var()] == pytest.approx(
        [ROWS, amounts.var() / ROWS], rel=0.15
    )


def test_trees_train_on_pooled_points_with_full_row_weight(spark, forest, tmp_path):
    forest.save(spark, str(tmp_path / "model"))
    nodes_df = spark.read.parquet(
        str(tmp_path / "model/random_forest_model/data")
    ).select("nodeData.*")
    roots = nodes_df.filter("id = 0").collect()
    assert len({root.prediction for root in roots}) == SIZE.num_trees
    for root in roots:
        assert root.impurityStats[0] == pytest.approx(ROWS, rel=0.05)
        assert root.rawCount < ROWS / 10


def test_pooled_forest_is_independent_of_partitioning(rows, forest):
    assert_same_rows(
        fit_forest(rows.repartition(5), forest.encoding, SIZE).predict(rows),
        forest.predict(rows),
        0,
    )


def test_fit_forests_shares_trees_across_sizes_and_matches_standalone_fit(rows, forest):
    small_forest, shallow_forest, full_forest = fit_forests(
        rows, forest.encoding, [ForestSize(2, 4), ForestSize(2, 1), SIZE]
    )
    assert [tree.depth for tree in shallow_forest.regressor.trees] == [1, 1]
    assert [str(tree) for tree in small_forest.regressor.trees] == [
        str(tree) for tree in full_forest.regressor.trees[:2]
    ]
    assert_same_rows(full_forest.predict(rows), forest.predict(rows), 0)


def test_saved_pooled_forest_loads_in_mllib_with_same_predictions(
    spark, rows, forest, tmp_path
):
    forest.save(spark, str(tmp_path / "model"))
    mllib_model = RandomForestRegressionModel.load(
        str(tmp_path / "model/random_forest_model")
    )
    encoded_df = PipelineModel.load(str(tmp_path / "model/feature_pipeline")).transform(
        rows
    )
    assert (
        mllib_model.getNumTrees,
        mllib_model.getMaxDepth(),
        mllib_model.getBootstrap(),
    ) == (3, 4, True)
    assert mllib_model.featureImportances.toArray().sum() == pytest.approx(1)
    assert_same_rows(
        mllib_model.transform(encoded_df).select(*rows.columns, "prediction"),
        forest.predict(rows),
        0,
    )


def test_leaf_prediction_equals_mean_target_of_its_rows(rows, forest):
    tree = fit_boosted_trees(
        rows, forest.encoding, BoostingParams(num_trees=1, max_depth=7)
    )
    predictions, means = zip(
        *tree.predict(rows).groupBy("prediction").agg(F.avg(TARGET)).collect()
    )
    assert len(predictions) > 100
    assert predictions == pytest.approx(means, rel=1e-12)


def test_pooled_boosting_matches_mllib_given_same_thresholds(spark, tmp_path):
    rows = silver(spark, np.linspace(1e4, 2e5, 20))
    encoding = FeatureEncoding.fit(rows)
    boosted_model = fit_boosted_trees(rows, encoding, BoostingParams(3, 3, 0.2))
    encoded_df = encoding.transform(rows)
    mllib_model = GBTRegressor(
        labelCol=TARGET, maxIter=3, maxDepth=3, stepSize=0.2
    ).fit(encoded_df)
    assert_same_rows(
        boosted_model.predict(rows), mllib_model.transform(encoded_df).drop("features")
    )
    boosted_model.regressor.save(str(tmp_path / "trees"))
    assert (
        spark.read.parquet(str(tmp_path / "trees/data"))
        .agg(F.max("nodeData.rawCount"))
        .first()[0]
        < ROWS / 10
    )


def test_trees_train_on_sparse_vectors(rows):
    high_cardinality_df = rows.withColumn(
        "product_category", F.expr("string(int(income / 1e4))")
    )
    with mock.patch.object(GBTRegressor, "fit", autospec=True) as mock_fit:
        fit_boosted_trees(high_cardinality_df, FeatureEncoding.fit(high_cardinality_df))
    assert {type(point.features) for point in mock_fit.call_args.args[1].collect()} == {
        SparseVector
    }


def test_cell_predictions_match_mllib_at_and_around_each_threshold(spark, rows, forest):
    thresholds = pooling.FeatureGrid.fit(rows, ROWS, forest.encoding).borders["income"]
    incomes = [
        math.nextafter(threshold, toward)
        for threshold in thresholds
        for toward in (0, threshold, math.inf)
    ]
    purchases = [
        make_purchase(age, income, category=category)
        for age in (22, 31, 32, 55, 56, None)
        for income in (*incomes, -math.inf, math.inf, math.nan, None)
        for category in ("a", "b", "unseen", None)
    ]
    input_df = enrich(stage(make_purchases_df(spark, *purchases, *purchases[:9])))
    predictions_df = forest.predict(input_df)
    assert_same_rows(predictions_df, predict_with_mllib(forest, input_df), 0)
    stream_side_plan, broadcast_side_plan = get_final_plan(predictions_df).split(
        "BroadcastExchange"
    )
    assert "Exchange" not in stream_side_plan and "Sort" not in stream_side_plan
    assert "HashAggregate" in broadcast_side_plan


def test_falls_back_to_per_row_prediction_beyond_shared_cell_limit(
    rows, forest, monkeypatch
):
    monkeypatch.setattr(models, "MAX_SHARED_CELLS", 3)
    assert_same_rows(forest.predict(rows), predict_with_mllib(forest, rows), 0)


def test_trees_without_splits_predict_by_cell(rows, forest, looked_up):
    zero_depth_forest = fit_forest(rows, forest.encoding, ForestSize(2, 0))
    assert_same_rows(
        zero_depth_forest.predict(rows), predict_with_mllib(zero_depth_forest, rows), 0
    )
    assert looked_up.call_count == 1


def test_fit_forest_enables_bootstrap_without_extra_count(rows, forest):
    with mock.patch.object(rows, "count", wraps=rows.count) as count_spy:
        assert fit_forest(
            rows, forest.encoding, ForestSize(2, 1)
        ).regressor.getBootstrap()
    assert count_spy.call_count == 0


def test_backtest_predicts_test_year_by_cell(rows, forest, looked_up):
    both_years_df = rows.union(rows.withColumn("purchase_year", F.lit(2023)))
    assert_same_rows(
        training.backtest_forest(both_years_df, 2020, 2024, SIZE),
        predict_with_mllib(forest, rows),
        0,
    )
    assert looked_up.call_count == 1


def test_only_test_set_cells_are_scored(rows, forest, looked_up):
    data = training.TrainingData.prepare(rows)
    assert_same_rows(data.with_predictions(forest), predict_holdout(forest, data), 0)
    assert_same_rows(looked_up.call_args.args[2], data.test)


def test_sizes_returns_train_and_test_row_counts(rows):
    data = training.TrainingData.prepare(rows, validation_share=0.25)
    assert data.sizes() == {
        "train_rows": data.train.count(),
        "test_rows": data.test.count(),
    }


def test_boosted_cell_predictions_match_per_row_predictions(
    spark, rows, forest, looked_up
):
    boosted_model = fit_boosted_trees(
        rows, forest.encoding, BoostingParams(num_trees=3)
    )
    with disable_pooling(spark):
        expected_df = boosted_model.predict(rows)
    assert_same_rows(boosted_model.predict(rows), expected_df, 0)
    assert looked_up.call_count == 1


def test_bootstrap_avoids_spark_sort_and_is_independent_of_row_order_and_batch_size(
    spark, rows, forest
):
    _, partitioned_df, points_df = build_pooled_points(
        rows, forest.encoding, trees=3, seed=SEED
    )
    assert "Sort" not in get_final_plan(points_df)
    expected = points_df.collect()
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "70"):
        assert_same_rows(
            pooling.pooled_points(
                partitioned_df.sortWithinPartitions(F.desc(TARGET)), 3, SEED
            ),
            expected,
            0,
        )


def test_pooling_preserves_totals_when_partition_spans_multiple_chunks(spark):
    partitioned_df = spark.range(25_001, numPartitions=1).selectExpr(
        "id % 7 AS cell", f"double(id % 1000) AS {TARGET}"
    )
    agg_exprs = [
        F.expr(f"sum(purchases * pow({TARGET}, {power}))") for power in range(3)
    ]
    unpooled_df = partitioned_df.withColumn("purchases", F.lit(1.0))
    assert_same_rows(
        pooling.pooled_points(partitioned_df).groupBy("cell").agg(*agg_exprs),
        unpooled_df.groupBy("cell").agg(*agg_exprs),
    )


def test_pooling_preserves_totals_when_squared_amounts_overflow(spark):
    amount_expr = f"(id + 1) * IF(id < 2, 1e200, 1.0D) AS {TARGET}"
    points_df = pooling.pooled_points(
        spark.range(4, numPartitions=1).selectExpr("id DIV 2 AS cell", amount_expr)
    )
    assert_same_rows(
        points_df.drop("tree"),
        [(0, 1e200, 1.0), (0, 2e200, 1.0), (1, 3.0, 1.0), (1, 4.0, 1.0)],
    )


@pytest.mark.parametrize("huge", [1e120, sys.float_info.max])
def test_extreme_amounts_do_not_disable_pooling(spark, rows, forest, huge):
    # These outliers are synthetic and deliberately unrealistic.
    outliers = [
        make_purchase(22, 1e4 + i, amount=huge, category="a") for i in range(90)
    ]
    train_df = stage(rows.union(enrich(make_purchases_df(spark, *outliers))))
    with mock.patch.object(
        models, "pooled_points", wraps=pooling.pooled_points
    ) as pooled_points_spy:
        fitted_models = [
            fit_forest(train_df, forest.encoding, SIZE),
            fit_boosted_trees(train_df, forest.encoding, BoostingParams(2, 2)),
        ]
    assert pooled_points_spy.call_count == 2
    for model in fitted_models:
        assert all(0 < row.prediction <= huge for row in model.predict(rows).collect())


def test_split_is_computed_once_and_materialized_with_model_rows(spark, rows, tmp_path):
    invalid_df = make_purchases_df(
        spark,
        make_purchase(age=17),
        make_purchase(income=math.inf),
        make_purchase(category=""),
    )
    raw_df = (
        rows.select(*PURCHASE_COLUMNS)
        .union(invalid_df)
        .union(
            make_purchases_df(spark, make_purchase(day=None), make_purchase(day=None))
        )
    )
    raw_df.write.parquet(str(tmp_path / "customer_purchases.parquet"))
    data = queries.training_data(spark, str(tmp_path))
    expected = training.TrainingData.prepare(clean(raw_df))
    assert data.encoding == expected.encoding
    assert_same_rows(data.rows, expected.rows, 0)
    assert "xxhash64" not in get_final_plan(data.test)


def test_cell_lookup_built_from_subset_does_not_change_predictions(rows, forest):
    assert_same_rows(
        forest.predict(rows, like=rows.filter("age = 22")),
        predict_with_mllib(forest, rows),
        0,
    )


def test_labels_are_ranked_by_row_frequency_from_preaggregated_counts(spark):
    distinct_rows = [make_purchase(age, category="a") for age in (22, 40, 70)]
    purchases_df = enrich(
        make_purchases_df(
            spark,
            *distinct_rows,
            *[make_purchase(category="c"), make_purchase(category="b")] * 4,
        )
    )
    with mock.patch(
        "tillage.ml.encoding.label_counts", wraps=label_counts
    ) as label_counts_spy:
        assert FeatureEncoding.fit(purchases_df).labels["product_category"] == [
            "b",
            "c",
            "a",
        ]
    assert label_counts_spy.call_args.args[0].count() == 5


@pytest.fixture(scope="module")
def raw_dir(rows, requests, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("raw")
    rows.select(*PURCHASE_COLUMNS).write.parquet(
        str(data_dir / "customer_purchases.parquet")
    )
    requests.withColumn("requested_at", F.localtimestamp()).write.parquet(
        str(data_dir / "scoring_requests.parquet")
    )
    return str(data_dir)


def test_boosted_predictions_do_not_recompute_split(spark, raw_dir, rows):
    data = training.TrainingData.prepare(rows)
    boosted_model = fit_boosted_trees(data.train, data.encoding, BoostingParams(2, 2))
    with mock.patch.object(models, "fit_boosted_trees", return_value=boosted_model):
        predictions_df = queries.boosted_predictions(spark, raw_dir)
    assert_same_rows(
        predictions_df,
        predict_holdout(boosted_model, data).select(*predictions_df.columns),
        0,
    )
    assert "xxhash64" not in get_final_plan(predictions_df)


def test_shuffling_points_without_feature_vectors_yields_same_trees(
    rows, forest, monkeypatch
):
    df_class = type(rows)
    with mock.patch.object(
        df_class, "repartitionById", autospec=True, side_effect=df_class.repartitionById
    ) as repartition_spy:
        narrow_row_forest = fit_forest(rows, forest.encoding, SIZE)
    assert "features" not in repartition_spy.call_args.args[0].columns
    monkeypatch.setattr("tillage.storage.scratch.MAX_SMALL_BYTES", 0)
    wide_row_forest = fit_forest(rows, forest.encoding, SIZE)
    assert (
        narrow_row_forest.regressor.toDebugString.splitlines()[1:]
        == wide_row_forest.regressor.toDebugString.splitlines()[1:]
    )
