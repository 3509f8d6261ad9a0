"""Features, models and their reports, computed from a folder of raw tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.functions.rules import FIRST_YEAR, LAST_YEAR
from tillage.ml import dataset, linear, models, training
from tillage.ml.encoding import FEATURES, FeatureEncoding, index_labels
from tillage.ml.models import AmountModel
from tillage.ml.promotion import evaluate_challenger
from tillage.ml.training import TrainingData
from tillage.operators.cleaning import clean, enrich
from tillage.schemas import PURCHASE_COLUMNS
from tillage.sources.raw import FEED, PURCHASES, REQUESTS, TRACKING_LOG
from tillage.storage.lake import Lake
from tillage.storage.scratch import create_scratch_folder, stage


def label_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and frequency rank of each label in the four categorical features."""
    return index_labels(_load_model_rows(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row with its feature vector as an array."""
    df = _stage_model_rows(spark, data_dir)
    return df.select(
        *PURCHASE_COLUMNS, _fit_and_reload_encoding(df).features().alias(FEATURES)
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row with its assignment in the deterministic 80/20 train/test split."""
    return dataset.with_split(_load_model_rows(spark, data_dir)).select(
        *PURCHASE_COLUMNS, "data_split"
    )


def linear_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable least-squares baseline on all model rows and report its goodness of fit per segment."""
    return linear.evaluate_fit_by_group(
        linear.build_moment_points(_load_model_rows(spark, data_dir))
    )


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all model rows, with random forest predictions for the test set."""
    data = training_data(spark, data_dir)
    return _select_prediction_columns(
        data.with_predictions(models.fit_forest(data.train, data.encoding))
    )


def boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows and split as `forest_predictions`, scored by the gradient-boosted challenger."""
    data = training_data(spark, data_dir)
    return _select_prediction_columns(
        data.with_predictions(models.fit_boosted_trees(data.train, data.encoding))
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importance for each of its six input columns."""
    data = training_data(spark, data_dir)
    return models.get_feature_importances(
        spark, models.fit_forest(data.train, data.encoding)
    )


def forest_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the purchases of the last expected year with a forest trained only on earlier years."""
    scored_df = training.backtest_forest(
        _stage_model_rows(spark, data_dir), FIRST_YEAR, LAST_YEAR
    )
    return scored_df.select(*PURCHASE_COLUMNS, "prediction")


def training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Load the purchase history, clean it once and prepare it for training."""
    return TrainingData.prepare(PURCHASES.read(spark, data_dir), raw=True)


def train_and_reload_forest(data: TrainingData) -> AmountModel:
    """Train a forest on `data`, save it, and reload it as a scoring job would."""
    spark = data.rows.sparkSession
    folder = create_scratch_folder(spark, "model")
    models.fit_forest(data.train, data.encoding).save(spark, folder)
    return AmountModel.load(spark, folder)


def _fit_and_reload_encoding(df: DataFrame) -> FeatureEncoding:
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "encoding")
    FeatureEncoding.fit(df).save(spark, folder)
    return FeatureEncoding.load(spark, folder)


def _load_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(dataset.filter_model_rows(PURCHASES.read(spark, data_dir)))


def _stage_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the model rows for repeated reads. Derived columns are cheaper to recompute than to store."""
    return enrich(stage(_load_model_rows(spark, data_dir).select(*PURCHASE_COLUMNS)))


def _select_prediction_columns(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(*PURCHASE_COLUMNS, "data_split", "prediction")
