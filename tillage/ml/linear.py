"""Fit ordinary least squares on the same features as the random forest, in a single pass over the purchases.

Within each combination of the four categorical features, only age, income and amount vary, so their count,
means and covariances are sufficient statistics for a linear model's fit and error. Spark aggregates these,
and each group is then represented by six weighted points with the same moments, regardless of its size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions.bands import SEGMENT_COLUMNS
from tillage.functions.values import weighted_mean
from tillage.ml.dataset import CATEGORICAL_FEATURES, TARGET, WEIGHT
from tillage.ml.encoding import FeatureEncoding
from tillage.ml.models import AmountModel
from tillage.storage.scratch import stage

log = logging.getLogger(__name__)

_NUMERIC_COLUMNS = ("age", "income", TARGET)
_POINTS_PER_GROUP = 2 * len(_NUMERIC_COLUMNS)

# Collinear features have no unique solution, so MLlib falls back to an iterative solver and loses half the precision.
# This tiny ridge (L2) penalty makes the solution unique, so MLlib can solve for it directly.
_TIE_BREAK = 1e-10


def build_moment_points(df: DataFrame) -> DataFrame:
    """Summarize each group of model rows as moment-matching points, each weighted by the group's row count.

    The points are symmetric about the group mean, along the columns of the covariance matrix's Cholesky factor.
    """
    moments_df = df.groupBy(*CATEGORICAL_FEATURES).agg(
        F.count("*").alias(WEIGHT),
        *(F.avg(name).alias(name) for name in _NUMERIC_COLUMNS),
        *(F.var_pop(name).alias(f"{name}_variance") for name in _NUMERIC_COLUMNS),
        F.covar_pop("age", "income").alias("age_income"),
        F.covar_pop("age", TARGET).alias("age_amount"),
        F.covar_pop("income", TARGET).alias("income_amount"),
    )
    age_stddev = F.sqrt("age_variance")
    income_by_age = _safe_divide(F.col("age_income"), age_stddev)
    amount_by_age = _safe_divide(F.col("age_amount"), age_stddev)
    income_residual_stddev = _safe_sqrt(F.col("income_variance") - income_by_age**2)
    amount_by_income = _safe_divide(
        F.col("income_amount") - income_by_age * amount_by_age, income_residual_stddev
    )
    amount_residual_stddev = _safe_sqrt(
        F.col(f"{TARGET}_variance") - amount_by_age**2 - amount_by_income**2
    )
    zero = F.lit(0.0)
    cholesky_columns = F.array(
        F.array(age_stddev, income_by_age, amount_by_age),
        F.array(zero, income_residual_stddev, amount_by_income),
        F.array(zero, zero, amount_residual_stddev),
    )

    scale = math.sqrt(len(_NUMERIC_COLUMNS))
    points_df = stage(moments_df).withColumn("direction", F.explode(cholesky_columns))
    points_df = points_df.withColumn("reach", F.explode(F.lit([-scale, scale])))
    coordinates = (
        (F.col(name) + F.col("reach") * F.col("direction")[i]).alias(name)
        for i, name in enumerate(_NUMERIC_COLUMNS)
    )
    return points_df.select(*CATEGORICAL_FEATURES, WEIGHT, *coordinates)


def fit_least_squares(points_df: DataFrame) -> AmountModel:
    """Fit an unregularized linear model of the amount, with an intercept, on the output of `build_moment_points`."""
    encoding = FeatureEncoding.fit(points_df, weight=WEIGHT)
    if not all(encoding.labels.values()):
        return AmountModel(encoding, None)
    encoded_df = encoding.transform(points_df)
    regression = LinearRegression(
        labelCol=TARGET, weightCol=WEIGHT, regParam=0.0, tol=0.0, maxIter=2000
    )
    model = regression.fit(encoded_df)
    if model.summary.totalIterations:
        log.warning(
            "the features are collinear or too many; fitting again with a ridge of %g",
            _TIE_BREAK,
        )
        model = regression.setRegParam(_TIE_BREAK).fit(encoded_df)
    return AmountModel(encoding, model)


def evaluate_fit_by_group(
    points_df: DataFrame, group_cols: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Fit one model on all points and return row count, mean amount, mean prediction and RMSE per categorical group."""
    predictions_df = fit_least_squares(points_df).predict(points_df)
    errors_df = predictions_df.withColumn(
        "squared_error", (F.col("prediction") - F.col(TARGET)) ** 2
    )
    return errors_df.groupBy(*group_cols).agg(
        (F.sum(WEIGHT) / _POINTS_PER_GROUP).cast("bigint").alias("row_count"),
        weighted_mean(TARGET, WEIGHT).alias("avg_purchase_amount"),
        weighted_mean("prediction", WEIGHT).alias("avg_prediction"),
        F.sqrt(weighted_mean("squared_error", WEIGHT)).alias("rmse"),
    )


def _safe_sqrt(variance: Column) -> Column:
    return F.sqrt(F.greatest(variance, F.lit(0.0)))


def _safe_divide(covariance: Column, stddev: Column) -> Column:
    return F.when(stddev > 0, covariance / stddev).otherwise(0.0)
