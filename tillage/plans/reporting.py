"""Reports on the lake's stored layers, the current model and incoming feed data, published as gold tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillage.functions.rules import FIRST_YEAR, LAST_YEAR
from tillage.ml import dataset, evaluation, linear
from tillage.ml.dataset import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET
from tillage.ml.encoding import index_labels
from tillage.ml.models import AmountModel, get_feature_importances
from tillage.ml.scoring import monitor_feed
from tillage.ml.tracking import RunLog, leaderboard
from tillage.ml.training import TrainingData, backtest_forest
from tillage.operators import aggregates, cleaning, reports, sketches
from tillage.operators.clusters import cluster_buyers
from tillage.operators.outliers import clip_outliers
from tillage.quality import drift, profiles
from tillage.quality.feed import arrival_delays
from tillage.quality.reconciliation import reconcile
from tillage.storage.lake import Lake
from tillage.storage.table import Table

REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "column_profile": lambda lake: profiles.profile_columns(lake.bronze.read()),
    "label_audit": lambda lake: profiles.audit_labels(lake.bronze.read()),
    "validity_rule_report": lambda lake: profiles.audit_rules(lake.bronze.read()),
    "duplicate_purchases": lambda lake: cleaning.find_duplicates(lake.bronze.read()),
    "frequent_buyer_profiles": lambda lake: sketches.frequent_profiles(
        lake.bronze.read()
    ),
    "layer_reconciliation": lambda lake: reconcile(
        lake.bronze.read(), lake.silver.read(), lake.gold("time_analytics").read()
    ),
    "near_duplicate_purchases": lambda lake: cleaning.find_near_duplicates(
        lake.silver.read()
    ),
    "gold_aggregates_combined": lambda lake: aggregates.combined_analytics(
        lake.silver.read()
    ),
    "revenue_cube": lambda lake: aggregates.revenue_cube(lake.silver.read()),
    "approx_distinct_ages": lambda lake: sketches.approximate_ages(lake.silver.read()),
    "monthly_revenue_trend": lambda lake: reports.monthly_trend(
        _read_finite_silver(lake)
    ),
    "daily_revenue_rolling": lambda lake: reports.daily_rolling(
        _read_finite_silver(lake)
    ),
    "segment_category_mix": lambda lake: reports.segment_mix(_read_finite_silver(lake)),
    "top_monthly_purchases": lambda lake: reports.top_purchases(
        _read_finite_silver(lake)
    ),
    "buyer_profile_summary": lambda lake: reports.buyer_profiles(
        _read_finite_silver(lake)
    ),
    "buyer_cohort_retention": lambda lake: reports.cohort_retention(
        _read_finite_silver(lake)
    ),
    "monthly_buyer_sketches": lambda lake: sketches.monthly_buyer_sketches(
        _read_finite_silver(lake)
    ),
    "approx_distinct_buyers": lambda lake: sketches.distinct_buyers(
        lake.gold("monthly_buyer_sketches").read()
    ),
    "approx_amount_quantiles": lambda lake: sketches.amount_quantiles(
        _read_finite_silver(lake)
    ),
    "amount_outlier_clipping": lambda lake: clip_outliers(_read_finite_silver(lake)),
    "demographic_clusters": lambda lake: cluster_buyers(_read_finite_silver(lake)),
    "label_indexes": lambda lake: index_labels(_read_model_rows(lake)),
    "baseline_rmse": lambda lake: evaluation.baseline_errors(_read_model_rows(lake)),
    "feature_correlations": lambda lake: evaluation.correlations(
        _read_model_rows(lake)
    ),
    "linear_amount_model": lambda lake: linear.evaluate_fit_by_group(
        linear.build_moment_points(_read_model_rows(lake))
    ),
    "forest_time_backtest": lambda lake: backtest_forest(
        lake.silver.read(), FIRST_YEAR, LAST_YEAR
    ),
    "run_leaderboard": lambda lake: leaderboard(RunLog(lake).table.read()),
    "model_feature_importance": lambda lake: get_feature_importances(
        lake.spark, _load_model(lake)
    ),
    "model_segment_errors": lambda lake: evaluation.errors_by(_predict_silver(lake)),
    "model_calibration": lambda lake: evaluation.calibration(_predict_silver(lake)),
}

# Reports that compare feed records with silver. They are most informative before the records are ingested.
FEED_REPORTS: dict[str, Callable[[Lake, DataFrame], DataFrame]] = {
    "feed_arrival_delays": lambda _, feed_df: arrival_delays(feed_df),
    "feed_drift_report": lambda lake, feed_df: drift.label_drift(
        lake.silver.read(), cleaning.clean(feed_df), CATEGORICAL_FEATURES
    ),
    "numeric_drift_report": lambda lake, feed_df: drift.numeric_drift(
        _read_finite_silver(lake),
        cleaning.clean_finite(feed_df),
        (*NUMERIC_FEATURES, TARGET),
    ),
    "model_feed_monitor": lambda lake, feed_df: monitor_feed(
        feed_df, _load_model(lake), _read_model_rows(lake)
    ),
}


def publish_report(lake: Lake, name: str) -> Table:
    """Run the report `name` and overwrite the gold table of the same name."""
    return _publish(lake, name, REPORTS[name](lake))


def publish_feed_report(lake: Lake, name: str, feed_df: DataFrame) -> Table:
    """Run the report `name` on `feed_df` and overwrite the gold table of the same name."""
    return _publish(lake, name, FEED_REPORTS[name](lake, feed_df))


def _publish(lake: Lake, name: str, report_df: DataFrame) -> Table:
    table = lake.gold(name)
    table.overwrite(report_df)
    return table


def _read_finite_silver(lake: Lake) -> DataFrame:
    return cleaning.filter_finite_purchases(lake.silver.read())


def _read_model_rows(lake: Lake) -> DataFrame:
    return dataset.filter_model_rows(lake.silver.read())


def _load_model(lake: Lake) -> AmountModel:
    return RunLog(lake).load_model()


def _predict_silver(lake: Lake) -> DataFrame:
    model = _load_model(lake)
    return TrainingData.prepare(lake.silver.read()).with_predictions(model)
