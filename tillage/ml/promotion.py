"""Retrain the random forest and promote it only if it outperforms the current model on a holdout set."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillage.functions.values import all_of
from tillage.ml.dataset import TARGET, filter_model_rows
from tillage.ml.evaluation import rmse, with_category_mean
from tillage.ml.models import AmountModel, ForestSize, fit_forest
from tillage.ml.tracking import Run, RunLog
from tillage.ml.training import TrainingData
from tillage.operators.merge import distinct_except
from tillage.session import create_local_df
from tillage.storage.scratch import stage

_REPORT_SCHEMA = (
    "model_name string, model_rows bigint, holdout_rows bigint, unseen_rows bigint, "
    "rmse double, baseline_rmse double, in_use boolean"
)


def evaluate_challenger(
    run_log: RunLog,
    champion_df: DataFrame,
    challenger_df: DataFrame,
    eval_df: DataFrame,
    size: ForestSize = ForestSize(),
) -> DataFrame:
    """Compare the current model, trained on the silver rows in `champion_df`, with a forest trained on `challenger_df`.

    Both are evaluated on the rows of `eval_df` that are not in `challenger_df`. The challenger is always logged and
    saved, but is promoted for scoring only if its RMSE is lower. The decision is recorded in the same step as the run,
    so a failed retraining changes nothing.
    """
    champion = run_log.load_model()
    data = TrainingData.prepare(challenger_df)
    holdout_df = stage(
        distinct_except(filter_model_rows(eval_df), data.rows.select(*eval_df.columns))
    )
    challenger = fit_forest(data.train, data.encoding, size)
    old_metrics = _evaluate_on_holdout(
        champion, filter_model_rows(champion_df), holdout_df
    )
    new_metrics = _evaluate_on_holdout(challenger, data.rows, holdout_df)
    promote = new_metrics.rmse is not None and (
        old_metrics.rmse is None or new_metrics.rmse < old_metrics.rmse
    )
    run_log.record(
        Run(asdict(size), {"rmse": new_metrics.rmse}, challenger, in_use=promote)
    )
    return create_local_df(
        challenger_df.sparkSession,
        [("current", *old_metrics, not promote), ("retrained", *new_metrics, promote)],
        _REPORT_SCHEMA,
    )


def _evaluate_on_holdout(
    model: AmountModel, history_df: DataFrame, holdout_df: DataFrame
) -> Row:
    row_count, overall_mean = history_df.agg(F.count("*"), F.avg(TARGET)).first()
    scored_df = with_category_mean(model.predict(holdout_df), history_df, "baseline")
    has_known_labels = all_of(
        F.col(name).isin(model.encoding.labels[name])
        for name in ("education", "product_category")
    )
    filled_df = scored_df.withColumn(
        "baseline", F.coalesce("baseline", F.lit(overall_mean))
    )
    return filled_df.agg(
        F.lit(row_count),
        F.count("*"),
        F.count_if(~has_known_labels),
        rmse().alias("rmse"),
        rmse("baseline"),
    ).first()
