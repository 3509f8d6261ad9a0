"""Model training and evaluation: tracked runs, hyperparameter tuning, model comparison and time-based backtesting."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.ml import dataset, linear
from tillage.ml.dataset import INPUTS, TARGET, in_split
from tillage.ml.encoding import FeatureEncoding
from tillage.ml.evaluation import overall_rmse
from tillage.ml.models import (
    AmountModel,
    BoostingParams,
    ForestSize,
    fit_boosted_trees,
    fit_forest,
    fit_forests,
)
from tillage.ml.tracking import Run, RunLog
from tillage.operators.cleaning import clean, enrich
from tillage.schemas import PURCHASE_COLUMNS
from tillage.session import run_concurrently, create_local_df
from tillage.storage.scratch import stage

log = logging.getLogger(__name__)

Candidate = TypeVar("Candidate")

CANDIDATE_SIZES = tuple(
    ForestSize(trees, depth) for trees in (20, 100) for depth in (5, 10)
)

_TUNING_REPORT_SCHEMA = "num_trees int, max_depth int, model_rows bigint, validation_rmse double, chosen boolean, test_rmse double"
_COMPARISON_REPORT_SCHEMA = (
    "model string, validation_rmse double, chosen boolean, test_rmse double"
)


@dataclass(frozen=True)
class TrainingData:
    """Model rows with a `data_split` column, and a feature encoding fitted on all rows without using the target."""

    rows: DataFrame
    encoding: FeatureEncoding

    @classmethod
    def prepare(
        cls, silver_df: DataFrame, validation_share: float = 0.0, raw: bool = False
    ) -> TrainingData:
        """Assign splits and fit the encoding. `silver_df` is scanned several times, so it should be materialized.

        If `raw` is set, purchases are cleaned and staged with their split so later scans do not repeat either step.
        """
        # Filter first: Spark would push a later filter down through the cleaning step and pack each row once per rule.
        eligible_df = dataset.filter_model_rows(silver_df)
        split_df = dataset.with_split(
            clean(eligible_df) if raw else eligible_df,
            validation_share=validation_share,
        )
        if raw:
            split_df = enrich(
                stage(split_df.select(*PURCHASE_COLUMNS, "data_split"))
            ).select(*split_df.columns)
        return cls(split_df, FeatureEncoding.fit(split_df))

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.filter(in_split("train"))

    @property
    def test(self) -> DataFrame:
        """The held-out test split."""
        return self.rows.filter(in_split("test"))

    def sizes(self) -> dict[str, int]:
        """Return the `train_rows` and `test_rows` counts, computed in a single scan."""
        count_exprs = (
            F.count_if(in_split(name)).alias(f"{name}_rows")
            for name in ("train", "test")
        )
        return self.rows.agg(*count_exprs).first().asDict()

    def with_predictions(self, model: AmountModel) -> DataFrame:
        """Return all rows, with `prediction` populated for the test split only."""
        return model.predict(self.rows, only=in_split("test"))


class TrackedRun(NamedTuple):
    """The ID and test RMSE of a logged run."""

    run_id: int
    rmse: float | None


class _CandidateResult(NamedTuple):
    """Evaluation metrics for a candidate model. Only the selected model is evaluated on the test split."""

    validation_rmse: float | None
    chosen: bool
    test_rmse: float | None


def train_tracked_forest(
    data: TrainingData, run_log: RunLog, size: ForestSize = ForestSize()
) -> TrackedRun:
    """Train and evaluate a random forest, then save it and log the run. Nothing is logged if training fails."""
    model = fit_forest(data.train, data.encoding, size)
    test_rmse = _evaluate_rmse(data.test, model)
    (run_id,) = run_log.record(Run(asdict(size), {"rmse": test_rmse}, model))
    log.info("run %d has a test RMSE of %s", run_id, test_rmse)
    return TrackedRun(run_id, test_rmse)


def tune_forest(
    silver_df: DataFrame, run_log: RunLog, sizes: Iterable[ForestSize] = CANDIDATE_SIZES
) -> DataFrame:
    """Grid search forest `sizes` by validation RMSE, log each as a run, and test and save only the best model.

    Ties are broken by fewer trees, then by lower depth.
    """
    sizes = sorted(set(sizes))
    if not sizes:
        raise ValueError("there is no forest size to choose from")
    data = TrainingData.prepare(silver_df, dataset.VALIDATION_FRACTION)
    forests = fit_forests(data.train, data.encoding, sizes)
    results = _select_best_model(
        data,
        run_log,
        {size: Run(asdict(size), {}, forest) for size, forest in zip(sizes, forests)},
    )
    row_count = data.rows.count()
    report_rows = [
        (size.num_trees, size.max_depth, row_count, *result)
        for size, result in results.items()
    ]
    return create_local_df(silver_df.sparkSession, report_rows, _TUNING_REPORT_SCHEMA)


def compare_models(
    silver_df: DataFrame,
    run_log: RunLog,
    forest_size: ForestSize = ForestSize(),
    boosting_params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Compare least squares, random forest and boosted tree models on the same validation split.

    Each is logged as a run. The best model is evaluated on the test split and saved, making it the scoring model.
    Ties are broken in the order listed above.
    """
    spark = silver_df.sparkSession
    data = TrainingData.prepare(silver_df, dataset.VALIDATION_FRACTION)
    params = {
        "linear": {},
        "forest": asdict(forest_size),
        "boosted": asdict(boosting_params),
    }
    models = run_concurrently(
        spark,
        lambda: linear.fit_least_squares(linear.build_moment_points(data.train)),
        partial(fit_forest, data.train, data.encoding, forest_size),
        partial(fit_boosted_trees, data.train, data.encoding, boosting_params),
    )
    candidates = {
        name: Run({"model": name, **params[name]}, {}, model)
        for name, model in zip(params, models)
    }
    report_rows = [
        (name, *result)
        for name, result in _select_best_model(data, run_log, candidates).items()
    ]
    return create_local_df(spark, report_rows, _COMPARISON_REPORT_SCHEMA)


def backtest_forest(
    silver_df: DataFrame,
    first_year: int,
    test_year: int,
    size: ForestSize = ForestSize(),
) -> DataFrame:
    """Predict `test_year` using an encoding and a forest fitted only on `first_year` through `test_year - 1`."""
    eligible_df = dataset.filter_model_rows(silver_df)
    train_df = eligible_df.filter(
        F.col("purchase_year").between(first_year, test_year - 1)
    )
    return fit_forest(train_df, FeatureEncoding.fit(train_df), size).predict(
        eligible_df.filter(F.col("purchase_year") == test_year)
    )


def _select_best_model(
    data: TrainingData, run_log: RunLog, candidates: Mapping[Candidate, Run]
) -> dict[Candidate, _CandidateResult]:
    """Evaluate and log all candidates, then test and save the one with the lowest validation RMSE (first on ties)."""
    validation_df = stage(
        data.rows.filter(in_split("validation")).select(*INPUTS, TARGET)
    )
    validation_tasks = (
        partial(_evaluate_rmse, validation_df, run.model) for run in candidates.values()
    )
    validation_rmses = dict(
        zip(candidates, run_concurrently(data.rows.sparkSession, *validation_tasks))
    )
    best_key = min(
        validation_rmses,
        key=lambda key: (
            math.inf if validation_rmses[key] is None else validation_rmses[key]
        ),
    )
    best_run = candidates[best_key]
    test_rmse = _evaluate_rmse(data.test, best_run.model)

    other_runs = (
        Run(run.params, {"validation_rmse": validation_rmses[key]})
        for key, run in candidates.items()
        if key != best_key
    )
    run_log.record(
        *other_runs,
        Run(
            best_run.params,
            {"validation_rmse": validation_rmses[best_key], "rmse": test_rmse},
            best_run.model,
        ),
    )
    results = {
        key: _CandidateResult(rmse, False, None)
        for key, rmse in validation_rmses.items()
    }
    return results | {
        best_key: _CandidateResult(validation_rmses[best_key], True, test_rmse)
    }


def _evaluate_rmse(rows: DataFrame, model: AmountModel) -> float | None:
    return overall_rmse(model.predict(rows))
