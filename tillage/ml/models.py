"""Purchase amount regressors, each bundled with the feature encoding it was trained on."""

from __future__ import annotations

import json
import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice

from pyspark import SparkContext
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
    RegressionModel,
    Regressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.ml.dataset import INPUTS, NUMERIC_FEATURES, SEED, TARGET, WEIGHT
from tillage.ml.encoding import FEATURES, FeatureEncoding
from tillage.ml.pooling import (
    BINS,
    TREE,
    FeatureGrid,
    repartition_by_cell,
    pooled_points,
)
from tillage.session import estimated_bytes, run_concurrently, create_local_df
from tillage.storage.files import Folder, escape_glob_path
from tillage.storage.scratch import is_broadcastable, create_scratch_folder, stage

log = logging.getLogger(__name__)

# Saved model subfolders that plain Spark can load: a `PipelineModel` and the regressor that consumes its vectors.
PIPELINE_FOLDER = "feature_pipeline"
REGRESSOR_FOLDERS = {
    RandomForestRegressionModel: "random_forest_model",
    GBTRegressionModel: "boosted_trees_model",
    LinearRegressionModel: "linear_model",
}

_FILE_NAME = "model.json"

# Bootstrapping fewer rows than this could give a tree an empty sample, making it predict zero.
_MIN_RESAMPLED_ROWS = 30
# Every task sends statistics for every node, so the task count scales with sqrt(rows) until tasks reach the size cap.
_FIRST_TASK_ROWS, _MAX_TASK_ROWS = 4500, 1_000_000

# Minimum rows, in total and per cell, for pre-aggregation to pay off. The session config overrides the total.
MIN_POOLED_ROWS = 1_000_000
_MIN_ROWS_PER_CELL = 10
MIN_POOLED_ROWS_SETTING = "spark.tillage.minPooledRows"
_TASK_POINTS = 250_000
_MAX_TREES_AT_ONCE = 32

# Per-cell prediction uses the same row threshold, but estimates the row count from the stored size.
_STORED_ROW_BYTES = 10
# Predictions for the most frequent cells are broadcast to every executor. Rows in other cells are scored individually.
MAX_SHARED_CELLS = 500_000

_THRESHOLD = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True, order=True)
class ForestSize:
    """Random forest hyperparameters: number of trees and maximum depth."""

    num_trees: int = 100
    max_depth: int = 10


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters: number of trees, maximum depth and learning rate."""

    num_trees: int = 15
    max_depth: int = 5
    step_size: float = 0.2


@dataclass(frozen=True)
class AmountModel:
    """A feature encoding and its regressor. The regressor is None if the training set was empty.

    Tree model predictions are clipped to `amount_range`. Only boosting or overflow can produce values outside it.
    """

    encoding: FeatureEncoding
    regressor: RegressionModel | None
    amount_range: Sequence[float] | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AmountModel:
        """Load the model saved in the folder `path`."""
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(_FILE_NAME))
        model_classes = {
            name: model_class for model_class, name in REGRESSOR_FOLDERS.items()
        }
        regressor = (
            model_classes[name].load(f"{path}/{name}")
            if (name := metadata["regressor"])
            else None
        )
        return cls(
            FeatureEncoding.load(spark, f"{path}/encoding"),
            regressor,
            metadata["amount_range"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the folder `path`, which must not already contain one."""
        name = REGRESSOR_FOLDERS.get(type(self.regressor))
        models = (
            {
                PIPELINE_FOLDER: self.encoding.to_pipeline_model(spark),
                name: self.regressor,
            }
            if name
            else {}
        )
        run_concurrently(
            spark,
            *(
                partial(model.save, f"{path}/{folder}")
                for folder, model in models.items()
            ),
        )
        self.encoding.save(spark, f"{path}/encoding")
        Folder(spark, path).create_text(
            _FILE_NAME,
            json.dumps({"regressor": name, "amount_range": self.amount_range}),
        )

    def predict(
        self, df: DataFrame, only: Column | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Add `prediction` to rows with valid features, without shuffling them. It is null if there is no regressor.

        Tree models scan large inputs twice: once to score each distinct cell, and once to join the predictions back.
        If `only` is given, rows that do not match that condition get a null prediction.
        If `df` is expensive to compute, `like` can supply a cheaper, similar source of cells with the same result.
        """
        is_forest = isinstance(self.regressor, RandomForestRegressionModel)
        if (
            is_forest or isinstance(self.regressor, GBTRegressionModel)
        ) and _is_large_input(df):
            like = df if like is None else like
            scored_df = self._predict_by_cell(
                df, like if only is None else like.filter(only)
            )
        else:
            scored_df = self._predict_each(sort_by_features(df) if is_forest else df)
        return (
            scored_df
            if only is None
            else scored_df.withColumn("prediction", F.when(only, F.col("prediction")))
        )

    @cached_property
    def _cells(self) -> FeatureGrid:
        """The feature grid defined by the trees' split thresholds, which PySpark only exposes as text."""
        splits = set(_THRESHOLD.findall(self.regressor.toDebugString))
        slots = enumerate(
            NUMERIC_FEATURES, self.regressor.numFeatures - len(NUMERIC_FEATURES)
        )
        thresholds = {
            name: {float(value) for index, value in splits if int(index) == slot}
            for slot, name in slots
        }
        return FeatureGrid.cut_at(thresholds, self.encoding)

    def _predict_by_cell(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        top_cells_df = (
            source_df.groupBy(self._cells.number())
            .count()
            .orderBy(F.desc("count"), "cell")
            .limit(MAX_SHARED_CELLS)
        )
        partitioned_df = top_cells_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "cell"
        )
        features_df = partitioned_df.sortWithinPartitions("cell").select(
            "cell", *self._cells.inputs()
        )
        lookup_df = self._predict_each(features_df).selectExpr(
            "cell AS _cell", "prediction AS _shared"
        )
        joined_df = df.withColumn("_cell", self._cells.number()).join(
            F.broadcast(lookup_df), "_cell", "left"
        )
        # Spark only evaluates the per-row prediction when the lookup has no match.
        scored_df = self._predict_each(joined_df).withColumn(
            "prediction", F.coalesce("_shared", "prediction")
        )
        return scored_df.drop("_cell", "_shared")

    def _predict_each(self, df: DataFrame) -> DataFrame:
        if self.regressor is None:
            return df.withColumn("prediction", F.lit(None).cast("double"))
        scored_df = self.regressor.transform(self.encoding.with_vectors(df)).drop(
            FEATURES
        )
        if self.amount_range is None:
            return scored_df
        min_amount, max_amount = map(F.lit, self.amount_range)
        return scored_df.withColumn(
            "prediction", F.least(max_amount, F.greatest(min_amount, "prediction"))
        )


def sort_by_features(df: DataFrame) -> DataFrame:
    """Sort each partition so that similar buyers are adjacent, improving CPU cache locality when scoring a forest."""
    # Spark sorts by a single numeric key several times faster than by four columns.
    return df.sortWithinPartitions(
        F.hash("product_category", "education", "age") * 1e6 + F.col("income")
    )


def fit_forest(
    train: DataFrame,
    encoding: FeatureEncoding,
    size: ForestSize = ForestSize(),
    seed: int = SEED,
) -> AmountModel:
    """Train a random forest on row-level features and purchase amounts."""
    return fit_forests(train, encoding, [size], seed)[0]


def fit_forests(
    train: DataFrame,
    encoding: FeatureEncoding,
    sizes: Sequence[ForestSize],
    seed: int = SEED,
) -> list[AmountModel]:
    """Train random forests of several sizes concurrently."""
    # Caching node IDs avoids traversing each tree from the root at every level.
    make_forest = partial(
        RandomForestRegressor, seed=seed, cacheNodeIds=True, checkpointInterval=25
    )
    forests = [
        make_forest(numTrees=size.num_trees, maxDepth=size.max_depth) for size in sizes
    ]
    return _fit_trees(forests, train, encoding)


def fit_boosted_trees(
    train: DataFrame,
    encoding: FeatureEncoding,
    boosting: BoostingParams = BoostingParams(),
    seed: int = SEED,
) -> AmountModel:
    """Train gradient-boosted trees with squared error loss."""
    regressor = GBTRegressor(
        maxIter=boosting.num_trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.step_size,
    )
    return _fit_trees([regressor.setSeed(seed)], train, encoding)[0]


def get_feature_importances(spark: SparkSession, model: AmountModel) -> DataFrame:
    """Return a tree model's feature importance for each input column, summed over the column's vector slots."""
    if isinstance(model.regressor, LinearRegressionModel):
        raise TypeError("only tree models have importances")
    by_slot = iter(
        model.regressor.featureImportances.toArray() if model.regressor else []
    )
    importances = [
        (name, slots, math.fsum(islice(by_slot, slots)))
        for name, slots in model.encoding.slots.items()
    ]
    return create_local_df(
        spark, importances, "column_name string, slots int, importance double"
    )


def _min_pooled_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_POOLED_ROWS_SETTING, str(MIN_POOLED_ROWS)))


def _is_large_input(df: DataFrame) -> bool:
    return not df.isStreaming and estimated_bytes(
        df
    ) >= _STORED_ROW_BYTES * _min_pooled_rows(df.sparkSession)


def _fit_trees(
    regressors: Sequence[Regressor], train: DataFrame, encoding: FeatureEncoding
) -> list[AmountModel]:
    row_count, *amount_range = train.agg(
        F.count("*"), F.min(TARGET), F.max(TARGET)
    ).first()
    if not row_count:
        log.warning("there are no rows to train on")
        return [AmountModel(encoding, None) for _ in regressors]
    for regressor in regressors:
        if isinstance(regressor, RandomForestRegressor):
            regressor.setBootstrap(row_count >= _MIN_RESAMPLED_ROWS)
    num_partitions = math.ceil(
        max(math.sqrt(row_count / _FIRST_TASK_ROWS), row_count / _MAX_TASK_ROWS)
    )
    log.info("training on %d purchases in %d tasks", row_count, num_partitions)
    is_large = row_count >= _min_pooled_rows(train.sparkSession)
    if is_large and all(map(math.isfinite, amount_range)):
        grid = FeatureGrid.fit(train, row_count, encoding)
        counts_df = stage(train.groupBy(grid.number()).count())
        if (cell_count := counts_df.count()) * _MIN_ROWS_PER_CELL <= row_count:
            vectors_df = encoding.with_sparse_vectors(
                counts_df.select("cell", *grid.inputs())
            ).select("cell", FEATURES)
            pooled = _PooledTrainingData(
                repartition_by_cell(train, grid, counts_df, num_partitions),
                stage(vectors_df),
                cell_count,
            )
            return [
                AmountModel(encoding, model, amount_range)
                for model in pooled.fit(regressors)
            ]
    # MLlib samples by row position. Partitioning and sorting by value makes the trees independent of the input layout,
    # and lets Spark recompute a lost partition deterministically.
    sorted_df = (
        train.select(*INPUTS, TARGET)
        .repartition(num_partitions, *INPUTS, TARGET)
        .sortWithinPartitions(*INPUTS, TARGET)
    )
    encoded_df = encoding.transform(sorted_df)
    fit_jobs = (
        partial(regressor.setLabelCol(TARGET).fit, encoded_df)
        for regressor in regressors
    )
    return [
        AmountModel(encoding, model, amount_range)
        for model in run_concurrently(train.sparkSession, *fit_jobs)
    ]


@dataclass(frozen=True)
class _PooledTrainingData:
    """Training rows partitioned by cell. MLlib fits the same trees on their aggregates as on the individual rows."""

    dealt: DataFrame
    cell_vectors: DataFrame
    cell_count: int

    def fit(self, regressors: Sequence[Regressor]) -> list[RegressionModel]:
        """Fit boosted trees, or forests that differ only in size."""
        if isinstance(regressors[0], RandomForestRegressor):
            return self._fit_forests(regressors)
        (models,) = self._fit_on_samples([regressors], seed=None)
        return models

    def _fit_forests(
        self, forests: Sequence[RandomForestRegressor]
    ) -> list[RandomForestRegressionModel]:
        """Fit each tree with its own bootstrap sample and seed. Forests of equal depth share their first trees."""
        seed = forests[0].getSeed()
        # By default a single tree considers all features at each split, whereas a tree in a forest considers a third.
        make_tree = partial(
            RandomForestRegressor,
            numTrees=1,
            bootstrap=False,
            featureSubsetStrategy="onethird",
        )
        depths_by_tree = [
            sorted(
                {forest.getMaxDepth() for forest in forests if i < forest.getNumTrees()}
            )
            for i in range(max(forest.getNumTrees() for forest in forests))
        ]
        groups = [
            [make_tree(maxDepth=depth, seed=hash((seed, i))) for depth in depths]
            for i, depths in enumerate(depths_by_tree)
        ]
        fitted_groups = self._fit_on_samples(
            groups, seed if forests[0].getBootstrap() else None
        )
        fitted_trees = [
            dict(zip(depths, trees))
            for depths, trees in zip(depths_by_tree, fitted_groups)
        ]
        return [
            _merge_forests(
                forest,
                [
                    trees[forest.getMaxDepth()]
                    for trees in fitted_trees[: forest.getNumTrees()]
                ],
            )
            for forest in forests
        ]

    def _fit_on_samples(
        self, groups: Sequence[Sequence[Regressor]], seed: int | None
    ) -> list[list[RegressionModel]]:
        """Fit each group of regressors on its own bootstrap sample, or on all rows if `seed` is None."""
        spark = self.dealt.sparkSession
        partitions_per_group = math.ceil(2 * self.cell_count / _TASK_POINTS)
        points_df = pooled_points(self.dealt, len(groups), seed)
        partition_id = (
            F.col(TREE) * partitions_per_group
            + F.pmod(F.hash("cell"), partitions_per_group)
        ).cast("int")
        # Vectors are several times wider than the points, so join them after the shuffle if they can be broadcast.
        if is_broadcastable(self.cell_vectors):
            encoded_df = points_df.repartitionById(
                len(groups) * partitions_per_group, partition_id
            ).join(F.broadcast(self.cell_vectors), "cell")
        else:
            encoded_df = points_df.join(self.cell_vectors, "cell").repartitionById(
                len(groups) * partitions_per_group, partition_id
            )
        sorted_df = encoded_df.sortWithinPartitions(*points_df.columns)
        path = f"{create_scratch_folder(spark, 'points')}/rows"
        sorted_df.write.partitionBy(TREE).parquet(path)
        staged_df = spark.read.schema(sorted_df.schema).parquet(escape_glob_path(path))
        point_counts = dict(staged_df.groupBy(TREE).count().collect())

        def fit_group(index: int) -> list[RegressionModel]:
            num_partitions = math.ceil(point_counts[index] / _TASK_POINTS)
            sample_df = staged_df.filter(F.col(TREE) == index).coalesce(num_partitions)
            # MLlib samples maxBins^2 points to choose split thresholds, and that sample must cover every bin.
            max_bins = max(BINS, math.isqrt(point_counts[index]) + 1)
            return [
                regressor.setParams(
                    labelCol=TARGET, weightCol=WEIGHT, maxBins=max_bins
                ).fit(sample_df)
                for regressor in groups[index]
            ]

        concurrency = min(2 * spark.sparkContext.defaultParallelism, _MAX_TREES_AT_ONCE)
        return run_concurrently(
            spark,
            *(partial(fit_group, i) for i in range(len(groups))),
            at_once=concurrency,
        )


def _merge_forests(
    forest: RandomForestRegressor, models: Sequence[RegressionModel]
) -> RandomForestRegressionModel:
    """Merge single-tree `models` into one MLlib model with the params of `forest`. PySpark has no API for this."""
    sc = SparkContext.getOrCreate()
    jvm_package = sc._jvm.org.apache.spark.ml.regression
    trees = sc._gateway.new_array(jvm_package.DecisionTreeRegressionModel, len(models))
    for i, model in enumerate(models):
        trees[i] = model._java_obj.trees()[0]
    merged = RandomForestRegressionModel(
        jvm_package.RandomForestRegressionModel(
            forest.uid, trees, models[0].numFeatures
        )
    )
    params = forest.setLabelCol(TARGET).extractParamMap()
    return merged.copy(
        {merged.getParam(param.name): value for param, value in params.items()}
    )
