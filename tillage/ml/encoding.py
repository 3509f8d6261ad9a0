"""Build the feature vector: four one-hot encoded categorical features, followed by age and income."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.functions.values import all_of, sql_string_literal
from tillage.ml.dataset import CATEGORICAL_FEATURES, NUMERIC_FEATURES, WEIGHT
from tillage.operators.aggregates import label_counts
from tillage.operators.ranking import with_row_index
from tillage.session import create_local_df
from tillage.storage.files import Folder

FEATURES = "features"

# Each label adds a vector dimension and is serialized with the model, so cardinality must be capped.
# The session config overrides the limit for all jobs.
MAX_LABELS = 50_000
MAX_LABELS_SETTING = "spark.tillage.maxLabels"

# One comparison per label is fastest, until the generated code gets too large for the JVM to compile.
_MAX_COMPARED_LABELS = 24
# Up to this size, dense vectors are faster to build and index than sparse ones.
_MAX_DENSE_FEATURES = 128

_FILE_NAME = "labels.json"


class TooManyLabelsError(ValueError):
    """The categorical columns exceed the cardinality limit. Free-text values must be cleaned before encoding."""


def index_labels(df: DataFrame) -> DataFrame:
    """Count and index each column's labels by descending frequency, breaking ties by code point."""
    sort_order = [F.desc("row_count"), F.asc("label")]
    indexed_df = with_row_index(
        label_counts(df, CATEGORICAL_FEATURES), "column_name", sort_order, "label_index"
    )
    return indexed_df.withColumn("label_index", F.col("label_index").cast("double"))


@dataclass(frozen=True)
class FeatureEncoding:
    """A one-hot encoding that stores each categorical feature's labels in descending order of frequency.

    The last label of each column is dropped as the reference category. That label and any unseen
    label are encoded as all zeros.
    """

    labels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, weight: str | None = None, max_labels: int | None = None
    ) -> FeatureEncoding:
        """Fit the labels of all columns in one scan. Raise rather than truncate if there are more than `max_labels`."""
        max_labels = max_labels or int(
            df.sparkSession.conf.get(MAX_LABELS_SETTING, str(MAX_LABELS))
        )
        # There are few distinct label combinations, so pre-aggregate them to avoid a lookup per label per row.
        combinations_df = df.groupBy(*CATEGORICAL_FEATURES).agg(
            F.sum(weight or F.lit(1)).alias(WEIGHT)
        )
        counts_df = label_counts(combinations_df, CATEGORICAL_FEATURES, weight=WEIGHT)
        label_rows = counts_df.orderBy(F.desc("row_count"), "label").take(
            max_labels + 1
        )
        if len(label_rows) > max_labels:
            raise TooManyLabelsError(
                f"the categorical features have more than {max_labels} labels"
            )
        return cls(
            {
                name: [row.label for row in label_rows if row.column_name == name]
                for name in CATEGORICAL_FEATURES
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoding:
        """Load the encoding from the directory `path`."""
        return cls(json.loads(Folder(spark, path).read_text(_FILE_NAME)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoding to the directory `path`, which must not already contain one."""
        Folder(spark, path).create_text(_FILE_NAME, json.dumps(self.labels, indent=2))

    @property
    def slots(self) -> dict[str, int]:
        """The number of dimensions per input column, in feature vector order."""
        one_hot_sizes = {
            name: max(len(self.labels[name]) - 1, 0) for name in CATEGORICAL_FEATURES
        }
        return one_hot_sizes | dict.fromkeys(NUMERIC_FEATURES, 1)

    def knows_labels(self) -> Column:
        """Return a predicate for rows whose labels were all seen during fitting."""
        return all_of(F.col(name).isin(labels) for name, labels in self.labels.items())

    def features(self) -> Column:
        """Return the feature array for rows with valid inputs. Unlike MLlib's encoders, this uses Spark SQL codegen."""
        return F.concat(
            *self._blocks(),
            F.array(*(F.col(name).cast("double") for name in NUMERIC_FEATURES)),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `features` as a sparse MLlib vector. The rows must have valid inputs."""
        return (
            self.to_pipeline_model(df.sparkSession)
            .transform(df)
            .select(*df.columns, FEATURES)
        )

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the same `features` as `transform`, using dense vectors when the dimension is small."""
        if sum(self.slots.values()) > _MAX_DENSE_FEATURES:
            return self.transform(df)
        numeric_cols = (
            F.coalesce(F.col(name).cast("double"), F.lit(math.nan))
            for name in NUMERIC_FEATURES
        )
        return df.withColumn(
            FEATURES, array_to_vector(F.concat(*self._blocks(), F.array(*numeric_cols)))
        )

    def with_sparse_vectors(self, df: DataFrame) -> DataFrame:
        """Add sparse `features` that produce the same trees as `with_vectors` but let MLlib skip zero entries."""
        sparse_df = self.transform(df)
        return (
            sparse_df
            if sum(self.slots.values()) > _MAX_DENSE_FEATURES
            else sparse_df.withMetadata(FEATURES, {})
        )

    def to_pipeline_model(self, spark: SparkSession) -> PipelineModel:
        """Convert the encoding to built-in MLlib stages, which load and run without this library."""
        input_cols = [name for name in CATEGORICAL_FEATURES if self.slots[name]]
        index_cols = [f"{name}_index" for name in input_cols]
        one_hot_cols = [f"{name}_block" for name in input_cols]
        # The reference label and unseen labels share the indexer's extra index, which OneHotEncoder drops.
        stages = [
            StringIndexerModel.from_labels(
                self.labels[name][:-1], name, index_col, handleInvalid="keep"
            )
            for name, index_col in zip(input_cols, index_cols)
        ]
        if input_cols:
            stages.append(OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols))
        stages.append(
            VectorAssembler(
                inputCols=[*one_hot_cols, *NUMERIC_FEATURES],
                outputCol=FEATURES,
                handleInvalid="keep",
            )
        )
        schema_fields = [f"{name} string" for name in CATEGORICAL_FEATURES] + [
            f"{name} double" for name in NUMERIC_FEATURES
        ]
        return Pipeline(stages=stages).fit(
            create_local_df(spark, [], ", ".join(schema_fields))
        )

    def _blocks(self) -> list[Column]:
        return [
            _one_hot(name, self.labels[name][:-1])
            for name in CATEGORICAL_FEATURES
            if self.slots[name]
        ]


def _one_hot(col_name: str, labels: list[str]) -> Column:
    """One-hot encode a column as an array with one element per label."""
    if len(labels) <= _MAX_COMPARED_LABELS:
        indicators = ", ".join(
            f"double({col_name} <=> {sql_string_literal(label)})" for label in labels
        )
        return F.expr(f"array({indicators})")
    # Slice a constant array (a single 1 padded with zeros) so that the 1 ends up at the label's position.
    zeros = F.array_repeat(F.lit(0.0), len(labels))
    position = F.array_position(F.lit(labels), F.col(col_name)).cast("int")
    return F.slice(
        F.concat(zeros, F.lit([1.0]), zeros), len(labels) + 2 - position, len(labels)
    )
