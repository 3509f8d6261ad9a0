"""Select valid rows for modeling and split them into training, validation and test sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions import rules
from tillage.functions.values import is_finite
from tillage.schemas import PURCHASE_COLUMNS

TARGET = "purchase_amount"

# Sample weight column: the number of purchases that an aggregated row represents.
WEIGHT = "purchases"

# Model input columns, in feature vector order.
CATEGORICAL_FEATURES = ("product_category", "education", "income_category", "age_group")
NUMERIC_FEATURES = ("age", "income")
INPUTS = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)

# Fraction of rows held out for testing, and the random seed for both the split and the models.
TEST_FRACTION = 0.2
SEED = 42

# Fraction of training rows held out for model selection.
VALIDATION_FRACTION = 0.25

_HASH_BUCKETS = 1_000_000


def has_valid_features() -> Column:
    """Return a predicate for rows with valid values for all features required for prediction."""
    return (
        rules.columns_are_valid("age", "income")
        & is_finite("income")
        & F.expr("education <> '' AND product_category <> ''")
    )


def has_valid_target() -> Column:
    """Return a predicate for rows with a valid, finite purchase amount."""
    return rules.columns_are_valid(TARGET) & is_finite(TARGET)


def filter_model_rows(purchases: DataFrame) -> DataFrame:
    """Return the purchases with valid features and a valid target."""
    return purchases.filter(has_valid_features() & has_valid_target())


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a predicate that selects a pseudorandom `fraction` of purchases.

    Sampling uses a hash of the purchase columns. Unlike `randomSplit`, it does not depend on file layout
    or task retries, and each purchase's assignment is stable as the table grows.
    """
    return (
        F.pmod(F.xxhash64(F.lit(seed), *PURCHASE_COLUMNS), _HASH_BUCKETS)
        < fraction * _HASH_BUCKETS
    )


def with_split(
    df: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    validation_share: float = 0.0,
) -> DataFrame:
    """Add a `data_split` column (train, validation or test). `validation_share` is a fraction of the non-test rows."""
    split = F.when(is_sampled(test_share, seed), "test")
    if validation_share:
        split = split.when(is_sampled(validation_share, seed + 1), "validation")
    return df.withColumn("data_split", split.otherwise("train"))


def in_split(name: str) -> Column:
    """Return a predicate for rows in the named split: train, validation or test."""
    return F.col("data_split") == name
