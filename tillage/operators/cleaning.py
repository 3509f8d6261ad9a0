"""Clean raw purchases into silver rows and identify rejected and duplicate records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.functions import rules
from tillage.functions.bands import buyer_band_columns, year_month_columns
from tillage.functions.values import all_of, empty_as_null, is_finite, normalize_label
from tillage.operators.packing import count_purchases, deduplicate_purchases
from tillage.schemas import DECLARED_LABELS, PURCHASE_COLUMNS


def normalise(df: DataFrame) -> DataFrame:
    """Select the six purchase columns and convert empty labels to null, matching how partition values are read back."""
    return df.select(*PURCHASE_COLUMNS).withColumns(
        {name: empty_as_null(name) for name in DECLARED_LABELS}
    )


def filter_valid_purchases(df: DataFrame) -> DataFrame:
    """Return the purchases that pass all validation rules, including duplicates."""
    return normalise(df.filter(rules.is_valid_purchase()))


def filter_finite_purchases(df: DataFrame) -> DataFrame:
    """Return the rows whose income and amount are neither NaN nor infinite."""
    return df.filter(is_finite("income") & is_finite("purchase_amount"))


def enrich(purchases: DataFrame) -> DataFrame:
    """Add the purchase's year and month and the buyer's income band and age group."""
    return purchases.withColumns({**year_month_columns(), **buyer_band_columns()})


def clean(df: DataFrame) -> DataFrame:
    """Validate, deduplicate and enrich purchases to produce silver rows.

    For deduplication, null equals null, NaN equals NaN and 0.0 equals -0.0. Duplicates are combined
    map-side before the single shuffle, so a heavily duplicated purchase never becomes a hot key.
    """
    return enrich(deduplicate_purchases(filter_valid_purchases(df)))


def clean_finite(df: DataFrame) -> DataFrame:
    """Return the silver rows with finite income and amount, which are safe for arithmetic."""
    return clean(filter_finite_purchases(df))


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct purchase, valid or not, with its occurrence count in `copies`."""
    return count_purchases(normalise(df), "copies")


def find_duplicates(df: DataFrame) -> DataFrame:
    """Return each duplicated purchase, valid or not, with its occurrence count in `copies`."""
    return count_copies(df).filter(F.col("copies") > 1)


def find_near_duplicates(silver: DataFrame) -> DataFrame:
    """Return the silver purchases that are duplicates after label normalisation.

    Each variant has its own row, with normalised labels, the originals in `stored_*` and the variant count in `spellings`.
    """
    stored_labels = {f"stored_{name}": F.col(name) for name in DECLARED_LABELS}
    normalised_df = silver.withColumns(
        stored_labels | {name: normalize_label(name) for name in DECLARED_LABELS}
    )
    variant_count = (
        F.count("*").over(Window.partitionBy(*PURCHASE_COLUMNS)).alias("spellings")
    )
    return normalised_df.select(
        *PURCHASE_COLUMNS, variant_count, *stored_labels
    ).filter(F.col("spellings") > 1)


def find_label_variants(df: DataFrame) -> DataFrame:
    """Return the rows that `canonicalise_labels` would change."""
    return df.filter(
        ~all_of(
            _canonical_label(name).eqNullSafe(F.col(name)) for name in DECLARED_LABELS
        )
    )


def canonicalise_labels(df: DataFrame) -> DataFrame:
    """Map case and padding variants of declared labels to their canonical form. Other labels and nulls are unchanged."""
    return df.withColumns({name: _canonical_label(name) for name in DECLARED_LABELS})


def find_rejected(df: DataFrame) -> DataFrame:
    """Return each distinct invalid purchase with a violation flag per rule and its occurrence count in `copies`."""
    flags = (flag.alias(name) for name, flag in rules.rule_violation_flags().items())
    return count_copies(
        df.filter(rules.violates_rule(rules.is_valid_purchase()))
    ).select(*PURCHASE_COLUMNS, *flags, "copies")


def _canonical_label(name: str) -> Column:
    normalised = normalize_label(name)
    return F.when(normalised.isin(*DECLARED_LABELS[name]), normalised).otherwise(
        F.col(name)
    )
