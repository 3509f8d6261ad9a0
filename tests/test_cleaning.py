"""Boundary and edge-case tests for the silver cleaning rules."""

from datetime import date

import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    make_purchase,
    make_purchases_df,
    write_parquet,
)
from tillage.functions.bands import Bands
from tillage.operators.cleaning import clean, find_rejected, find_duplicates
from tillage.schemas import PURCHASE
from tillage.sources.raw import PURCHASES, read_validated_parquet


def test_income_band_lower_bounds_are_inclusive(spark):
    bands = {
        0.01: "low",
        29999.99: "low",
        30000.0: "medium",
        69999.99: "medium",
        70000.0: "high",
        150000.0: "luxury",
    }
    df = make_purchases_df(
        spark,
        *(make_purchase(income=income) for income in [*bands, NAN, 0.0, -1.0, None])
    )
    assert_same_rows(
        clean(df).select("income", "income_category"), [*bands.items(), (NAN, "luxury")]
    )


def test_age_groups_cover_exactly_the_valid_ages(spark):
    age_ranges = {
        "18-24": (18, 24),
        "25-34": (25, 34),
        "35-49": (35, 49),
        "50-64": (50, 64),
        "65+": (65, 100),
    }
    df = make_purchases_df(
        spark, *(make_purchase(age=age) for age in [*range(-1, 103), None])
    )
    expected = [
        (age, group)
        for group, (min_age, max_age) in age_ranges.items()
        for age in range(min_age, max_age + 1)
    ]
    assert_same_rows(clean(df).select("age", "age_group"), expected)


def test_accepts_zero_amount_and_rejects_negative_amount(spark):
    df = make_purchases_df(
        spark, *(make_purchase(amount=amount) for amount in (0.0, NAN, -0.01, None))
    )
    assert_same_rows(clean(df).select("purchase_amount"), [(0.0,), (NAN,)])


def test_retains_rows_with_null_labels_and_dates(spark):
    df = make_purchases_df(
        spark,
        make_purchase(education=None, day=None, category=None),
        make_purchase(day=date(1970, 12, 1)),
    )
    assert_same_rows(
        clean(df).select("purchase_year", "purchase_month"), [(None, None), (1970, 12)]
    )


def test_deduplicates_equivalent_values_but_not_label_variants(spark):
    duplicate_pairs = [
        (make_purchase(education=None), make_purchase(education="")),
        (make_purchase(income=NAN), make_purchase(income=-NAN)),
        (make_purchase(amount=0.0), make_purchase(amount=-0.0)),
    ]
    distinct_rows = [
        make_purchase(category=label) for label in ("food", "Food", "food ")
    ]
    df = make_purchases_df(
        spark, *(row for pair in duplicate_pairs for row in pair), *distinct_rows
    )
    assert clean(df).count() == 6
    assert_same_rows(find_duplicates(df), [(*first, 2) for first, _ in duplicate_pairs])


def test_parquet_row_group_pruning_does_not_drop_valid_rows(spark, tmp_path):
    rows = [
        make_purchase(income=NAN),
        make_purchase(income=-1.0),
        *(make_purchase(amount=amount) for amount in (NAN, -1.0, -0.0)),
    ]
    write_parquet(tmp_path / "rows.parquet", rows, PURCHASE, row_group_size=2)
    assert (
        clean(
            read_validated_parquet(spark, str(tmp_path / "rows.parquet"), PURCHASE)
        ).count()
        == 3
    )


def test_clean_rejected_and_duplicate_counts_sum_to_raw_count(spark, awkward_dir):
    raw_df = PURCHASES.read(spark, awkward_dir)
    duplicate_count = sum(row.copies - 1 for row in find_duplicates(raw_df).collect())
    assert (
        clean(raw_df).count() + find_rejected(raw_df).count() + duplicate_count
        == raw_df.count()
    )


@pytest.mark.parametrize(
    "bounds, labels", [((), ("a",)), ((2, 1), ("a", "b", "c")), ((1, 2), ("a", "b"))]
)
def test_invalid_bands_raise_value_error(bounds, labels):
    with pytest.raises(ValueError):
        Bands(bounds, labels)
