"""Tests for reports against manually computed results."""

from datetime import date

from tests.support import assert_same_rows, make_purchase, make_purchases_df
from tillage.operators.cleaning import clean, find_near_duplicates
from tillage.operators.reports import cohort_retention


def test_near_duplicates_list_each_label_variant(spark):
    df = make_purchases_df(
        spark,
        make_purchase(),
        make_purchase(),
        make_purchase(category=" Food"),
        make_purchase(age=41, category="FOOD"),
    )
    expected = [
        (*make_purchase(), 2, "master", "food"),
        (*make_purchase(), 2, "master", " Food"),
    ]
    assert_same_rows(find_near_duplicates(clean(df)), expected)


def test_retention_is_zero_in_months_without_returning_customers(spark):
    visits = [(20, 1), (30, 1), (20, 3), (20, 3), (40, 4)]
    df = make_purchases_df(
        spark,
        *(make_purchase(age=age, day=date(2024, month, 9)) for age, month in visits),
        make_purchase(day=None)
    )
    january_cohort = [
        (date(2024, 1, 1), *month)
        for month in ((0, 2, 1.0), (1, 0, 0.0), (2, 1, 0.5), (3, 0, 0.0))
    ]
    assert_same_rows(
        cohort_retention(df), [*january_cohort, (date(2024, 4, 1), 0, 1, 1.0)]
    )
