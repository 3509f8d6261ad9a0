"""Operators that shuffle packed purchases match the equivalent built-in DataFrame operations."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import awkward_tables
from tests.support import assert_same_rows, make_purchase, make_purchases_df
from tillage.operators.packing import (
    count_purchases,
    deduplicate_purchases,
    rebalance_purchases,
)
from tillage.schemas import DECLARED_LABELS


@pytest.fixture(scope="module")
def rows(spark):
    """Return every declared label crossed with the packed encoding's boundary values, plus the edge-case purchases."""
    ages = [None, -(2**31), -1, 0, 1, 255, 256]
    days = [
        None,
        date(1, 1, 1),
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(9999, 12, 31),
    ]
    educations, categories = (
        [*labels, None, "", "garden"] for labels in DECLARED_LABELS.values()
    )
    boundary_rows = [
        make_purchase(age=age, education=education, day=day, category=category)
        for age, education, day, category in product(ages, educations, days, categories)
    ]
    return make_purchases_df(
        spark,
        *boundary_rows,
        *boundary_rows[::3],
        *awkward_tables.tables()["customer_purchases"]
    )


def test_deduplicate_purchases_matches_distinct(rows):
    assert deduplicate_purchases(rows).schema == rows.schema
    assert_same_rows(deduplicate_purchases(rows), rows.distinct(), tolerance=0)


@pytest.mark.parametrize(
    "columns",
    [("length(education) AS shop", "*"), ("age", "education")],
    ids=["more", "fewer"],
)
def test_deduplicate_purchases_preserves_column_order_for_other_schemas(rows, columns):
    projected_df = rows.selectExpr(*columns)
    assert_same_rows(
        deduplicate_purchases(projected_df), projected_df.distinct(), tolerance=0
    )


def test_count_purchases_matches_group_by_all_columns(rows):
    assert_same_rows(
        count_purchases(rows, "copies"),
        rows.groupBy(*rows.columns).count(),
        tolerance=0,
    )


def test_rebalance_purchases_preserves_rows(rows):
    assert_same_rows(rebalance_purchases(rows, F.hash("education")), rows, tolerance=0)
