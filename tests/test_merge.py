"""A merge finds exactly the missing rows, and its shuffle volume scales with batch size rather than table size."""

from datetime import date

import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    make_purchase,
    make_purchases_df,
    setting,
)
from tillage.operators import merge
from tillage.operators.cleaning import enrich
from tillage.schemas import PURCHASE_COLUMNS

DAYS = [None, *(date(2024, month, 1) for month in range(1, 5))]


def count_shuffled_rows(node):
    """Return the total shuffle records written by an executed plan node and its descendants."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


@pytest.mark.parametrize("stored_per_day", [10, 2000])
def test_shuffle_volume_scales_with_batch_size_not_table_size(
    spark, lake, stored_per_day
):
    existing_rows = [
        make_purchase(amount=float(amount), day=day)
        for day in DAYS
        for amount in range(stored_per_day)
    ]
    lake.silver.overwrite(enrich(make_purchases_df(spark, *existing_rows)))
    duplicate_rows, new_rows = (
        [make_purchase(amount=amount, day=day) for day in DAYS] for amount in (1.0, 1.5)
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        missing_df = merge.missing_rows(
            lake.silver,
            lake.silver.current(),
            make_purchases_df(spark, *duplicate_rows, *new_rows),
        )
        assert set(missing_df.collect()) == set(new_rows)
    assert count_shuffled_rows(missing_df._jdf.queryExecution().executedPlan()) == len(
        new_rows
    ) + 2 * len(duplicate_rows)


@pytest.mark.parametrize("limit", [0, 4, 8, merge.MAX_BROADCAST_ROWS])
def test_missing_rows_are_independent_of_broadcast_limit(
    spark, lake, monkeypatch, limit
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", limit)
    existing_rows = [
        make_purchase(amount=amount, education=None, day=day)
        for day in DAYS
        for amount in (NAN, 0.0, 7.0)
    ]
    lake.silver.overwrite(enrich(make_purchases_df(spark, *existing_rows)))
    duplicate_rows = [
        make_purchase(amount=amount, education=None, day=day)
        for day in DAYS
        for amount in (-NAN, -0.0)
    ]
    new_rows = [make_purchase(amount=8.0, day=day) for day in DAYS]
    batch_df = make_purchases_df(spark, *duplicate_rows, *new_rows, *[new_rows[2]] * 20)
    assert_same_rows(
        merge.missing_rows(lake.silver, lake.silver.current(), batch_df), new_rows
    )


def test_candidate_filter_is_skipped_only_for_dates_over_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", 2)
    existing_df = make_purchases_df(
        spark, *(make_purchase(age=age, day=day) for day in DAYS for age in (20, 21))
    )
    small_day_rows = [make_purchase(age=20, day=day) for day in DAYS[:3]]
    skewed_day_rows = [make_purchase(age=age, day=DAYS[3]) for age in (20, 21)]
    batch_df = make_purchases_df(spark, *small_day_rows, *[skewed_day_rows[0]] * 3)
    assert_same_rows(
        merge.find_candidate_matches(
            existing_df, batch_df, "purchase_date", PURCHASE_COLUMNS
        ),
        small_day_rows + skewed_day_rows,
    )
