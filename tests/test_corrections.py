"""Test that retractions and label repairs match a rebuild, rewrite only affected data and recover from crashes."""

from datetime import date
from unittest import mock

import pytest

from tests.support import (
    NAN,
    Stopped,
    assert_gold_matches_silver,
    assert_same_rows,
    list_data_files,
    make_feed_df,
    make_purchase,
    make_purchases_df,
    record,
)
from tillage.cli import main
from tillage.operators.cleaning import clean
from tillage.operators.merge import subtract_rows
from tillage.plans.corrections import repair_labels, retract_batches
from tillage.plans.refresh import refresh, refresh_incrementally
from tillage.schemas import PURCHASE_COLUMNS
from tillage.storage.table import Table

UNAFFECTED_PURCHASE = make_purchase(
    education="phd", category="books", day=date(2021, 6, 1)
)
FEED_RECORDS = (
    record(1, batch_id=7),
    record(2, batch_id=7, age=30),
    record(3, batch_id=8, age=30),
    record(4, batch_id=7, age=77, amount=NAN),
    record(5, batch_id=7, education="", category="", day=None),
    record(6, batch_id=7, age=5),
)
REMAINING_PURCHASES = [make_purchase(), UNAFFECTED_PURCHASE, make_purchase(age=30)]


def list_unaffected_files(lake):
    """List the files in the bronze, silver and gold `time_analytics` partitions containing `UNAFFECTED_PURCHASE`."""
    partitions = (
        lake.bronze.read_partition(education="phd"),
        lake.silver.read_partition(product_category="books"),
        lake.gold("time_analytics").read_partition(purchase_year=2021),
    )
    return [df.inputFiles() for df in partitions]


def crash_before_publish(table_name, job):
    """Run `job` and simulate a crash just before it publishes `table_name`."""
    original_publish = Table._publish

    def publish_or_crash(table, *args, **kwargs):
        if table.path.endswith(table_name):
            raise Stopped
        return original_publish(table, *args, **kwargs)

    with mock.patch.object(Table, "_publish", publish_or_crash), pytest.raises(Stopped):
        job()


@pytest.fixture
def loaded(spark, lake):
    refresh(
        lake,
        make_purchases_df(spark, make_purchase(), UNAFFECTED_PURCHASE),
        forest=None,
    )
    refresh_incrementally(lake, make_feed_df(spark, *FEED_RECORDS))
    return lake


def test_retraction_recovers_from_crashes_and_is_idempotent(spark, loaded):
    unaffected_files = list_unaffected_files(loaded)
    for table_name in ("bronze/purchases", "silver/purchases", "gold/time_analytics"):
        crash_before_publish(table_name, lambda: retract_batches(loaded, [7]))
    retract_batches(loaded, [7, 7, 99])
    assert_same_rows(loaded.bronze.read(), REMAINING_PURCHASES)
    assert_same_rows(
        loaded.silver.read(), clean(make_purchases_df(spark, *REMAINING_PURCHASES))
    )
    assert_gold_matches_silver(loaded)
    assert all(unaffected_files) and list_unaffected_files(loaded) == unaffected_files


def test_redelivery_and_refresh_do_not_restore_retracted_records(spark, loaded):
    assert main(["withdraw", loaded.root, "7"]) == 0
    refresh_incrementally(loaded, make_feed_df(spark, *FEED_RECORDS))
    assert_same_rows(loaded.bronze.read(), REMAINING_PURCHASES)
    refresh(
        loaded,
        make_purchases_df(spark, make_purchase(), UNAFFECTED_PURCHASE),
        forest=None,
    )
    retract_batches(loaded, [])
    assert_same_rows(loaded.bronze.read(), REMAINING_PURCHASES)
    assert_same_rows(loaded.silver.read(), clean(loaded.bronze.read()))
    assert_gold_matches_silver(loaded)


def test_label_repair_recovers_from_crashes_and_deduplicates_purchases(spark, lake):
    unchanged_rows = [
        UNAFFECTED_PURCHASE,
        make_purchase(category="\tfood"),
        make_purchase(category="boo\N{KELVIN SIGN}s", education=None),
    ]
    dirty_rows = [make_purchase(category=" Food"), make_purchase(education="MASTER ")]
    dirty_rows += [
        make_purchase(amount=NAN, day=None, category=label)
        for label in ("Other", "other ")
    ]
    refresh(
        lake,
        make_purchases_df(spark, make_purchase(), *unchanged_rows, *dirty_rows),
        forest=None,
    )
    unaffected_files = list_unaffected_files(lake)
    for table_name in (
        "silver/purchases",
        "gold/buyer_totals",
        "gold/product_analytics",
    ):
        crash_before_publish(table_name, lambda: repair_labels(lake))
    repair_labels(lake)
    files_after_repair = list_data_files(lake.silver)
    assert main(["repair-labels", lake.root]) == 0

    expected = [
        make_purchase(),
        *unchanged_rows,
        make_purchase(amount=NAN, day=None, category="other"),
    ]
    assert_same_rows(lake.silver.read().select(*PURCHASE_COLUMNS), expected)
    assert_gold_matches_silver(lake)
    assert list_data_files(lake.silver) == files_after_repair
    assert all(unaffected_files) and list_unaffected_files(lake) == unaffected_files


def test_retraction_matches_purchases_after_label_repair(spark, lake):
    refresh(
        lake,
        make_purchases_df(
            spark, make_purchase(age=21, category="FOOD"), make_purchase(age=22)
        ),
        forest=None,
    )
    bad_batch = [
        record(1, batch_id=7, age=20, category="Food "),
        record(2, batch_id=7, age=21),
        record(3, batch_id=7, age=22, education="Master"),
        record(4, batch_id=7, age=23),
    ]
    refresh_incrementally(lake, make_feed_df(spark, *bad_batch))
    repair_labels(lake)
    refresh_incrementally(
        lake, make_feed_df(spark, record(5, batch_id=8, age=23, category="Food"))
    )
    retract_batches(lake, [7])

    expected = [
        make_purchase(age=21),
        make_purchase(age=22),
        make_purchase(age=23, category="Food"),
    ]
    assert_same_rows(lake.silver.read().select(*PURCHASE_COLUMNS), expected)
    assert_gold_matches_silver(lake)


def test_subtract_rows_removes_one_copy_per_deleted_row_on_skewed_data(spark):
    existing_df = make_purchases_df(
        spark,
        *[make_purchase()] * 25_001,
        make_purchase(day=None),
        make_purchase(age=20),
        UNAFFECTED_PURCHASE,
    )
    deletes_df = make_purchases_df(
        spark,
        *[make_purchase()] * 3,
        *[make_purchase(age=20)] * 2,
        make_purchase(age=99),
    )
    remaining_counts_df = (
        subtract_rows(existing_df, deletes_df, "purchase_date")
        .groupBy(*PURCHASE_COLUMNS)
        .count()
    )
    assert_same_rows(
        remaining_counts_df,
        [
            (*make_purchase(), 24_998),
            (*make_purchase(day=None), 1),
            (*UNAFFECTED_PURCHASE, 1),
        ],
    )
