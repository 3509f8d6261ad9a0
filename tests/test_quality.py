"""Tests for data quality checks on stored tables."""

from datetime import date

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_feed_df,
    make_purchase,
    make_purchases_df,
    record,
)
from tillage.operators.aggregates import time_analytics
from tillage.operators.cleaning import clean
from tillage.plans.refresh import refresh
from tillage.quality import checks, suites
from tillage.quality.drift import label_drift, numeric_drift
from tillage.quality.feed import (
    arrival_delays,
    gate_batches,
    quarantined_records_table,
    published_records_table,
    exclude_quarantined_records,
)
from tillage.quality.profiles import audit_rules
from tillage.quality.reconciliation import reconcile
from tillage.sources.samples import generate_sample_purchases


def get_failed_checks(results_df):
    return results_df.filter("NOT passed").drop("passed")


def test_sample_purchases_pass_all_checks(spark, lake):
    refresh(lake, generate_sample_purchases(spark), forest=None)
    expected = [
        ("bronze", 14, 0, True, False),
        ("silver", 19, 0, True, False),
        ("gold", 4, 0, True, False),
    ]
    assert_same_rows(suites.summarise_checks_by_layer(suites.check_all(lake)), expected)


def test_summary_flags_first_failing_layer(spark, lake):
    refresh(lake, make_purchases_df(spark, make_purchase(age=5)), forest=None)
    expected = [
        ("bronze", 14, 0, True, False),
        ("silver", 19, 3, False, True),
        ("gold", 4, 2, False, False),
    ]
    assert_same_rows(
        suites.summarise_checks_by_layer(suites.check_all(lake, min_rows=1)), expected
    )


def test_bronze_checks_use_stored_schema(spark, lake):
    df = (
        make_purchases_df(spark, make_purchase(day=None))
        .withColumns({"age": F.lit("40"), "shop": F.lit(1)})
        .drop("income")
    )
    lake.bronze.overwrite(df)
    expected = [
        ("row_count", "*", 1),
        ("column_set", "*", 2),
        ("column_type", "age", 1),
        ("column_type", "income", 1),
        ("null_count", "income", None),
        ("null_count", "purchase_date", 1),
    ]
    assert_same_rows(get_failed_checks(suites.check_bronze(lake)), expected)


def test_silver_checks_cover_year_range_and_unexpected_columns(spark, lake):
    df = clean(
        make_purchases_df(
            spark,
            make_purchase(day=date(2019, 12, 31)),
            make_purchase(day=date(2024, 12, 31)),
        )
    )
    lake.silver.overwrite(df.withColumn("note", F.lit(None).cast("string")))
    expected = [("min_year", "purchase_date", 2019), ("null_count", "note", 2)]
    assert_same_rows(get_failed_checks(suites.check_silver(lake, min_rows=2)), expected)


def test_gold_checks_fail_on_missing_table_or_schema_mismatch(spark, lake):
    lake.gold("age_statistics").overwrite(
        spark.range(1).select(F.lit("65+").alias("age_group"), "id")
    )
    expected = [
        ("age_statistics", "column_set", 4),
        ("education_statistics", "row_count", 0),
        ("education_statistics", "column_set", 4),
    ]
    assert_same_rows(get_failed_checks(suites.check_gold(lake)), expected)


def test_empty_lake_fails_all_checks(lake):
    assert suites.check_all(lake).filter("passed").collect() == []


def test_reconciliation_detects_missing_and_extra_rows(spark):
    january, february, march, april = (
        make_purchase(day=date(2024, month, 1)) for month in (1, 2, 3, 4)
    )
    silver_df = clean(make_purchases_df(spark, january, march, april))
    gold_df = time_analytics(silver_df).filter("purchase_month <> 3")
    result_df = reconcile(
        make_purchases_df(spark, january, february, march), silver_df, gold_df
    )
    assert_same_rows(
        result_df.select("purchase_month", "balanced"),
        [(1, True), (2, False), (3, False), (4, False)],
    )


def test_one_invalid_record_quarantines_entire_batch(spark, lake):
    passing = [record(1, batch_id=1), record(2, batch_id=1)]
    failing = [
        record(3, batch_id=2),
        record(4, batch_id=2, education=""),
        record(5, batch_id=3, age=17),
        record(6, batch_id=4, day=date(2025, 1, 1)),
    ]
    for _ in range(2):
        gate_batches(lake, make_feed_df(spark, *passing, *failing, *passing, *failing))
        assert_same_rows(
            published_records_table(lake).read().drop("arrival_date"), passing
        )
        assert_same_rows(
            quarantined_records_table(lake).read().drop("arrival_date"), failing
        )


def test_quality_gate_preserves_earlier_uploads_and_excludes_quarantined_records(
    spark, lake
):
    first = [
        record(1, batch_id=1),
        record(2, batch_id=2),
        record(3, batch_id=2, age=17),
    ]
    second = [
        record(2, batch_id=2),
        record(4, batch_id=3),
        record(5, batch_id=4, amount=None),
    ]
    for upload in (first, second, first):
        gate_batches(lake, make_feed_df(spark, *upload))
    assert_same_rows(
        published_records_table(lake).read().select("record_id"), [(1,), (4,)]
    )
    assert_same_rows(
        quarantined_records_table(lake).read().select("record_id"), [(2,), (3,), (5,)]
    )
    assert_same_rows(
        exclude_quarantined_records(lake, make_feed_df(spark, *first, *second)),
        [first[0], second[1]],
    )


def test_arrival_delays_match_expected_buckets(spark):
    days = [
        date(2024, 3, 17),
        date(2024, 3, 15),
        date(2024, 3, 14),
        date(2024, 3, 13),
        None,
    ]
    delays_df = arrival_delays(
        make_feed_df(
            spark,
            *(record(record_id, day=day) for record_id, day in enumerate(days)),
            record(1)
        )
    )
    expected = [
        ("early", 1, 0.2),
        ("1-2 days", 2, 0.4),
        ("3-7 days", 1, 0.2),
        ("undated", 1, 0.2),
    ]
    assert_same_rows(delays_df, [(date(2024, 3, 1), *row) for row in expected])


def test_rule_audit_counts_sole_cause_only_when_other_rules_pass(spark):
    valid = [
        make_purchase(age=18, amount=0.0),
        make_purchase(age=100, income=float("nan")),
    ]
    one_violation = [
        make_purchase(age=17),
        make_purchase(age=17),
        make_purchase(income=None),
    ]
    two_violations = [
        make_purchase(age=None, income=0.0),
        make_purchase(age=101, amount=-1.0),
    ]
    expected = [
        ("age", 3, 1, 3, 2),
        ("income", 5, 1, 1, 1),
        ("purchase_amount", 6, 0, 1, 0),
    ]
    assert_same_rows(
        audit_rules(make_purchases_df(spark, *valid, *one_violation, *two_violations)),
        expected,
    )


def test_label_drift_is_null_when_one_input_is_empty(spark):
    drift_df = label_drift(
        make_purchases_df(spark, make_purchase()),
        make_purchases_df(spark),
        ["education"],
    )
    assert_same_rows(drift_df, [("education", "master", 1, 0, 1.0, None, None)])


def test_numeric_drift_ranges_from_zero_for_identical_to_one_for_disjoint_values(spark):
    history_df = make_purchases_df(
        spark, make_purchase(age=20, amount=0.0), make_purchase(age=30, amount=10.0)
    )
    feed_df = make_purchases_df(
        spark, make_purchase(age=60, amount=10.0), make_purchase(age=70, amount=20.0)
    )
    expected = [
        ("age", 25.0, 65.0, 1.0),
        ("income", 50000.0, 50000.0, 0.0),
        ("purchase_amount", 5.0, 15.0, 0.5),
    ]
    drift_df = numeric_drift(history_df, feed_df, ["age", "income", "purchase_amount"])
    assert_same_rows(drift_df.drop("history_rows", "feed_rows"), expected)


def test_checks_support_special_characters_in_column_names(spark):
    name = "shop's `note`.\\"
    df = spark.range(2).select(F.lit(None).cast("string").alias(name))
    assert_same_rows(
        checks.run_checks(df, [checks.no_nulls(name)]), [("null_count", name, 2, False)]
    )
