"""Tests for physical plan properties that affect scalability: shuffles, pushdown, pruning and broadcasts."""

import re
from datetime import datetime

import pytest

from tests.support import make_feed_df, get_final_plan, record, setting
from tillage.ml import queries as ml
from tillage.operators import aggregates
from tillage.operators import queries as operators
from tillage.operators.cleaning import clean
from tillage.operators.merge import (
    distinct_except,
    missing_rows,
    find_candidate_matches,
)
from tillage.operators.sql import TOP_MONTHLY_PURCHASES
from tillage.plans.bronze import ingest_feed_records
from tillage.sources.raw import PURCHASES
from tillage.storage import scratch


def test_clean_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, small_dir
):
    after_shuffle, before_shuffle = get_final_plan(
        clean(PURCHASES.read(spark, small_dir))
    ).split("Exchange")
    assert "HashAggregate" in before_shuffle
    assert "Filter" not in after_shuffle
    assert "PushedFilters: [IsNotNull(age)" in before_shuffle


def test_enrich_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_final_plan(
        operators.enrich_valid_purchases(spark, small_dir)
    )


def test_gold_aggregation_prunes_unused_silver_columns(spark, lake, small_dir):
    lake.silver.overwrite(clean(PURCHASES.read(spark, small_dir)))
    plan = get_final_plan(aggregates.product_analytics(lake.silver.read()))
    assert "ReadSchema: struct<age:int,purchase_amount:double>" in plan


def test_merge_deduplicates_before_single_shuffle(spark):
    plan = get_final_plan(
        distinct_except(spark.range(1000).selectExpr("id % 7 AS id"), spark.range(3))
    )
    _, before_shuffle = plan.split("Exchange")
    assert "HashAggregate" in before_shuffle


def test_merge_scan_skips_dates_not_in_batch(spark, lake):
    for month in (1, 2, 3):
        ingest_feed_records(
            lake,
            make_feed_df(
                spark,
                *(
                    record(100 * month + i, 1, datetime(2024, month, 9))
                    for i in range(10)
                )
            ),
        )
    existing_df = lake.feed_records.read()
    batch_df = existing_df.filter("record_id IN (100, 300)")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        matches_df = find_candidate_matches(
            existing_df, batch_df, "arrival_date", ["arrival_date"]
        )
        assert len(matches_df.collect()) == 20
    scan = matches_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 20


def test_feed_records_scan_returns_only_ids_for_batch_dates(spark, lake):
    records = [record(day, 1, datetime(2024, 1, day)) for day in range(1, 31)]
    ingest_feed_records(lake, make_feed_df(spark, *records))
    feed_table = lake.feed_records
    batch_df = make_feed_df(spark, *records[::2]).selectExpr(
        "*", "date(arrived_at) AS arrival_date"
    )
    assert (
        find_candidate_matches(
            feed_table.read(), batch_df, "arrival_date", ["arrival_date"]
        ).count()
        == 15
    )
    missing_df = missing_rows(
        feed_table,
        feed_table.current(),
        batch_df.replace(1, 99, "record_id"),
        key="record_id",
    )
    assert "ReadSchema: struct<record_id:bigint,arrival_date:date>" in get_final_plan(
        missing_df
    )
    assert [row.record_id for row in missing_df.collect()] == [99]


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (100, False)])
def test_broadcast_if_small_respects_size_limit(
    spark, tmp_path, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(scratch, "MAX_SMALL_BYTES", limit)
    path = str(tmp_path / "100% a+b")
    spark.range(10).write.parquet(path)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_final_plan(
            spark.range(100).join(
                scratch.broadcast_if_small(spark.read.parquet(path)), "id"
            )
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast
