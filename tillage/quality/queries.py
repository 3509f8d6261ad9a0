"""Quality reports on a directory of raw tables. Reports on stored layers build them in a scratch lake first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillage.ml.dataset import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET
from tillage.operators.aggregates import STATISTICS_KEYS
from tillage.operators.cleaning import clean, clean_finite
from tillage.plans import gold
from tillage.plans.queries import create_bronze_lake, create_silver_lake
from tillage.plans.silver import build_silver
from tillage.quality import drift, profiles, suites
from tillage.quality.feed import arrival_delays, gate_batches
from tillage.quality.reconciliation import reconcile
from tillage.sources.raw import FEED, PURCHASES
from tillage.storage.lake import Lake


def bronze_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each quality check on the bronze table."""
    return suites.check_bronze(create_bronze_lake(spark, data_dir))


def silver_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each quality check on the silver table."""
    return suites.check_silver(create_silver_lake(spark, data_dir))


def gold_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each quality check on the age and education statistics tables."""
    lake = Lake.scratch(spark)
    gold.write_statistics(lake, clean(PURCHASES.read(spark, data_dir)))
    return suites.check_gold(lake)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed checks per layer and flag the first layer that fails."""
    lake = create_bronze_lake(spark, data_dir)
    build_silver(lake)
    gold.update_gold(lake, STATISTICS_KEYS)
    return suites.summarise_checks_by_layer(suites.check_all(lake))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts across the stored bronze, silver and gold layers."""
    lake = create_bronze_lake(spark, data_dir)
    build_silver(lake)
    gold.update_gold(lake, ["time_analytics"])
    return reconcile(
        lake.bronze.read(), lake.silver.read(), lake.gold("time_analytics").read()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, distinct counts and ranges for every raw purchase column."""
    return profiles.profile_columns(PURCHASES.read(spark, data_dir))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit education and category labels. Undeclared labels add partitions, gold groups and feature dimensions."""
    return profiles.audit_labels(PURCHASES.read(spark, data_dir))


def validity_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows each validity rule rejects, and how many could be recovered by fixing its column."""
    return profiles.audit_rules(PURCHASES.read(spark, data_dir))


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of purchase-to-arrival delays for each arrival month."""
    return arrival_delays(FEED.read(spark, data_dir))


def feed_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid batches, quarantine the rest, and return the validation result per batch."""
    return gate_batches(Lake.scratch(spark), FEED.read(spark, data_dir))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical drift between the feed and the history, used to decide when to retrain."""
    history_df, feed_df = (
        clean(table.read(spark, data_dir)) for table in (PURCHASES, FEED)
    )
    return drift.label_drift(history_df, feed_df, CATEGORICAL_FEATURES)


def numeric_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure age, income and amount drift between the feed and the history, including shifts within a band."""
    history_df, feed_df = (
        clean_finite(table.read(spark, data_dir)) for table in (PURCHASES, FEED)
    )
    return drift.numeric_drift(history_df, feed_df, (*NUMERIC_FEATURES, TARGET))
