"""Tests for raw tables, sample purchases and CSV exports."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import CSV_LINES
from tests.support import assert_same_rows, make_purchase, make_purchases_df
from tillage.plans.bronze import load_csv_lines
from tillage.schemas import CSV_LINE, DECLARED_LABELS, PURCHASE, SchemaMismatchError
from tillage.session import create_local_df
from tillage.sources.csv_exports import HEADER, parse_lines, read_export_files
from tillage.sources.raw import read_validated_parquet
from tillage.sources.samples import generate_sample_purchases


def test_rejects_source_with_missing_columns_or_wrong_types(spark, tmp_path):
    path = str(tmp_path / "source")
    make_purchases_df(spark, make_purchase()).drop("income").withColumn(
        "age", F.lit("40")
    ).write.parquet(path)
    with pytest.raises(
        SchemaMismatchError, match="income is missing; column age is string, not int"
    ):
        read_validated_parquet(spark, path, PURCHASE)


def test_ignores_extra_source_columns(spark, tmp_path):
    path = str(tmp_path / "source")
    make_purchases_df(spark, make_purchase()).select(
        F.lit(1).alias("shop"), "*"
    ).write.parquet(path)
    assert_same_rows(read_validated_parquet(spark, path, PURCHASE), [make_purchase()])


def test_samples_cover_expected_value_ranges(spark):
    sample_df = generate_sample_purchases(spark)
    assert sample_df.dtypes == make_purchases_df(spark).dtypes
    assert sample_df.distinct().count() == 100_000
    low, high = (
        sample_df.agg(*(agg_fn(name).alias(name) for name in sample_df.columns)).first()
        for agg_fn in (F.min, F.max)
    )
    assert (low.age, high.age) == (18, 80)
    assert (low.purchase_date, high.purchase_date) == (
        date(2020, 1, 1),
        date(2024, 12, 31),
    )
    assert 20_000 <= low.income < 20_100 and 199_900 < high.income <= 200_000
    assert 0 <= low.purchase_amount < 1 and 999 < high.purchase_amount <= 1000
    assert sample_df.filter(
        "income <> round(income, 2) OR purchase_amount <> round(purchase_amount, 2)"
    ).isEmpty()
    for name, labels in DECLARED_LABELS.items():
        counts = dict(sample_df.groupBy(name).count().collect())
        assert counts == {
            label: pytest.approx(100_000 / len(labels), rel=0.03) for label in labels
        }


def test_sample_values_depend_only_on_seed(spark):
    baseline, larger, other_seed = (
        set(generate_sample_purchases(spark, *args).collect())
        for args in ((50, 1), (77, 1), (50, 2))
    )
    assert baseline < larger
    assert not baseline & other_seed


def test_parse_lines_assigns_status_to_each_csv_line(spark):
    lines_df = create_local_df(
        spark,
        [(line_id, "shop.csv", line) for line_id, line in enumerate(CSV_LINES)],
        CSV_LINE,
    )
    assert {
        row.line_text: row.status for row in parse_lines(lines_df).collect()
    } == CSV_LINES


def test_export_files_load_into_bronze_and_quarantine(spark, lake, tmp_path):
    # Synthetic data with one intentionally malformed line.
    valid_line = '30,5.5,"p,h""d",-1,2024-02-29, food'
    malformed_line = "30;5.5;phd"
    (tmp_path / "shop.csv").write_text(
        "\n".join([HEADER, valid_line, malformed_line, valid_line, ",,,,,"])
    )
    results_df = load_csv_lines(
        lake, read_export_files(spark, str(tmp_path / "shop.csv"))
    )
    parsed = (30, 5.5, 'p,h"d', -1.0, date(2024, 2, 29), " food")
    assert_same_rows(lake.bronze.read(), [parsed, parsed, (None,) * 6])
    assert lake.bronze.current().layout.partition_by == ("education",)
    line_id = results_df.filter("status = 'malformed'").first().line_id
    assert_same_rows(
        lake.quarantine("csv_lines").read(), [(line_id, "shop.csv", malformed_line)]
    )
