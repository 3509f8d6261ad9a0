"""Tests that queries match their reference SQL on generated, edge-case and empty tables."""

import pytest

from tests.support import assert_matches_sql, make_purchase, write_tables
from tillage.ml import queries as ml
from tillage.operators import queries as operators
from tillage.operators import sql as operators_sql


def test_top_purchases_match_sql_with_many_ties_and_duplicates(spark, tmp_path):
    rows = [
        make_purchase(amount=float(amount), category=name)
        for amount in range(300)
        for name in ("tied", "copied", None)
    ]
    rows += [
        make_purchase(income=1000.0 + i, amount=292.5, category="tied")
        for i in range(3000)
    ]
    rows += [make_purchase(amount=999.0, category="copied")] * 3000
    data_dir = write_tables(tmp_path, customer_purchases=rows)
    assert_matches_sql(
        operators.top_monthly_purchases(spark, data_dir),
        operators_sql.TOP_MONTHLY_PURCHASES,
        data_dir,
    )
