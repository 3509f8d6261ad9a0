"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillage import schemas
from tillage.operators import aggregates
from tillage.session import create_local_df
from tillage.sources import raw

NAN, INFINITY = float("nan"), float("inf")

RAW_TABLES = (raw.PURCHASES, raw.FEED, raw.CSV_LINES, raw.REQUESTS, raw.TRACKING_LOG)

_DUCKDB_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def failing(owner, name):
    """Patch attribute `name` of `owner` to raise `Stopped`, and assert that it propagates out of the block."""
    with mock.patch.object(owner, name, side_effect=Stopped), pytest.raises(Stopped):
        yield


@contextmanager
def setting(spark, key, value):
    """Temporarily override a Spark SQL config value."""
    previous_value = spark.conf.getAll.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def make_purchase(
    age=40,
    income=50000.0,
    education="master",
    amount=10.0,
    day=date(2024, 3, 15),
    category="food",
):
    """Build a purchase row, using valid defaults for unspecified fields."""
    return (age, income, education, amount, day, category)


def record(record_id, batch_id=1, arrived_at=datetime(2024, 3, 16, 12), **overrides):
    """Build a feed record that defaults to a valid purchase arriving on time."""
    return (record_id, batch_id, arrived_at, *make_purchase(**overrides))


def make_purchases_df(spark, *rows):
    return create_local_df(spark, rows, schemas.PURCHASE)


def make_feed_df(spark, *rows):
    return create_local_df(spark, rows, schemas.FEED)


def write_parquet(path, rows, schema, **options):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), path, **options
    )


def write_tables(data_dir, **rows_by_table):
    """Write all raw tables to `data_dir`. Unspecified tables are written empty."""
    for table in RAW_TABLES:
        write_parquet(
            table.path(data_dir), rows_by_table.get(table.name, []), table.schema
        )
    return str(data_dir)


def run_sql(query, data_dir):
    """Return the query as a DuckDB relation. Tables are loaded first, as Parquet statistics hide NaN from filters."""
    connection = duckdb.connect()
    for table in RAW_TABLES:
        connection.execute(
            f"CREATE TABLE {table.name} AS FROM read_parquet(?)", [table.path(data_dir)]
        )
    return connection.sql(query)


def assert_matches_sql(actual_df, query, data_dir):
    expected = run_sql(query, data_dir)
    assert [(name, _DUCKDB_TYPES[dtype]) for name, dtype in actual_df.dtypes] == list(
        zip(expected.columns, map(str, expected.types))
    )
    assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. NaN equals NaN, and floats are compared within `tolerance`."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_gold_matches_silver(lake):
    for name in aggregates.ANALYTICS_KEYS:
        assert_same_rows(
            lake.gold(name).read(), getattr(aggregates, name)(lake.silver.read())
        )
    for name, key in aggregates.STATISTICS_KEYS.items():
        assert_same_rows(
            lake.gold(name).read(), aggregates.buyer_statistics(lake.silver.read(), key)
        )


def list_data_files(table):
    """Return the data files in the table's current version."""
    return set(table.read().inputFiles())


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_tuples(rows):
    return [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]


def _sort_key(row):
    exact_keys = [repr(value) for value in row if not isinstance(value, (float, list))]
    float_keys = [
        (1, 0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, [value is None for value in row], float_keys


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
