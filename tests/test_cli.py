"""End-to-end tests for the CLI commands against a single lake."""

import logging

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_matches_sql,
    make_purchase,
    make_purchases_df,
    record,
    write_parquet,
)
from tillage.cli import main
from tillage.plans import sql
from tillage.sources.raw import FEED, PURCHASES, REQUESTS
from tillage.storage.table import TableNotFoundError
from tillage.streaming.scoring import get_live_predictions_table
from tillage.streaming.sql import FEED_SILVER


@pytest.fixture(autouse=True)
def restore_logging():
    yield
    logging.getLogger("tillage").handlers = []


def test_stages_run_individually_and_log_progress(lake, tmp_path):
    log_file = tmp_path / "logs" / "jobs.log"
    assert (
        main(["--log-file", str(log_file), "bronze", lake.root, "--sample", "300"]) == 0
    )
    assert "published bronze version 1" in log_file.read_text()
    assert main(["silver", lake.root, "--quarantine"]) == 0
    assert main(["gold", lake.root, "--no-model"]) == 0
    assert main(["quality", lake.root, "--min-rows", "300"]) == 0
    assert main(["quality", lake.root]) == 1


def test_stage_fails_when_input_table_is_missing(lake):
    with pytest.raises(TableNotFoundError):
        main(["silver", lake.root])


def test_stream_and_backfill_populate_silver(spark, lake, small_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    FEED.read(spark, small_dir).write.parquet(landing_dir)
    assert main(["stream", lake.root, "--source", landing_dir, "--into", "silver"]) == 0
    assert (
        main(["backfill", lake.root, "--source", landing_dir, "--category", "food"])
        == 0
    )
    assert_matches_sql(lake.silver.read(), FEED_SILVER, small_dir)


def test_maintenance_commands_accept_table_paths(spark, lake, capsys):
    for _ in range(2):
        lake.bronze.append(make_purchases_df(spark, make_purchase()))
    assert main(["compact", lake.silver.path, lake.bronze.path]) == 1
    assert len(lake.bronze.read().inputFiles()) == 1
    assert main(["inventory", lake.bronze.path]) == 0
    capsys.readouterr()
    assert main(["vacuum", lake.bronze.path, "--days", "0"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_export_writes_only_current_rows_and_does_not_overwrite(spark, lake, tmp_path):
    for age in (20, 30):
        lake.bronze.overwrite(make_purchases_df(spark, make_purchase(age=age)))
    export_dir = str(tmp_path / "export")
    assert main(["export", lake.bronze.path, "--to", export_dir]) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        main(["export", lake.bronze.path, "--to", export_dir])
    assert spark.read.parquet(export_dir).collect() == [make_purchase(age=30)]


def test_quality_gate_loads_only_passing_batches_into_bronze(lake, tmp_path):
    write_parquet(
        tmp_path / "upload",
        [record(1), record(2, 2, age=50), record(3, 2, age=3)],
        FEED.schema,
    )
    assert (
        main(["load-feed", lake.root, "--source", str(tmp_path / "upload"), "--gate"])
        == 0
    )
    assert lake.bronze.read().collect() == [make_purchase()]


def test_checks_compacts_and_cleans_plain_parquet_table_by_path(
    spark, tmp_path, capsys
):
    path = str(tmp_path / "other tool")
    df = make_purchases_df(
        spark, *(make_purchase(education="007", age=age) for age in (20, 20, 30, 5))
    )
    df.write.partitionBy("education").parquet(path)
    assert main(["check-plain", "--source", path]) == 1
    for command, check_flags in (("compact-plain", []), ("clean-plain", ["--silver"])):
        assert (
            main([command, "--source", path, "--below", str(tmp_path / "results")]) == 0
        )
        path = capsys.readouterr().out.splitlines()[-1]
        assert len(spark.read.parquet(path).inputFiles()) == 1
        assert (
            main(["check-plain", "--source", path, "--min-rows", "2", *check_flags])
            == 0
        )
    assert sorted(spark.read.parquet(path).select("age", "education").collect()) == [
        (20, "007"),
        (30, "007"),
    ]
