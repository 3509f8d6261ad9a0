"""Tests that streams match batch results regardless of micro-batch boundaries, failures and restarts."""

from itertools import count
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    make_purchase,
    make_purchases_df,
    record,
    run_sql,
    write_parquet,
)
from tillage import schemas
from tillage.ml.models import fit_forest
from tillage.operators.cleaning import clean
from tillage.plans.bronze import landed_records
from tillage.plans.gold import read_analytics
from tillage.plans.refresh import refresh
from tillage.sources.raw import FEED, REQUESTS
from tillage.sources.replay import replay_table, watch_folder
from tillage.storage.versions import Versions
from tillage.streaming import layers, monitors, runner, sql
from tillage.streaming.runner import run_stream
from tillage.streaming.scoring import get_live_predictions_table, score_stream

JOBS = {
    layers.update_all_layers: (read_analytics, sql.FEED_ANALYTICS),
    layers.ingest_records: (landed_records, sql.LANDED_RECORDS),
    layers.clean_into_silver: (lambda lake: lake.silver.read(), sql.FEED_SILVER),
    layers.clean_into_gold: (read_analytics, sql.FEED_ANALYTICS),
    monitors.monitor_health: (
        lambda lake: monitors.get_daily_health_table(lake).read(),
        sql.DAILY_FEED_HEALTH,
    ),
    monitors.track_sliding_revenue: (
        lambda lake: monitors.get_sliding_revenue_table(lake).read(),
        sql.SLIDING_REVENUE,
    ),
}


class LandingZone:
    """A landing directory for feed files, read as one file per micro-batch."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._numbers = count()

    def upload(self, *records):
        write_parquet(
            self._folder / f"{next(self._numbers)}.parquet", records, schemas.FEED
        )

    def stream(self):
        return watch_folder(
            self._spark, str(self._folder), schemas.FEED, files_per_increment=1
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def crash_at_first_publish(job, after_publish):
    """Run `job` and simulate a crash just before its first table commit, or just after if `after_publish`."""
    original_publish = Versions.publish
    calls = count()

    def failing_publish(version_log, version):
        if after_publish and next(calls) == 0:
            original_publish(version_log, version)
        raise Stopped

    with mock.patch.object(Versions, "publish", failing_publish), pytest.raises(
        StreamingQueryException
    ):
        job()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    lake, landing, awkward_dir, job
):
    records = awkward_tables.tables()["purchase_feed"][::-1]
    landing.upload(*records[:100])
    job(lake, landing.stream())
    landing.upload(*records[100:190])
    for after_publish in (False, True):
        crash_at_first_publish(lambda: job(lake, landing.stream()), after_publish)
    landing.upload(*records[190:])
    job(lake, landing.stream())

    read_output, expected_sql = JOBS[job]
    assert_matches_sql(read_output(lake), expected_sql, awkward_dir)
    if job is monitors.track_sliding_revenue:
        out_of_window_sql = "FROM purchase_feed WHERE (arrived_at::DATE - purchase_date BETWEEN 0 AND 7) IS NOT TRUE"
        assert_same_rows(
            monitors.get_out_of_window_table(lake).read(),
            run_sql(out_of_window_sql, awkward_dir).fetchall(),
        )


def test_deduplicates_signed_zeros_and_nans_across_micro_batches(lake, landing):
    nan = float("nan")
    landing.upload(
        record(1, amount=0.0), record(2, income=nan), record(3, education="")
    )
    landing.upload(
        record(4, amount=-0.0), record(5, income=-nan), record(6, education=None)
    )
    layers.clean_into_silver(lake, landing.stream())
    monitors.track_sliding_revenue(lake, landing.stream())
    assert lake.silver.read().count() == 3
    assert {
        row.total_purchases
        for row in monitors.get_sliding_revenue_table(lake).read().collect()
    } == {3}


def test_stream_deduplicates_against_batch_loaded_rows(spark, lake, landing):
    refresh(
        lake,
        make_purchases_df(spark, make_purchase(age=20), make_purchase(age=30)),
        forest=None,
    )
    landing.upload(record(1, age=20), record(2, age=40))
    landing.upload(record(3, age=30), record(4, age=40))
    layers.clean_into_gold(lake, landing.stream())
    assert_same_rows(lake.silver.read().select("age"), [(20,), (30,), (40,)])
    assert_same_rows(
        lake.gold("product_analytics").read(), [("food", 3, 10.0, 30.0, 3)]
    )


def test_micro_batch_writes_one_file_per_small_partition_and_compaction_merges_them(
    lake, landing, monkeypatch
):
    monkeypatch.setattr(runner, "UPKEEP_INTERVAL", 3)
    for batch_index, expected_files in enumerate([1, 2, 1]):
        landing.upload(*(record(100 * batch_index + i) for i in range(100)))
        layers.ingest_records(lake, landing.stream())
        assert len(list_data_files(lake.feed_records)) == expected_files
    assert lake.feed_records.read().count() == 300


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_all_rows_in_micro_batches(spark, small_dir, tmp_path, files):
    feed_df = FEED.read(spark, small_dir)
    path = str(tmp_path / "feed")
    batch_sizes = []
    feed_df.repartition(files).write.parquet(path)
    stream = replay_table(spark, path, FEED.schema, increments=3)
    run_stream(
        stream,
        str(tmp_path / "checkpoint"),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == feed_df.count()


def test_new_checkpoint_resets_monitor_counts(lake, landing, tmp_path, monkeypatch):
    landing.upload(record(1), record(1), record(2, age=3))
    for attempt in range(2):
        monkeypatch.setattr(
            lake,
            "checkpoint",
            lambda _, folder=tmp_path / f"checkpoint{attempt}": str(folder),
        )
        monitors.monitor_health(lake, landing.stream())
        assert_same_rows(
            monitors.get_daily_health_table(lake).read().drop("arrival_date"),
            [(3, 2, 0, 1, 0)],
        )


def test_stream_leaves_session_config_unchanged(spark, lake, landing):
    conf_before = spark.conf.getAll
    landing.upload(record(1))
    layers.ingest_records(lake, landing.stream())
    assert spark.conf.getAll == conf_before
