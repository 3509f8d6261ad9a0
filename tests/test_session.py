"""Tests for the SparkSession helpers."""

from unittest import mock

import pytest

from tests.support import Stopped
from tillage.session import run_concurrently, tune_shuffle_partitions

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize(
    "gigabytes, partitions", [(0, 200), (48, 1024), (100_000, 100_000)]
)
def test_shuffle_partitions_scale_with_input_size(gigabytes, partitions):
    session = mock.Mock()
    session.sparkContext.getConf().contains.return_value = False
    tune_shuffle_partitions(session, gigabytes * 1024**3)
    session.conf.set.assert_called_once_with(SHUFFLE_PARTITIONS_SETTING, partitions)


def test_shuffle_partitions_set_at_launch_are_not_overridden(spark):
    configured_partitions = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    tune_shuffle_partitions(spark, 10**14)
    assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == configured_partitions


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(Stopped):
        run_concurrently(
            spark,
            mock.Mock(side_effect=Stopped),
            lambda: counts.append(spark.range(5).count()),
        )
    assert counts == [5]
