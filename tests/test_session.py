"""Tests for shared scratch storage, session tuning and concurrent job execution."""

from unittest.mock import MagicMock

import pytest

from ledgerfold.folders import Folder
from ledgerfold.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_path,
    temporary_folder,
)
from ledgerfold.session import run_concurrently, tuned
from tests.support import session_settings


def test_materialize_writes_to_configured_scratch_folder(spark):
    materialized_df = materialize(spark.range(5), "example")

    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_folder_is_deleted_on_failure_without_affecting_other_data(spark):
    unrelated_df = materialize(spark.range(5), "example")

    with pytest.raises(ZeroDivisionError), temporary_folder(spark, "example") as folder:
        unrelated_df.write.parquet(folder)
        raise ZeroDivisionError

    assert not Folder(spark, folder).exists()
    assert unrelated_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_scratch_folder(master):
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master

    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(spark, "example")


@pytest.mark.parametrize(
    ("chosen", "applied"), [(None, "TIMESTAMP_MICROS"), ("INT96", "INT96")]
)
def test_tuning_respects_explicit_settings_and_restores_session_config(
    spark, chosen, applied
):
    config_key = "spark.sql.parquet.outputTimestampType"

    with session_settings(spark, {config_key: chosen}):
        with tuned(spark):
            assert spark.conf.get(config_key) == applied
        assert spark.conf.get(config_key, None) == chosen


def test_concurrent_jobs_finish_before_first_error_is_raised(spark):
    results = []

    def run_job(row_count):
        results.append(10 // spark.range(row_count).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, [0, 2, 5])
    assert sorted(results) == [2, 5]
