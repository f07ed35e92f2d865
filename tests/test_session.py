"""Tests that scratch data uses shared storage and that queries leave the session config unchanged."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from ackline.session import (
    CHECKPOINT_DIR_SETTING,
    SHUFFLE_PARTITIONS_SETTING,
    materialize,
    temporary_workspace,
    workspace,
    write_parquet,
)
from ackline.sources.tables import stream_table
from ackline.streaming.queries import STATE_STORE_DEFAULTS, run_available_now


def make_cluster_session(settings):
    session = Mock()
    session.conf = settings
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_workspace_uses_configured_checkpoint_dir():
    session = make_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///scratch"})
    workspace(session, "rows")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_workspace_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        workspace(make_cluster_session({}), "rows")


def test_path_without_scheme_is_rejected_when_default_fs_is_not_local():
    df = Mock()
    hadoop_conf = {"fs.defaultFS": "hdfs://cluster"}
    df.sparkSession.sparkContext._jsc.hadoopConfiguration.return_value = hadoop_conf
    with pytest.raises(ValueError, match="full URI"):
        write_parquet(df, "/queue/table")
    write_parquet(df, "hdfs://cluster/queue/table")
    df.write.save.assert_called_once()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert materialized_df.count() == 5
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())


def test_temporary_workspace_deletes_only_its_own_files(spark):
    def materialize_file():
        return Path(urlsplit(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = materialize_file()
    with temporary_workspace(spark):
        temp_file = materialize_file()
        assert temp_file.exists()
    assert [
        file.exists() for file in (existing_file, temp_file, materialize_file())
    ] == [True, False, True]


def test_query_uses_state_store_defaults_unless_session_overrides_them(
    spark, odd_dir, tmp_path
):
    session, actual = spark.newSession(), {}
    overrides = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    for setting in overrides.items():
        session.conf.set(*setting)
    original_settings = session.conf.getAll
    expected = STATE_STORE_DEFAULTS | overrides | {SHUFFLE_PARTITIONS_SETTING: "3"}

    def capture_settings(batch_df, _):
        actual.update({key: batch_df.sparkSession.conf.get(key) for key in expected})

    writer = stream_table(session, odd_dir, "topics").writeStream.foreachBatch(
        capture_settings
    )
    run_available_now(session, writer, f"file:{tmp_path}", state_partitions=3)
    assert actual == expected
    assert session.conf.getAll == original_settings
