"""Test that archiving preserves all columns and compaction rewrites files without changing rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ackline.jobs.storage import compact_and_report
from ackline.sinks.archive import PARTITION_BY_DAY, Archive
from ackline.sources.tables import load_table
from tests.comparing import collect_sorted_rows, collect_sorted_values


@pytest.fixture
def inbox(spark, odd_dir):
    return load_table(spark, odd_dir, "inbox")


@pytest.fixture
def fragmented(inbox, tmp_path):
    archive = Archive(str(tmp_path), PARTITION_BY_DAY)
    archive.write_unshuffled(inbox.repartition(6), 0)
    return archive


def test_write_preserves_messages_and_partitions_by_topic_and_day(
    spark, odd_dir, tmp_path
):
    messages_df = load_table(spark, odd_dir, "messages")
    archive = Archive(str(tmp_path))
    for _ in range(2):
        archive.write(messages_df, 0)
    archived_df = Archive(str(tmp_path)).read(spark)
    assert collect_sorted_rows(
        archived_df, *messages_df.columns
    ) == collect_sorted_rows(messages_df)
    partition_dirs = list(tmp_path.glob("data/topic=*/publish_date=*"))
    assert len(partition_dirs) == len(
        set(collect_sorted_rows(archived_df, "topic_name", "publish_date"))
    )


def test_readers_see_consistent_snapshots_across_compaction(spark, inbox, fragmented):
    pre_compaction_df = fragmented.read(spark)
    report = compact_and_report(spark, fragmented).toArrow()
    assert min(collect_sorted_values(report, "n_files_before")) > 1
    assert set(collect_sorted_values(report, "n_files_after")) == {1}
    for df in (pre_compaction_df, fragmented.read(spark)):
        assert collect_sorted_rows(df, *inbox.columns) == collect_sorted_rows(inbox)
    assert fragmented.compact(spark) == []


def test_archive_is_readable_as_plain_parquet_after_expiry(
    spark, inbox, fragmented, tmp_path
):
    report = compact_and_report(spark, fragmented, grace_s=0).toArrow()
    assert len(list(tmp_path.rglob("*.parquet"))) == sum(
        collect_sorted_values(report, "n_files_after")
    )
    assert sum(collect_sorted_values(report, "n_messages")) == inbox.count()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/data"), *inbox.columns
    ) == collect_sorted_rows(inbox)


def test_replaced_dirs_from_other_runs_are_listed_but_not_deleted(
    spark, fragmented, tmp_path
):
    original_dirs = sorted(map(str, tmp_path.glob("data/*/generation=0")))
    reopened_archive = Archive(str(tmp_path))
    reopened_archive.compact(spark)
    assert (
        reopened_archive.expire(grace_s=0),
        reopened_archive.replaced_folders(),
    ) == (0, original_dirs)


def test_read_excludes_replaced_files(spark, odd_dir, tmp_path):
    messages_df = load_table(spark, odd_dir, "messages")
    archive = Archive(f"file:{tmp_path}")
    next_year_df = messages_df.withColumn(
        "publish_time", F.expr("publish_time + INTERVAL 365 DAYS")
    )
    archive.write_unshuffled(messages_df.repartition(2), 0)
    archive.compact(spark)
    archive.write(messages_df.union(next_year_df), 1)
    archived_df = archive.read(spark)
    n_active_files = sum(collect_sorted_values(archive.folder_sizes(spark), "n_files"))
    assert (
        len(archived_df.inputFiles())
        == n_active_files
        < len(list(tmp_path.rglob("*.parquet")))
    )
    assert collect_sorted_rows(
        archived_df, *messages_df.columns
    ) == collect_sorted_rows(messages_df.union(messages_df).union(next_year_df))


def test_compaction_splits_large_partition_by_target_file_size(
    spark, inbox, fragmented
):
    max_partition_bytes = max(
        collect_sorted_values(fragmented.folder_sizes(spark), "stored_bytes")
    )
    fragmented.compact(spark, file_bytes=max_partition_bytes // 3 + 1)
    assert max(collect_sorted_values(fragmented.folder_sizes(spark), "n_files")) == 3
    assert collect_sorted_rows(
        fragmented.read(spark), *inbox.columns
    ) == collect_sorted_rows(inbox)


def test_compacted_partition_includes_late_rows_but_not_failed_writes(
    spark, inbox, fragmented
):
    fragmented.compact(spark)
    failing_payload = F.when(F.col("message_id") != "7", F.col("payload")).otherwise(
        F.raise_error("lost")
    )
    with pytest.raises(Exception, match="lost"):
        fragmented.write_unshuffled(inbox.withColumn("payload", failing_payload), 1)
    late_df = inbox.filter(F.col("message_id") == "7")
    fragmented.write(late_df, 1)
    assert len(fragmented.compact(spark)) == 1
    assert collect_sorted_rows(
        fragmented.read(spark), *inbox.columns
    ) == collect_sorted_rows(inbox.union(late_df))
