"""CLI tests. Commands share the test session unless Spark's own processes print the output."""

from __future__ import annotations

import os
import subprocess
import sys
from inspect import getdoc
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ackline import jobs, publish, text_messages
from ackline.cli import build_parser, main
from ackline.jobs.checkpoints import RESUME_POINTS_SQL
from ackline.jobs.publishing import ACCEPTED_BODIES_SQL
from ackline.sinks.archive import PARTITION_BY_DAY, Archive
from ackline.sources.tables import load_table
from tests.comparing import assert_matches_sql, fetch_sql_rows, collect_sorted_values
from tests.queues import (
    SUBSCRIPTION,
    TOPIC,
    FolderClient,
    add_numbers,
    create_subscription_with_backlog,
)

REPO_ROOT = Path(__file__).resolve().parents[1]


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout lines."""

    def run(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out.splitlines()

    return run


def test_parser_defaults():
    def parse(subcommand):
        return build_parser().parse_args([subcommand, "root", "name"])

    assert (parse("console").trigger, parse("console").max_messages) == (7, 1000)
    assert parse("handle").time_limit == 30
    assert parse("pull").max_messages == 100
    assert parse("probes").count == 10_000


def test_subscribe_publish_pull_and_rewind(command, broker):
    common_args = (broker.root, SUBSCRIPTION)
    assert command("subscribe", *common_args, TOPIC) == [
        f"{SUBSCRIPTION} has 0 messages waiting"
    ]
    assert command("probes", broker.root, TOPIC, "--count", 5) == [
        "published 5 messages"
    ]
    assert command("pull", *common_args, "--max-messages", 3) == [
        "1",
        "2",
        "3",
        "pulled 3 messages",
    ]
    assert command("backlog", *common_args) == ["2"]
    assert command("rewind", *common_args, 0) == [
        f"{SUBSCRIPTION} has 5 messages waiting"
    ]


def test_unknown_subscription_exits_with_error_message(command, broker):
    with pytest.raises(SystemExit, match="there is no subscription unknown"):
        command("backlog", broker.root, "unknown")


def test_publish_reports_accepted_and_rejected_counts(
    command, broker, odd_dir, tmp_path
):
    table_paths = [f"{odd_dir}/{name}.parquet" for name in ("outbox", "topics")]
    n_accepted = len(fetch_sql_rows(odd_dir, ACCEPTED_BODIES_SQL))
    n_rejected = (
        len(fetch_sql_rows(odd_dir, "SELECT DISTINCT outbox_id FROM outbox"))
        - n_accepted
    )
    output = command("publish", broker.root, *table_paths, tmp_path / "quarantine")
    assert output == [f"published {n_accepted} messages, refused {n_rejected} rows"]


@pytest.mark.parametrize(
    "arguments",
    [["console", "--trigger", 0, "--source", "plain"], ["handle", "--partitions", 2]],
)
def test_streaming_commands_drain_backlog(command, broker, arguments):
    subscription = create_subscription_with_backlog(broker, 10)
    command(
        *arguments, broker.root, SUBSCRIPTION, "--max-messages", 7, "--time-limit", 0
    )
    assert subscription.backlog() == 0


@pytest.mark.parametrize(
    ("arguments", "line"),
    [(["console", "--trigger", "0"], "|{}|"), (["handle"], "Data : {}\n")],
)
def test_consumed_messages_are_printed_without_truncation(
    spark, broker, arguments, line
):
    subscription = broker.subscribe(SUBSCRIPTION, TOPIC)
    texts = [f"the text of message number {number:04d}" for number in range(50)]
    texts_df = spark.createDataFrame(texts, "string")
    publish(broker, text_messages(texts_df, F.col("value"), TOPIC))
    submit_args = "--master local[1] --conf spark.ui.enabled=false pyspark-shell"
    output = subprocess.check_output(
        [
            sys.executable,
            "-m",
            "ackline",
            *arguments,
            broker.root,
            SUBSCRIPTION,
            "--time-limit=0",
        ],
        cwd=REPO_ROOT,
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        stderr=subprocess.STDOUT,
        timeout=300,
    )
    assert [output.decode().count(line.format(text)) for text in texts] == [1] * 50
    assert subscription.backlog() == 0


def test_incremental_catch_up_then_ack_each(command, spark, broker, tmp_path):
    create_subscription_with_backlog(broker, 5)
    catch_up_args = (
        broker.root,
        SUBSCRIPTION,
        tmp_path / "table",
        tmp_path / "checkpoint",
    )
    for number in (5, 6):
        output = command("catch-up", *catch_up_args, "--max-messages", 3)
        assert output == [f"{SUBSCRIPTION} has 0 messages waiting"]
        add_numbers(broker, [number])
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/table"), "publishTime"
    ) == list(range(6))
    failure_output = command(
        "ack-each", broker.root, SUBSCRIPTION, "--handler", "math:sqrt"
    )
    assert failure_output == ["handled 0 messages, 1 calls failed"]
    assert command("ack-each", broker.root, SUBSCRIPTION) == [
        "handled 1 messages, 0 calls failed"
    ]


def test_mirror_drains_hosted_queue(command, broker, tmp_path):
    key_file = tmp_path / "service/key.json"
    FolderClient(key_file).publish(TOPIC, [b"x"] * 130)
    client_args = [
        "--client",
        "tests.queues:FolderClient",
        "--key-file",
        key_file,
        "--max-messages",
        1,
    ]
    output = command(
        "mirror", broker.root, tmp_path / "log", SUBSCRIPTION, *client_args
    )
    assert output == ["mirrored 130 messages"]


def test_hosted_probes_can_be_mirrored_and_pulled(command, broker, tmp_path):
    client_args = [
        "--client",
        "tests.queues:FolderClient",
        "--key-file",
        tmp_path / "service/key.json",
    ]
    assert command("hosted-probes", TOPIC, "--count", 4, *client_args) == [
        "published 4 messages"
    ]
    output = command(
        "mirror", broker.root, tmp_path / "log", SUBSCRIPTION, *client_args
    )
    assert output == ["mirrored 4 messages"]
    assert sorted(command("pull", broker.root, SUBSCRIPTION)) == [
        *"1234",
        "pulled 4 messages",
    ]


def test_compact_writes_one_file_per_partition(command, spark, odd_dir, tmp_path):
    archive = Archive(str(tmp_path), PARTITION_BY_DAY)
    archive.write_unshuffled(load_table(spark, odd_dir, "inbox"), 0)
    replaced_dirs = sorted(map(str, tmp_path.glob("data/*/generation=0")))
    assert command("compact", tmp_path) == ["compacted 5 days", *replaced_dirs]
    assert collect_sorted_values(archive.folder_sizes(spark), "n_files") == [1] * 5


def test_folder_option_requires_job_that_persists_data(command, odd_dir, tmp_path):
    command("run", "payload_decode_report", odd_dir, "--folder", tmp_path)
    assert list(tmp_path.glob("quarantine/*/*.parquet"))
    with pytest.raises(SystemExit, match="takes no folder"):
        command("run", "read_envelopes", odd_dir, "--folder", tmp_path)


def test_list_and_run_jobs(command, spark, sample_dir, tmp_path):
    assert [line.partition(":")[0] for line in command("jobs")] == jobs.__all__
    assert command("jobs", "heavy_keys") == getdoc(jobs.heavy_keys).splitlines()
    command(
        "run", "checkpoint_resume_points", sample_dir, "--output", tmp_path / "result"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), sample_dir, RESUME_POINTS_SQL
    )
