"""Publish to topics, consume subscriptions and run jobs from the command line."""

from __future__ import annotations

import logging
import math
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial
from inspect import getdoc
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from ackline import jobs
from ackline.broker import Broker, Subscription
from ackline.broker.catalog import DEFAULT_ACK_DEADLINE_S, SubscriptionNotFoundError
from ackline.jobs.sites import accepts_folder
from ackline.operators.handling import handle_messages
from ackline.operators.landing import LandingLog, SubscriptionMirror
from ackline.operators.outbox import (
    DEFAULT_PROBE_COUNT,
    generate_probe_messages,
    publish_probes,
    publish_table,
)
from ackline.operators.pulling import DEFAULT_PULL_SIZE, pull_once, rewind
from ackline.session import get_or_create_session, temporary_workspace, workspace
from ackline.sinks.archive import DEFAULT_FILE_BYTES, Archive
from ackline.sinks.external import publish_hosted
from ackline.sinks.lines import print_line
from ackline.sinks.tables import AppendTable
from ackline.sources.external import HostedQueue, QueueClient
from ackline.sources.options import (
    DEFAULT_MAX_MESSAGES,
    DEFAULT_NUM_PARTITIONS,
    PLAIN_SOURCE,
    SLICED,
)
from ackline.streaming.consumer import DEFAULT_HANDLING_TIME_S, Consumer

CONSOLE_TRIGGER_S = 7


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ackline").setLevel(logging.INFO)
    try:
        options.run(options)
    except SubscriptionNotFoundError as error:
        raise SystemExit(f"ackline: {error}") from None


def build_parser() -> ArgumentParser:
    """Build a parser with a subcommand per ``_*_command`` function, using its docstring as help."""
    parser = ArgumentParser(prog="ackline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[[Namespace], None], *positionals: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for positional in positionals:
            command.add_argument(positional)
        if "root" in positionals:
            help_text = (
                "nothing else changes this broker meanwhile (needed on an object store)"
            )
            command.add_argument("--single-writer", action="store_true", help=help_text)
        return command

    command = add_command(
        "subscribe", _subscribe_command, "root", "subscription", "topic"
    )
    command.add_argument(
        "--start", type=int, help="first position (default: new messages only)"
    )
    command.add_argument(
        "--ack-deadline", type=float, default=DEFAULT_ACK_DEADLINE_S, metavar="S"
    )

    command = add_command(
        "publish",
        _publish_command,
        "root",
        "outbox_table",
        "topics_table",
        "quarantine",
    )
    command.add_argument(
        "--run-id", help="a name under which the run can be repeated safely"
    )

    command = add_command("probes", _probes_command, "root", "topic")
    command.add_argument("--count", type=int, default=DEFAULT_PROBE_COUNT)

    command = add_command("hosted-probes", _hosted_probes_command, "topic")
    _add_client_options(command)
    command.add_argument("--count", type=int, default=DEFAULT_PROBE_COUNT)

    command = add_command("mirror", _mirror_command, "root", "log")
    command.add_argument("subscriptions", nargs="+", metavar="subscription")
    _add_client_options(command)
    command.add_argument("--max-messages", type=int, default=DEFAULT_MAX_MESSAGES)
    command.add_argument(
        "--pullers", type=int, default=1, help="tasks that pull each subscription"
    )
    command.add_argument(
        "--every", type=float, metavar="S", help="keep polling at this interval"
    )

    command = add_command("console", _console_command, "root", "subscription")
    _add_stream_options(command, time_limit_s=math.inf)
    command.add_argument(
        "--trigger", type=float, default=CONSOLE_TRIGGER_S, metavar="S"
    )

    command = add_command("handle", _handle_command, "root", "subscription")
    _add_stream_options(command, time_limit_s=DEFAULT_HANDLING_TIME_S)

    command = add_command("ack-each", _ack_each_command, "root", "subscription")
    command.add_argument(
        "--handler", default="ackline.sinks.lines:print_line", metavar="M:F"
    )
    command.add_argument("--max-messages", type=int, default=DEFAULT_MAX_MESSAGES)
    command.add_argument(
        "--time-limit", type=float, metavar="S", help="default: what waits now"
    )

    command = add_command(
        "catch-up", _catch_up_command, "root", "subscription", "table", "checkpoint"
    )
    command.add_argument("--max-messages", type=int, default=DEFAULT_MAX_MESSAGES)
    command.add_argument("--partitions", type=int, default=DEFAULT_NUM_PARTITIONS)

    command = add_command("pull", _pull_command, "root", "subscription")
    command.add_argument("--max-messages", type=int, default=DEFAULT_PULL_SIZE)
    command.add_argument(
        "--wait", type=float, default=0, metavar="S", help="for a first message"
    )

    add_command("backlog", _backlog_command, "root", "subscription")

    command = add_command("rewind", _rewind_command, "root", "subscription")
    command.add_argument("epoch_seconds", type=int)

    command = add_command("compact", _compact_command, "archive")
    command.add_argument("--file-bytes", type=int, default=DEFAULT_FILE_BYTES)

    command = add_command("jobs", _jobs_command)
    command.add_argument("job", nargs="?", choices=jobs.__all__, metavar="job")

    command = add_command("run", _run_command)
    command.add_argument("job", choices=jobs.__all__, metavar="job")
    command.add_argument("data_dir")
    command.add_argument(
        "--folder", help="where the job keeps its tables from run to run"
    )
    command.add_argument(
        "--output", help="a new folder for the result (default: show 20 rows)"
    )
    return parser


def _add_stream_options(command: ArgumentParser, time_limit_s: float) -> None:
    command.add_argument("--source", choices=(SLICED, PLAIN_SOURCE), default=SLICED)
    command.add_argument("--max-messages", type=int, default=DEFAULT_MAX_MESSAGES)
    command.add_argument("--partitions", type=int, default=DEFAULT_NUM_PARTITIONS)
    command.add_argument(
        "--checkpoint", help="a folder to go on from (default: a new one)"
    )
    command.add_argument(
        "--time-limit",
        type=float,
        default=time_limit_s,
        metavar="S",
        help="0: until none is left",
    )


def _add_client_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--client", required=True, help="module:function that opens a connection"
    )
    command.add_argument(
        "--key-file", required=True, help="passed to that function in every task"
    )


def _make_client_factory(options: Namespace) -> Callable[[], QueueClient]:
    return partial(resolve_name(options.client), options.key_file)


def _broker(options: Namespace) -> Broker:
    return Broker(options.root, options.single_writer)


def _subscription(options: Namespace) -> Subscription:
    return _broker(options).subscription(options.subscription)


def _open_stream(options: Namespace) -> tuple[Consumer, DataFrame]:
    subscription = _subscription(options)
    spark = get_or_create_session()
    consumer = Consumer(spark, options.checkpoint or workspace(spark, "checkpoint"))
    stream_args = (options.max_messages, options.partitions, options.source)
    return consumer, consumer.stream(subscription, *stream_args)


def _subscribe_command(options: Namespace) -> None:
    """Create a subscription, named projects/<project>/subscriptions/<name>, on a topic."""
    subscribe_args = (options.topic, options.start, options.ack_deadline)
    subscription = _broker(options).subscribe(options.subscription, *subscribe_args)
    print(f"{subscription.name} has {subscription.backlog()} messages waiting")


def _publish_command(options: Namespace) -> None:
    """Publish a Parquet table with the columns outbox_id, topic_name and body."""
    spark = get_or_create_session()
    outbox, topics = map(
        spark.read.parquet, (options.outbox_table, options.topics_table)
    )
    quarantine = AppendTable(options.quarantine)
    report = publish_table(_broker(options), outbox, topics, quarantine, options.run_id)
    print(f"published {report.n_published} messages, refused {report.n_refused} rows")


def _probes_command(options: Namespace) -> None:
    """Publish numbered probe messages to a topic."""
    spark = get_or_create_session()
    broker = _broker(options)
    print(
        f"published {publish_probes(spark, broker, options.topic, options.count)} messages"
    )


def _hosted_probes_command(options: Namespace) -> None:
    """Publish numbered probe messages to a topic of a hosted queue."""
    probes = generate_probe_messages(
        get_or_create_session(), options.topic, options.count
    )
    print(f"published {publish_hosted(_make_client_factory(options), probes)} messages")


def _mirror_command(options: Namespace) -> None:
    """Mirror hosted queue subscriptions, acknowledging messages upstream once they are stored."""
    spark = get_or_create_session()
    names_df = spark.createDataFrame(options.subscriptions, "string").toDF(
        "subscription_name"
    )
    queue = HostedQueue(
        _make_client_factory(options), names_df, options.max_messages, options.pullers
    )
    landing_log = LandingLog(spark, options.log, ack_ids_repeat=False)
    mirror = SubscriptionMirror(_broker(options), queue, landing_log)
    mirror.subscribe(names_df)
    while True:
        n_mirrored = 0
        while n_new := sum(mirror.refresh().values()):
            n_mirrored += n_new
        print(f"mirrored {n_mirrored} messages")
        if options.every is None:
            break
        time.sleep(options.every)


def _console_command(options: Namespace) -> None:
    """Print a subscription's batches, by default one every 7 seconds until interrupted."""
    consumer, messages = _open_stream(options)
    console_options = {"numRows": options.max_messages, "truncate": False}
    writer = messages.writeStream.format("console").options(**console_options)
    consumer.run(writer, options.time_limit or None, options.trigger)


def _handle_command(options: Namespace) -> None:
    """Print a line for every message, by default for 30 seconds."""
    consumer, messages = _open_stream(options)
    consumer.handle_each(messages, print_line, options.time_limit or None)


def _ack_each_command(options: Namespace) -> None:
    """Call a module:function handler on each message, leaving only failures unacknowledged."""
    limits = options.max_messages, options.time_limit
    subscription = _subscription(options)
    handler = resolve_name(options.handler)
    report = handle_messages(get_or_create_session(), subscription, handler, *limits)
    print(f"handled {report.n_handled} messages, {report.n_failed} calls failed")


def _catch_up_command(options: Namespace) -> None:
    """Append the current backlog to a Parquet table, acknowledge it and exit."""
    consumer = Consumer(get_or_create_session(), options.checkpoint)
    stream_args = options.max_messages, options.partitions
    messages = consumer.stream(_subscription(options), *stream_args, only_waiting=True)
    n_pending = consumer.drain(
        messages.writeStream.format("parquet").option("path", options.table)
    )
    print(f"{options.subscription} has {n_pending} messages waiting")


def _pull_command(options: Namespace) -> None:
    """Pull once, print each payload, acknowledge the messages and print the count."""

    def print_payloads(messages: DataFrame) -> None:
        for message in messages.orderBy("position").toLocalIterator():
            print(message.data)

    subscription = _subscription(options)
    spark = get_or_create_session()
    n_pulled = pull_once(
        spark, subscription, print_payloads, options.max_messages, options.wait
    )
    print(f"pulled {n_pulled} messages")


def _backlog_command(options: Namespace) -> None:
    """Print a subscription's number of unacknowledged messages."""
    print(_subscription(options).backlog())


def _rewind_command(options: Namespace) -> None:
    """Rewind a subscription to a timestamp to redeliver all messages published since then."""
    subscription = _subscription(options)
    rewind(get_or_create_session(), subscription, options.epoch_seconds)
    print(f"{subscription.name} has {subscription.backlog()} messages waiting")


def _compact_command(options: Namespace) -> None:
    """Compact an archive's small files and list the folders that can be deleted."""
    archive = Archive(options.archive)
    days = archive.compact(get_or_create_session(), options.file_bytes)
    print(f"compacted {len(days)} days", *archive.replaced_folders(), sep="\n")


def _jobs_command(options: Namespace) -> None:
    """Describe one job or list all jobs. An asterisk marks jobs that accept --folder."""
    if options.job:
        print(getdoc(getattr(jobs, options.job)))
        return
    for name in jobs.__all__:
        job = getattr(jobs, name)
        print(
            f"{name}: {job.__doc__.splitlines()[0]}{' *' if accepts_folder(job) else ''}"
        )


def _run_command(options: Namespace) -> None:
    """Run a job on a folder of exported tables."""
    job = getattr(jobs, options.job)
    if options.folder:
        if not accepts_folder(job):
            raise SystemExit(
                f"ackline: {options.job} keeps nothing, and so takes no folder"
            )
        job = partial(job, folder=options.folder)
    spark = get_or_create_session()
    # Without --folder, the job's working data goes to scratch space and is kept for inspection.
    with temporary_workspace(spark) if options.folder else nullcontext():
        result = job(spark, options.data_dir)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=60)
