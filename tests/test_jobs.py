"""Test every deterministic job against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
import pytest

from ackline import jobs
from ackline.broker import Subscription
from ackline.jobs import (
    backlog,
    batching,
    checkpoints,
    consuming,
    deliveries,
    gaps,
    landing,
    merging,
    models,
    payloads,
    publishing,
    recovery,
    storage,
    totals,
    tuning,
)
from ackline.jobs.sites import JobWorkspace
from ackline.streaming.faults import Crash
from tests.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    collect_sorted_values,
)

MAX_CONCURRENT_JOBS = 6

REFERENCE_QUERIES = {
    "unacked_backlog": backlog.UNACKED_MESSAGES_SQL,
    "reconcile_subscriptions": backlog.RECONCILIATION_SQL,
    "backlog_by_hour": backlog.HOURLY_BACKLOG_SQL,
    "ack_positions": backlog.RESUME_POSITIONS_SQL,
    "plan_batches": batching.BATCH_RANGES_SQL,
    "assign_slices": batching.SLICE_ASSIGNMENTS_SQL,
    "slice_sizes_per_pull": batching.LOGGED_SLICES_SQL,
    "validate_source_options": batching.OPTION_VALIDATION_SQL,
    "checkpoint_resume_points": checkpoints.RESUME_POINTS_SQL,
    "offset_audit": checkpoints.OFFSET_ANOMALIES_SQL,
    "replay_divergence": checkpoints.REPLAY_OVERLAP_SQL,
    "stream_subscription_sliced": consuming.INBOX_ENVELOPES_SQL,
    "stream_subscription_plain": consuming.INBOX_ENVELOPES_SQL,
    "streamed_slice_sizes": consuming.STREAMED_SLICES_SQL,
    "pull_once_and_ack": consuming.TWO_PULLS_SQL,
    "handle_each_message": consuming.MESSAGE_LINES_SQL,
    "ack_each_message": consuming.HANDLING_OUTCOMES_SQL,
    "catch_up_on_schedule": consuming.SCHEDULED_LOADS_SQL,
    "stream_progress_metrics": consuming.BATCH_PROGRESS_SQL,
    "stream_while_publishing": consuming.BODIES_BY_ROUND_SQL,
    "fan_out_to_subscriptions": consuming.FAN_OUT_SQL,
    "share_one_subscription": consuming.INBOX_ENVELOPES_SQL,
    "rewind_and_replay": consuming.LAST_THREE_DAYS_SQL,
    "acks_due_on_commit": deliveries.EXPECTED_ACK_REQUESTS_SQL,
    "early_ack_audit": deliveries.EARLY_ACKS_SQL,
    "redelivery_causes": deliveries.REDELIVERY_CAUSES_SQL,
    "peak_in_flight": deliveries.IN_FLIGHT_PEAKS_SQL,
    "out_of_order_deliveries": deliveries.OUT_OF_ORDER_STATS_SQL,
    "pull_fill_rates": deliveries.FILL_RATES_SQL,
    "key_sessions": gaps.SESSIONS_SQL,
    "topic_silences": gaps.PUBLISH_GAPS_SQL,
    "traffic_spikes": gaps.SPIKES_SQL,
    "number_sequence_gaps": gaps.SEQUENCE_ANOMALIES_SQL,
    "land_deliveries": landing.LANDED_DELIVERIES_SQL,
    "stream_landed_deliveries": landing.DELIVERED_ENVELOPES_SQL,
    "mirror_subscriptions": landing.MIRRORED_ENVELOPES_SQL,
    "collapse_redeliveries": merging.FIRST_ENVELOPES_SQL,
    "drop_publisher_retries": merging.DEDUPLICATED_EVENTS_SQL,
    "upsert_latest_state": merging.CURRENT_VALUES_SQL,
    "enrich_requests_as_of": merging.REQUESTS_WITH_VALUES_SQL,
    "merge_delivery_ledger": merging.DELIVERY_LEDGER_SQL,
    "ack_deadline_overruns": merging.DEADLINE_OVERRUNS_SQL,
    "match_requests_to_replies": merging.REQUESTS_WITH_REPLIES_SQL,
    "batch_time_model": models.BATCH_DURATION_REGRESSION_SQL,
    "read_envelopes": payloads.STORED_ENVELOPES_SQL,
    "payload_decode_report": payloads.DECODING_ERRORS_SQL,
    "parse_events_with_quarantine": payloads.TYPED_EVENTS_SQL,
    "payload_schema_drift": payloads.FIELD_HISTORY_SQL,
    "trace_event_roots": payloads.EVENT_ROOTS_SQL,
    "publish_outbox": publishing.ACCEPTED_BODIES_SQL,
    "publish_numbers": publishing.PROBE_NUMBERS_SQL,
    "publish_rows_as_json": publishing.EVENT_ROWS_SQL,
    "publish_concurrently": publishing.DISTINCT_BODIES_SQL,
    "dead_letter_messages": publishing.DEAD_LETTERS_SQL,
    "restart_from_checkpoint": recovery.BATCHES_OF_TWO_RUNS_SQL,
    "resume_with_new_checkpoint": recovery.BATCHES_AFTER_THE_FIRST_SQL,
    "redeliver_after_deadline": recovery.BATCHES_AFTER_A_TAKEOVER_SQL,
    "redeliver_after_crash": recovery.DELIVERY_COUNTS_SQL,
    "one_stream_two_sinks": recovery.DAILY_TOTALS_SQL,
    "relay_by_kind": recovery.ROUTED_TEXTS_SQL,
    "archive_by_day": storage.DAILY_TOPIC_STATS_SQL,
    "purge_topic_logs": storage.PURGE_COUNTS_SQL,
    "hourly_message_counts": totals.HOURLY_COUNTS_SQL,
    "payload_field_counts": totals.CODE_COUNTS_SQL,
    "sliding_topic_throughput": totals.SLIDING_THROUGHPUT_SQL,
    "usage_by_project": totals.DAILY_USAGE_SQL,
    "event_time_totals": totals.EVENT_HOUR_TOTALS_SQL,
    "recommend_ack_deadlines": tuning.REQUIRED_DEADLINES_SQL,
    "trigger_overruns": tuning.OVERRUN_TRIGGERS_SQL,
    "repeated_pulls": tuning.REPLAYED_BATCHES_SQL,
    "poison_messages": tuning.CRASH_SUSPECTS_SQL,
}

# Columns that vary between runs and are therefore omitted from the reference queries.
NONDETERMINISTIC_COLUMNS = {
    "publish_outbox": ["messageId", "publishTime"],
    "publish_numbers": ["messageId"],
    "publish_concurrently": ["messageId"],
    "relay_by_kind": ["messageId"],
    "stream_while_publishing": ["messageId"],
    "share_one_subscription": ["consumer_no"],
}
PUBLISHING_JOBS = [
    name for name, columns in NONDETERMINISTIC_COLUMNS.items() if "messageId" in columns
]
CRASHING_JOBS = [
    "archive_by_day",
    "land_deliveries",
    "one_stream_two_sinks",
    "publish_concurrently",
    "redeliver_after_crash",
    "relay_by_kind",
]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


class JobRun(NamedTuple):
    """A job's result, the subscriptions created in its workspace and its fault injectors."""

    rows: pa.Table
    subscriptions: list[Subscription]
    crashes: list[Crash]


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run the selected tests' jobs concurrently, since they are mostly idle on small tables."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    thread_state = threading.local()
    original_subscribe = JobWorkspace.subscribe
    original_init = Crash.__init__

    def subscribe_and_record(*args, **kwargs):
        workspace = original_subscribe(*args, **kwargs)
        thread_state.subscriptions.append(workspace.subscription)
        return workspace

    def init_and_record(injector, armed=True):
        original_init(injector, armed)
        thread_state.crashes += [injector] if armed else []

    def run_job(name):
        thread_state.subscriptions, thread_state.crashes = [], []
        rows = getattr(jobs, name)(spark, data_dir).toArrow()
        return JobRun(rows, thread_state.subscriptions, thread_state.crashes)

    with (
        patch.object(JobWorkspace, "subscribe", subscribe_and_record),
        patch.object(Crash, "__init__", init_and_record),
    ):
        pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql_and_drains_backlog(name, runs, data_dir):
    rows, subscriptions, _ = runs[name].result()
    assert_matches_sql(
        rows.drop_columns(NONDETERMINISTIC_COLUMNS.get(name, [])),
        data_dir,
        REFERENCE_QUERIES[name],
    )
    expected_backlog = (
        sum(collect_sorted_values(rows, "waiting")) if name == "ack_each_message" else 0
    )
    assert (
        sum(subscription.backlog() for subscription in subscriptions)
        == expected_backlog
    )


@pytest.mark.parametrize("name", CRASHING_JOBS)
def test_injected_fault_is_triggered(name, runs):
    rows, _, (injector,) = runs[name].result()
    assert not (rows.num_rows and injector.armed)


@pytest.mark.parametrize("name", PUBLISHING_JOBS)
def test_published_messages_have_unique_ids(name, runs):
    result = runs[name].result().rows
    assert all(
        None not in row
        for row in collect_sorted_rows(result, *NONDETERMINISTIC_COLUMNS[name])
    )
    assert len(set(collect_sorted_values(result, "messageId"))) == result.num_rows


@pytest.mark.parametrize("name", ["share_one_subscription"])
def test_both_competing_consumers_receive_messages(name, runs):
    result = runs[name].result().rows
    assert set(collect_sorted_values(result, "consumer_no")) == (
        {1, 2} if result.num_rows else set()
    )
