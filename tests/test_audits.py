"""Test the audit and tuning jobs against hand-computed results for a short delivery history.

Messages a to e are published. Run 1 pulls twice for its first batch and receives b before a; it
acknowledges b on time and a late. Its second batch contains c and d and never commits, although d
is acknowledged and the ack for c fails. Runs 2 and 3 also crash on c. Run 4 receives a redelivery
of a instead, commits an incorrect offset and acknowledges nothing. Message e is never delivered.
"""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from ackline import jobs
from tests import odd_tables
from tests.comparing import collect_sorted_rows

SECOND = 1_000_000
PUBLISH_TIMES = {"a": 1, "b": 2, "c": 3, "d": 4, "e": 5}


def to_datetime(epoch_seconds):
    return None if epoch_seconds is None else datetime.fromtimestamp(epoch_seconds, UTC)


def message(message_id):
    """Build a message whose payload size in bytes equals its publish time in epoch seconds."""
    return (
        message_id,
        b"x" * PUBLISH_TIMES[message_id],
        to_datetime(PUBLISH_TIMES[message_id]),
        None,
    )


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    batches = [
        (1, 0, 1, 10, 13),
        (1, 1, 2, 20, None),
        (2, 1, 2, 40, None),
        (3, 1, 2, 60, None),
    ]
    batches += [(4, 1, 0, 80, 81)]
    pulls = {10: (1, 0, 1), 11: (1, 0, 1)} | {
        20 * run_id: (run_id, 1, 2) for run_id in (1, 2, 3, 4)
    }
    responses = {
        10: ["b1"],
        11: ["a1"],
        20: ["c1", "d1"],
        40: ["c2"],
        60: ["c3"],
        80: ["a2"],
    }
    acks = [
        ("b1", 14, "OK"),
        ("d1", 21, "OK"),
        ("c1", 22, "UNAVAILABLE"),
        ("a1", 26, "OK"),
    ]
    tables = {
        "subscriptions": [("s", "p", "t", to_datetime(0), 10, None, None)],
        "messages": [("t", *message(message_id), None) for message_id in PUBLISH_TIMES],
        "consumer_runs": [
            (run_id, *[None] * 4, "ck", 1000, to_datetime(0), None)
            for run_id in (1, 2, 3, 4)
        ],
        "offset_log": [
            (
                run_id,
                batch_no,
                "ck",
                str(offset),
                to_datetime(planned_at),
                to_datetime(committed_at),
            )
            for run_id, batch_no, offset, planned_at, committed_at in batches
        ],
        "pulls": [
            (ts, run_id, batch_no, "s", max_messages, to_datetime(ts), "OK")
            for ts, (run_id, batch_no, max_messages) in pulls.items()
        ],
        "deliveries": [
            (ack_id, ts, index, "s", *message(ack_id[0]), to_datetime(ts))
            for ts, ack_ids in responses.items()
            for index, ack_id in enumerate(ack_ids)
        ],
        "ack_requests": [
            (ts, 1, "s", [ack_id], to_datetime(ts), status)
            for ack_id, ts, status in acks
        ],
    }
    return odd_tables.write(tmp_path_factory.mktemp("history"), tables, n_files=1)


EXPECTED = {
    "unacked_backlog": [("s", "c", 3, 3), ("s", "e", 5, 0)],
    "reconcile_subscriptions": [("s", 5, 3, 1, 1, 0, 3)],
    "ack_positions": [("s", 2, "c", 2 * SECOND, 1)],
    "backlog_by_hour": [("s", 0, 5, 3, 2)],
    "acks_due_on_commit": [(4, 1, "s", ("a2",), 1)],
    "early_ack_audit": [("d1", "s", "d", to_datetime(21), None, True)],
    "redelivery_causes": [
        ("a2", "s", "a", 2, 69 * SECOND, "late_ack"),
        ("c2", "s", "c", 2, 20 * SECOND, "failed_ack"),
        ("c3", "s", "c", 3, 20 * SECOND, "no_ack"),
    ],
    "peak_in_flight": [("s", 3, to_datetime(20), 8)],
    "out_of_order_deliveries": [("s", 4, 1, 0, SECOND)],
    "pull_fill_rates": [("s", 1, 2, 0, 0, 2, 2, 1.0), ("s", 2, 4, 0, 0, 1, 5, 0.625)],
    "checkpoint_resume_points": [("ck", 1, 0, False, 2, 0)],
    "offset_audit": [(4, 1, "ck", "backwards", 0, 2)],
    "replay_divergence": [("ck", 1, 4, 1, 4, 0, 2, 1)],
    "recommend_ack_deadlines": [("s", 10, 3, 1, 15)],
    "trigger_overruns": [("ck", 1000, 2, 1, 2 * SECOND, 2 * SECOND)],
    "repeated_pulls": [(1, 0, "s", 2, 1, 2, 1)],
    "poison_messages": [("s", "c", 3, to_datetime(60), False)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, history, name):
    assert collect_sorted_rows(getattr(jobs, name)(spark, history)) == EXPECTED[name]
