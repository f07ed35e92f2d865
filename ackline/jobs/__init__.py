"""End-to-end jobs over a directory of exported tables. Each takes ``(spark, data_dir)``.

Jobs treat ``data_dir`` as read-only. Jobs that persist topics or tables also accept a ``folder``
to store them in; see ``ackline.jobs.sites``. Where a job's result can be expressed in SQL, the
``*_SQL`` constant that follows it is the DuckDB reference query that the tests compare against.
"""

from ackline.jobs.backlog import (
    ack_positions,
    backlog_by_hour,
    reconcile_subscriptions,
    unacked_backlog,
)
from ackline.jobs.batching import (
    assign_slices,
    plan_batches,
    slice_sizes_per_pull,
    validate_source_options,
)
from ackline.jobs.checkpoints import (
    checkpoint_resume_points,
    offset_audit,
    replay_divergence,
)
from ackline.jobs.consuming import (
    ack_each_message,
    catch_up_on_schedule,
    fan_out_to_subscriptions,
    handle_each_message,
    pull_once_and_ack,
    rewind_and_replay,
    share_one_subscription,
    stream_progress_metrics,
    stream_subscription_plain,
    stream_subscription_sliced,
    stream_while_publishing,
    streamed_slice_sizes,
)
from ackline.jobs.deliveries import (
    acks_due_on_commit,
    delivery_latency_quantiles,
    early_ack_audit,
    out_of_order_deliveries,
    peak_in_flight,
    pull_fill_rates,
    redelivery_causes,
    sample_message_traces,
)
from ackline.jobs.gaps import (
    key_sessions,
    number_sequence_gaps,
    topic_silences,
    traffic_spikes,
)
from ackline.jobs.landing import (
    land_deliveries,
    mirror_subscriptions,
    stream_landed_deliveries,
)
from ackline.jobs.merging import (
    ack_deadline_overruns,
    collapse_redeliveries,
    drop_publisher_retries,
    enrich_requests_as_of,
    match_requests_to_replies,
    merge_delivery_ledger,
    upsert_latest_state,
)
from ackline.jobs.models import (
    batch_time_model,
    missed_ack_risk_model,
    traffic_forecast,
)
from ackline.jobs.payloads import (
    cluster_rejected_payloads,
    parse_events_with_quarantine,
    payload_decode_report,
    payload_schema_drift,
    read_envelopes,
    trace_event_roots,
)
from ackline.jobs.publishing import (
    dead_letter_messages,
    publish_concurrently,
    publish_numbers,
    publish_outbox,
    publish_rows_as_json,
)
from ackline.jobs.recovery import (
    one_stream_two_sinks,
    redeliver_after_crash,
    redeliver_after_deadline,
    relay_by_kind,
    restart_from_checkpoint,
    resume_with_new_checkpoint,
)
from ackline.jobs.storage import archive_by_day, purge_topic_logs
from ackline.jobs.totals import (
    approx_distinct_messages,
    event_time_totals,
    heavy_keys,
    hourly_message_counts,
    payload_field_counts,
    rolling_distinct_keys,
    sliding_topic_throughput,
    usage_by_project,
    watermarked_counts,
)
from ackline.jobs.tuning import (
    poison_messages,
    recommend_ack_deadlines,
    repeated_pulls,
    trigger_overruns,
)

__all__ = [
    "ack_deadline_overruns",
    "ack_each_message",
    "ack_positions",
    "acks_due_on_commit",
    "approx_distinct_messages",
    "archive_by_day",
    "assign_slices",
    "backlog_by_hour",
    "batch_time_model",
    "catch_up_on_schedule",
    "checkpoint_resume_points",
    "cluster_rejected_payloads",
    "collapse_redeliveries",
    "dead_letter_messages",
    "delivery_latency_quantiles",
    "drop_publisher_retries",
    "early_ack_audit",
    "enrich_requests_as_of",
    "event_time_totals",
    "fan_out_to_subscriptions",
    "handle_each_message",
    "heavy_keys",
    "hourly_message_counts",
    "key_sessions",
    "land_deliveries",
    "match_requests_to_replies",
    "merge_delivery_ledger",
    "mirror_subscriptions",
    "missed_ack_risk_model",
    "number_sequence_gaps",
    "offset_audit",
    "one_stream_two_sinks",
    "out_of_order_deliveries",
    "parse_events_with_quarantine",
    "payload_decode_report",
    "payload_field_counts",
    "payload_schema_drift",
    "peak_in_flight",
    "plan_batches",
    "poison_messages",
    "publish_concurrently",
    "publish_numbers",
    "publish_outbox",
    "publish_rows_as_json",
    "pull_fill_rates",
    "pull_once_and_ack",
    "purge_topic_logs",
    "read_envelopes",
    "recommend_ack_deadlines",
    "reconcile_subscriptions",
    "redeliver_after_crash",
    "redeliver_after_deadline",
    "redelivery_causes",
    "relay_by_kind",
    "repeated_pulls",
    "replay_divergence",
    "restart_from_checkpoint",
    "resume_with_new_checkpoint",
    "rewind_and_replay",
    "rolling_distinct_keys",
    "sample_message_traces",
    "share_one_subscription",
    "slice_sizes_per_pull",
    "sliding_topic_throughput",
    "stream_landed_deliveries",
    "stream_progress_metrics",
    "stream_subscription_plain",
    "stream_subscription_sliced",
    "stream_while_publishing",
    "streamed_slice_sizes",
    "topic_silences",
    "trace_event_roots",
    "traffic_forecast",
    "traffic_spikes",
    "trigger_overruns",
    "unacked_backlog",
    "upsert_latest_state",
    "usage_by_project",
    "validate_source_options",
    "watermarked_counts",
]
