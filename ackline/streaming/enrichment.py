"""Enrich requests with the point-in-time value of their key, handling out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.plans.joins import join_aggregate
from ackline.plans.running import (
    last_non_null,
    is_evenly_distributed,
    with_running_aggregates,
)
from ackline.session import materialize
from ackline.sinks.tables import AppendTable, UpsertTable
from ackline.streaming.changes import (
    CHANGE_KINDS,
    keep_winning_changes,
    filter_keyed_events,
)

REQUEST = "request"


def changes_and_requests(messages: DataFrame) -> DataFrame:
    """Extract put, delete and request events from the messages."""
    return filter_keyed_events(messages, (*CHANGE_KINDS, REQUEST))


def join_requests_as_of(events: DataFrame) -> DataFrame:
    """As-of join each request to the latest change to its key at or before the request time.

    Ties between changes are broken by message id. Requests and changes are sorted into a single
    timeline per key, which avoids a many-to-many join.
    """
    is_request = F.col("kind") == REQUEST
    change = F.col("change")
    timeline = with_running_aggregates(
        events,
        ["event_key"],
        ["ts_ms", is_request, "messageId"],
        is_evenly_distributed(events, ["event_key"]),
        change=last_non_null(
            F.when(~is_request, F.struct("messageId", "kind", "event_value"))
        ),
    )
    return timeline.filter(is_request).select(
        "messageId",
        "event_key",
        "ts_ms",
        change["messageId"].alias("change_message_id"),
        change["kind"].alias("change_kind"),
        F.when(change["kind"] == "put", change["event_value"]).alias("event_value"),
    )


class EnrichedRequests:
    """An incremental table of ``join_requests_as_of`` output. Pass ``write`` to ``foreachBatch``."""

    def __init__(self, location: str) -> None:
        self._events = AppendTable(f"{location}/events")
        self._requests = UpsertTable(f"{location}/requests", ["messageId"])

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append a batch of ``changes_and_requests`` output and upsert the affected requests.

        Each key is recomputed only from its earliest event in the batch onwards. From the history
        before that, only the latest change is needed.
        """
        spark = batch_df.sparkSession
        self._events.write(batch_df, batch_no)
        new_events = self._events.read_last_batch(spark)
        cutoffs = materialize(
            new_events.groupBy("event_key").agg(F.min("ts_ms").alias("since"))
        )
        history = join_aggregate(
            self._events.read(spark), cutoffs, ["event_key"], "inner"
        )
        is_before_cutoff = F.col("ts_ms") < F.col("since")
        prior_changes = keep_winning_changes(
            history.filter(is_before_cutoff & (F.col("kind") != REQUEST))
        )
        affected = materialize(
            history.filter(~is_before_cutoff).drop("since").unionByName(prior_changes)
        )
        self._requests.write(join_requests_as_of(affected), batch_no)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all enriched requests, reflecting every change processed so far."""
        return self._requests.read(spark)
