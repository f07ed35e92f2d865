"""Audits of consumers' offset logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.functions.settings import parse_offset
from ackline.operators.outcomes import BATCH_KEY, MESSAGE_KEY
from ackline.plans.running import last_non_null, with_running_aggregates

ENTRY_ORDER = ["batch_no", "planned_at", "run_id"]
# Wide enough to add and subtract 64-bit integers without overflow.
WIDE_DECIMAL_TYPE = "decimal(21, 0)"


def _parse_offset_log(offset_log: DataFrame) -> DataFrame:
    return offset_log.withColumn("end_offset", parse_offset(F.col("offset_json")))


def get_resume_points(offset_log: DataFrame) -> DataFrame:
    """Return each checkpoint's resume point and whether a restart must replay a batch."""
    is_open = F.col("committed_at").isNull()
    entry = F.struct(*ENTRY_ORDER, "end_offset", is_open.alias("is_open"))
    has_committed_offset = ~is_open & F.col("end_offset").isNotNull()
    return (
        _parse_offset_log(offset_log)
        .groupBy("checkpoint_dir")
        .agg(
            F.max(entry).alias("last"),
            F.max(F.when(has_committed_offset, entry)).alias("committed"),
        )
        .select(
            "checkpoint_dir",
            F.col("last.batch_no").alias("last_batch_no"),
            F.col("last.end_offset").alias("last_offset"),
            F.col("last.is_open").alias("must_replay"),
            (F.col("last.batch_no") + (~F.col("last.is_open")).cast("int")).alias(
                "next_batch_no"
            ),
            F.col("committed.end_offset").alias("committed_offset"),
        )
    )


def find_offset_anomalies(offset_log: DataFrame) -> DataFrame:
    """Find entries whose offset is unparseable or did not advance in step with the batch number."""
    offset = F.col("end_offset")
    previous_offset = F.col("previous_offset")
    with_previous = with_running_aggregates(
        _parse_offset_log(offset_log).select("checkpoint_dir", *ENTRY_ORDER, offset),
        ["checkpoint_dir"],
        ENTRY_ORDER,
        previous_offset=last_non_null(offset),
        previous_batch_no=last_non_null(F.when(offset.isNotNull(), F.col("batch_no"))),
    )
    expected = (
        previous_offset.cast(WIDE_DECIMAL_TYPE)
        + F.col("batch_no")
        - F.col("previous_batch_no")
    )
    anomaly_type = (
        F.when(offset.isNull(), "unreadable")
        .when(offset < previous_offset, "backwards")
        .when(offset < expected, "stalled")
        .when(offset > expected, "jumped")
    )
    return with_previous.select(
        *BATCH_KEY,
        "checkpoint_dir",
        anomaly_type.alias("finding"),
        offset,
        F.when(offset.isNotNull(), previous_offset).alias("previous_offset"),
    ).dropna(subset="finding")


def compare_batch_replays(
    offset_log: DataFrame, pulls: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compare the messages in the first and last attempts of each replayed batch."""
    checkpoint_batch_key = ["checkpoint_dir", "batch_no"]
    attempt_order = F.struct("planned_at", "run_id")
    replayed = (
        offset_log.groupBy(checkpoint_batch_key)
        .agg(
            F.count("*").alias("n_attempts"),
            F.min_by("run_id", attempt_order).alias("first_run_id"),
            F.max_by("run_id", attempt_order).alias("last_run_id"),
        )
        .filter(F.col("n_attempts") > 1)
    )
    in_first = F.col("in_first")
    in_last = F.col("in_last")
    overlap = (
        replayed.withColumn("run_id", F.explode(F.array("first_run_id", "last_run_id")))
        .join(pulls.select("pull_id", *BATCH_KEY), BATCH_KEY)
        .join(deliveries.select("pull_id", *MESSAGE_KEY), "pull_id")
        .groupBy(*checkpoint_batch_key, *MESSAGE_KEY)
        .agg(
            F.bool_or(F.col("run_id") == F.col("first_run_id")).alias("in_first"),
            F.bool_or(F.col("run_id") == F.col("last_run_id")).alias("in_last"),
        )
        .groupBy(checkpoint_batch_key)
        .agg(
            F.count_if(in_first & in_last).alias("n_both"),
            F.count_if(~in_last).alias("n_only_first"),
            F.count_if(~in_first).alias("n_only_last"),
        )
    )
    return replayed.join(overlap, checkpoint_batch_key, "left").fillna(0)
