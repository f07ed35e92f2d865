"""Jobs that audit consumer checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ackline.operators.checkpoints import (
    compare_batch_replays,
    find_offset_anomalies,
    get_resume_points,
)
from ackline.sources.tables import load_table, load_tables

_OFFSET_LOG_ENTRIES_SQL = """(
    SELECT *, CASE WHEN regexp_full_match(offset_json, '[+-]?[0-9]+')
                   THEN try_cast(offset_json AS BIGINT) END AS end_offset,
           row_number() OVER (PARTITION BY checkpoint_dir
                              ORDER BY batch_no, planned_at, run_id) AS place
    FROM offset_log)"""


def checkpoint_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each checkpoint's query would resume and whether it must replay a batch.

    The last batch must be replayed if it never committed. Offsets that cannot be parsed as 64-bit
    integers are reported as null.
    """
    return get_resume_points(load_table(spark, data_dir, "offset_log"))


RESUME_POINTS_SQL = f"""
    SELECT checkpoint_dir, max(batch_no) AS last_batch_no,
           arg_max_null(end_offset, place) AS last_offset,
           arg_max(committed_at IS NULL, place) AS must_replay,
           last_batch_no + if(must_replay, 0, 1) AS next_batch_no,
           arg_max(end_offset, place) FILTER (committed_at IS NOT NULL) AS committed_offset
    FROM {_OFFSET_LOG_ENTRIES_SQL} GROUP BY checkpoint_dir"""


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged offsets that are unparseable, moved backwards, stalled or skipped ahead.

    These offsets are batch counters, so they should advance with the batch number. A mismatch
    usually indicates a restart from the wrong offset.
    """
    return find_offset_anomalies(load_table(spark, data_dir, "offset_log"))


OFFSET_ANOMALIES_SQL = f"""
    SELECT run_id, batch_no, checkpoint_dir,
           CASE WHEN end_offset IS NULL THEN 'unreadable'
                WHEN end_offset < previous_offset THEN 'backwards'
                WHEN end_offset < previous_offset + n_steps THEN 'stalled'
                WHEN end_offset > previous_offset + n_steps THEN 'jumped' END AS finding,
           end_offset, previous_offset
    FROM (SELECT *, lag(end_offset) OVER alike AS previous_offset,
                 batch_no::HUGEINT - lag(batch_no) OVER alike AS n_steps
          FROM {_OFFSET_LOG_ENTRIES_SQL}
          WINDOW alike AS (PARTITION BY checkpoint_dir, end_offset IS NULL ORDER BY place))
    WHERE finding IS NOT NULL"""


def replay_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the messages in the first and last attempts of each batch replayed after a crash.

    A sink that deduplicates by batch number loses the messages counted in ``n_only_last``.
    """
    return compare_batch_replays(
        *load_tables(spark, data_dir, "offset_log", "pulls", "deliveries")
    )


REPLAY_OVERLAP_SQL = """
    WITH contents AS (
        SELECT run_id, batch_no,
               list(DISTINCT to_json([d.subscription_name, message_id])::VARCHAR) AS held
        FROM pulls JOIN deliveries d USING (pull_id) GROUP BY ALL),
    batches AS (
        SELECT checkpoint_dir, batch_no, list(run_id ORDER BY planned_at, run_id) AS runs,
               list(coalesce(held, []) ORDER BY planned_at, run_id) AS held
        FROM offset_log LEFT JOIN contents USING (run_id, batch_no) GROUP BY ALL)
    SELECT checkpoint_dir, batch_no, len(runs) AS n_attempts, runs[1] AS first_run_id,
           runs[-1] AS last_run_id, len(list_intersect(held[1], held[-1])) AS n_both,
           len(held[1]) - n_both AS n_only_first, len(held[-1]) - n_both AS n_only_last
    FROM batches WHERE len(runs) > 1"""
