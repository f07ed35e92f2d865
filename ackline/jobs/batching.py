"""Jobs that show how source options partition messages into batches and slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ackline.jobs.shared_sql import NUMBERED_INBOX, PULLS_WITH_SIZES
from ackline.operators.batching import (
    compute_batch_ranges,
    get_logged_slices,
    validate_run_options,
    slice_assignments,
)
from ackline.sources.tables import load_table, load_tables


def plan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the inbox into replayable batches of 1000 and return their offsets and sizes.

    Messages are ordered by publish time, then id, so a backfill can be planned without running it.
    End offsets are exclusive.
    """
    return compute_batch_ranges(load_table(spark, data_dir, "inbox"))


BATCH_RANGES_SQL = f"""
    SELECT place // 1000 AS batch_no, min(place) AS start_offset, max(place) + 1 AS end_offset,
           count(*) AS n_messages, sum(octet_length(payload))::BIGINT AS n_bytes,
           arg_min(message_id, place) AS first_message_id,
           arg_max(message_id, place) AS last_message_id
    FROM {NUMBERED_INBOX} GROUP BY ALL"""


def assign_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored message a batch, slice and index, using batches of 7 in 2 slices.

    Each topic is batched independently. The result shows which task would process each message.
    """
    messages = load_table(spark, data_dir, "messages")
    return slice_assignments(messages, max_messages=7, num_partitions=2)


SLICE_ASSIGNMENTS_SQL = """
    SELECT topic_name, message_id, place // 7 AS batch_no, (place % 7 >= 3)::INT AS slice_no,
           (place % 7 - 3 * slice_no)::INT AS slice_index
    FROM (SELECT *, row_number() OVER (PARTITION BY topic_name
                                       ORDER BY publish_time, message_id) - 1 AS place
          FROM messages)"""


def _lower_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[A-Za-z]*') THEN lower({expr}) END"


def _option_sql(key: str) -> str:
    return f"[o.opt_value FOR o IN source_options IF {_lower_sql('o.opt_key')} = '{key}'][-1]"


def _count_option_sql(key: str, default: int) -> str:
    expr = f"coalesce({_option_sql(key)}, '{default}')"
    return f"nullif(try_cast(regexp_extract({expr}, '^[+]?([0-9]+)$', 1) AS INT), 0)"


_RUN_SETTINGS_SQL = f"""(
    SELECT run_id, user_schema, {_lower_sql("source_name")} AS source,
           {_option_sql("projectid")} AS project, {_option_sql("subscriptionid")} AS subscription,
           {_option_sql("jsonkey")} AS key_file, {_count_option_sql("maxmessages", 1000)} AS bound,
           {_count_option_sql("numpartitions", 1)} AS parts
    FROM consumer_runs)"""


def slice_sizes_per_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slice sizes of each logged pull from its consumer's settings.

    A partial pull fills only the first slices, so missing rows for later slices mean that the
    consumer has idle partitions.
    """
    return get_logged_slices(
        *load_tables(spark, data_dir, "pulls", "consumer_runs", "deliveries")
    )


LOGGED_SLICES_SQL = f"""
    SELECT pull_id, least(place // width, parts - 1)::INT AS slice_no, min(place) AS first_index,
           count(*) AS n_messages
    FROM (SELECT pull_id, parts, max_messages // parts AS width, unnest(range(size)) AS place
          FROM {PULLS_WITH_SIZES} JOIN {_RUN_SETTINGS_SQL} USING (run_id)
          WHERE source = 'sliced' AND parts <= max_messages)
    GROUP BY ALL"""


def validate_source_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged run's source, schema and options, and apply defaults.

    ``verdict`` is ``ok`` or the run's first validation error. The fully qualified subscription
    name and effective settings are populated only for valid runs.
    """
    return validate_run_options(load_table(spark, data_dir, "consumer_runs"))


OPTION_VALIDATION_SQL = f"""
    SELECT run_id,
           CASE WHEN coalesce(source, '') NOT IN ('plain', 'sliced') THEN 'unknown_source'
                WHEN source = 'plain' AND user_schema IS NOT NULL THEN 'custom_schema'
                WHEN project IS NULL THEN 'no_project'
                WHEN subscription IS NULL THEN 'no_subscription'
                WHEN key_file IS NULL THEN 'no_key'
                WHEN bound IS NULL THEN 'bad_max_messages'
                WHEN source = 'sliced' AND (parts IS NULL OR parts > bound) THEN 'bad_partitions'
                ELSE 'ok' END AS verdict,
           if(verdict = 'ok', 'projects/' || project || '/subscriptions/' || subscription, NULL)
               AS subscription_name,
           if(verdict = 'ok', bound, NULL) AS max_messages,
           if(verdict = 'ok' AND source = 'sliced', parts, NULL) AS num_partitions
    FROM {_RUN_SETTINGS_SQL}"""
