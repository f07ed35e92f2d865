"""Trace event lineage by following parent links to each chain's root event."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.functions.envelope import envelope_columns
from ackline.functions.events import string_member, with_event_fields
from ackline.session import materialize

# All hops in a pass reuse a single shuffle of the pointer lookup table.
HOPS_PER_PASS = 3


def extract_parent_links(stored_messages: DataFrame) -> DataFrame:
    """Return each event's ``parent_id``, resolving duplicate events by lowest message id."""
    messages = stored_messages.select(*envelope_columns())
    return (
        with_event_fields(
            messages, event_id=string_member("id"), parent_id=string_member("parent")
        )
        .dropna(subset="event_id")
        .groupBy("event_id")
        .agg(F.min_by("parent_id", "messageId").alias("parent_id"))
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Return each event's ``root_id`` and ``depth``; both are null if its links lead into a cycle.

    Uses pointer jumping: each hop replaces an event's pointer with that of its current ancestor.
    Every pass multiplies the distance covered, so chains of depth 1,000 take five passes.
    Roots are excluded from the passes, and resolved events are not materialized again.
    """
    is_resolved = F.col("rooted")
    depth = F.col("depth")
    pointers = materialize(_init_pointers(materialize(links)))
    roots = pointers.filter(is_resolved)
    resolved_by_pass = []
    jump_distance, max_depth = 1, 0
    # Depths are contiguous: once the max depth is below a pass's limit, only cycles remain.
    while max_depth == jump_distance - 1:
        unresolved = pointers.filter(~is_resolved)
        pointer_lookup = reduce(DataFrame.union, resolved_by_pass, unresolved)
        for _ in range(HOPS_PER_PASS):
            unresolved = _advance_pointers(unresolved, pointer_lookup)
        pointers = materialize(unresolved)
        jump_distance = jump_distance * (HOPS_PER_PASS + 1)
        resolved_by_pass.append(pointers.filter(is_resolved))
        (max_depth,) = resolved_by_pass[-1].agg(F.max(depth)).first()
    return reduce(
        DataFrame.union, [roots, *resolved_by_pass, pointers.filter(~is_resolved)]
    ).select(
        "event_id",
        F.when(is_resolved, F.col("ancestor")).alias("root_id"),
        F.when(is_resolved, depth).cast("int").alias("depth"),
    )


def _init_pointers(links: DataFrame) -> DataFrame:
    """Point each event to its parent, or to itself if it is a root (null or unknown parent)."""
    known_ids = links.select(
        F.col("event_id").alias("sought"), F.lit(True).alias("found")
    )
    # Events without a parent join on their own id to avoid skew on the null join key.
    keyed_links = links.withColumn("sought", F.coalesce("parent_id", "event_id"))
    is_root = F.col("parent_id").isNull() | F.col("found").isNull()
    return keyed_links.join(known_ids, "sought", "left").select(
        "event_id",
        F.when(is_root, F.col("event_id"))
        .otherwise(F.col("parent_id"))
        .alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("rooted"),
    )


def _advance_pointers(unresolved: DataFrame, pointer_lookup: DataFrame) -> DataFrame:
    """Advance each pointer by one hop. An ancestor missing from ``pointer_lookup`` is a root.

    Both sides of the join come directly from a shuffle, so adaptive query execution can split the
    skewed partition when many events point to the same ancestor.
    """
    next_pointer = F.struct("ancestor", "depth", "rooted").alias("next")
    ancestors = pointer_lookup.select(F.col("event_id").alias("ancestor"), next_pointer)
    return unresolved.join(ancestors, "ancestor", "left").select(
        "event_id",
        F.coalesce("next.ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias("depth"),
        F.coalesce("next.rooted", F.lit(True)).alias("rooted"),
    )
