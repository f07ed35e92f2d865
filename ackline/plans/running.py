"""Skew-resistant running totals, maxima, ranks and previous values.

A window partitioned by topic or subscription sends all rows of a hot key to a single task. This
module instead range-partitions the rows by key and sort order into equal chunks, so a hot key
spans many chunks. The window is evaluated within each chunk. Only a chunk's first key can continue
from earlier chunks, so one carryover row per chunk is enough to complete the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ackline.session import materialize, get_shuffle_partitions

# Chunking costs about twice as much as a plain window, so it only pays off above this skew.
MAX_SKEW_FACTOR = 2


@dataclass(frozen=True)
class RunningAggregate:
    """A column, its aggregate function, and a function merging earlier and later partials."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        """Aggregate the value over ``window``."""
        return self.fold(self.value).over(window)


def total(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_count() -> RunningAggregate:
    """Return the number of preceding rows, i.e. the zero-based row number."""
    return total(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum of ``value`` over the preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def last_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` among the preceding rows."""
    return RunningAggregate(
        value, lambda v: F.last(v, ignorenulls=True), lambda a, b: F.coalesce(b, a)
    )


def is_evenly_distributed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether shuffling by ``keys`` keeps partition skew within ``MAX_SKEW_FACTOR``.

    This scans all rows, but reads only the key columns and shuffles only the counts.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partition_sizes = df.groupBy(F.pmod(F.hash(*keys), F.lit(n_partitions))).count()
    max_size, n_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    return n_rows is None or max_size <= MAX_SKEW_FACTOR * n_rows / n_partitions


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    assume_no_skew: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same keys.

    ``order`` should be unique within a key: tied rows stay in one chunk, in arbitrary order.
    Set ``assume_no_skew`` if ``is_evenly_distributed`` holds, to use a plain window without chunks.
    """
    if assume_no_skew:
        window = _preceding_rows_window(keys, order)
        return df.withColumns(
            {
                name: agg.combine(F.lit(None), agg.over(window))
                for name, agg in aggregates.items()
            }
        )
    partials = materialize(_aggregate_within_chunks(df, keys, order, aggregates))
    # Safe to broadcast: at most one row per shuffle partition, regardless of data size.
    carryover = F.broadcast(_compute_chunk_carryover(partials, keys, aggregates))
    join_condition = [
        F.col(name).eqNullSafe(F.col("_carried")[name]) for name in ("_chunk", *keys)
    ]
    return partials.join(carryover, join_condition, "left").select(
        *df.columns,
        *[
            agg.combine(F.col("_carried")[name], F.col(name)).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_within_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute partial aggregates within each chunk and flag its first and last rows."""
    chunks = (
        df.repartitionByRange(*keys, *order)
        .withColumn("_chunk", F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(df.sparkSession), F.col("_chunk"))
    )
    chunk_window = Window.partitionBy("_chunk").orderBy(*keys, *order)
    preceding_window = _preceding_rows_window(["_chunk", *keys], order)
    return chunks.select(
        "*",
        F.lag("_chunk").over(chunk_window).isNull().alias("_opens"),
        F.lead("_chunk").over(chunk_window).isNull().alias("_closes"),
        *[agg.over(preceding_window).alias(name) for name, agg in aggregates.items()],
    )


def _compute_chunk_carryover(
    partials: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each chunk's first key, merge that key's final partial aggregates from earlier chunks."""
    window = _preceding_rows_window(keys, ["_chunk", "_closes"])
    carryover_columns = [
        agg.fold(F.when(F.col("_closes"), agg.combine(F.col(name), agg.value)))
        .over(window)
        .alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        partials.filter(F.col("_opens") | F.col("_closes"))
        .select("_chunk", "_opens", *keys, *carryover_columns)
        .filter("_opens")
        .select(F.struct("_chunk", *keys, *aggregates).alias("_carried"))
    )
