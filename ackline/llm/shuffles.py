"""Skew-resistant joins and aggregations for corpora with hot keys."""

from __future__ import annotations

import json
from collections.abc import Sequence
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ackline.llm.words import CHUNK_BYTES, find_run_starts, argsort_uint64
from ackline.session import materialize, get_shuffle_partitions, using_defaults

# Spark otherwise keeps a finished query's shuffle files until its plan is garbage-collected.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Default Arrow batches hold up to 64 MB of text, buffered in both the JVM and Python.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES}
SKEW_HASH_BUCKETS = 4096
# The prefilter bitmap has at most 2**20 cells of 64 bits, regardless of the number of keys.
SIEVE_CELL_BITS = 20

# A row's key status within its batch: no other owner has the key (ALONE), only greater owners
# have it (SHARED), or a smaller owner has it (OUTRANKED).
ALONE, SHARED, OUTRANKED = range(3)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with using_defaults(df.sparkSession, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF):
        return materialize(df)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread: Column
) -> DataFrame:
    """Left-join ``df`` to a ``lookup_df`` with one row per key, salting the hot keys.

    Keys are counted in a fixed number of hash buckets. A bucket with several tasks' worth of rows
    is split into that many salts by a hash of ``spread``, and its lookup rows are replicated for
    each salt. Spark still broadcasts a lookup table that it knows is under the broadcast threshold.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(SKEW_HASH_BUCKETS)).cast("int")
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_task = max(
        sum(bucket_counts.values()) / get_shuffle_partitions(df.sparkSession), 1
    )
    salts_per_bucket = [
        ceil(bucket_counts.get(i, 1) / rows_per_task) for i in range(SKEW_HASH_BUCKETS)
    ]
    n_salts = F.get(
        F.from_json(F.lit(json.dumps(salts_per_bucket)), "array<int>"), bucket
    )
    salted_df = df.withColumn("salt", F.pmod(F.hash(spread), n_salts))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "salt"], "left").drop("salt")


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key``, a 64-bit hash, is in ``keys_df``, plus some false positives.

    Use this to shrink ``df`` before an exact join without shuffling it. The filter is a broadcast
    bitmap of bounded size, so its false positive rate rises as the keys run into the millions.
    """
    cell = F.shiftrightunsigned(key, 64 - SIEVE_CELL_BITS)
    bit_mask = F.expr(f"shiftleft(1L, cast({key} & 63 as int))")
    bitmap_df = keys_df.groupBy(cell.alias("cell")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    join_condition = (cell == F.col("cell")) & (F.col("bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitmap_df), join_condition, "left_semi")


def compute_local_key_status(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Compute one batch's ``standing`` column, which the two filters below require."""
    order = argsort_uint64(keys)
    starts = find_run_starts(keys[order])
    ordered_owners = owners[order]
    sizes = np.diff(starts, append=len(keys))
    min_owner = np.repeat(np.minimum.reduceat(ordered_owners, starts), sizes)
    max_owner = np.repeat(np.maximum.reduceat(ordered_owners, starts), sizes)
    status = np.empty(len(keys), np.int8)
    status[order] = np.select(
        [ordered_owners > min_owner, min_owner < max_owner], [OUTRANKED, SHARED], ALONE
    )
    return status


def filter_shared_key_rows(df: DataFrame, owner_col: str) -> DataFrame:
    """Return the rows whose ``key`` also occurs with another owner."""
    has_multiple_owners = F.min(owner_col).over(_key_peer_window(owner_col)) < F.max(
        owner_col
    ).over(_key_peer_window(owner_col))
    return _filter_by_window_condition(
        df, (F.col("standing") != ALONE) | has_multiple_owners
    )


def filter_non_min_owner_rows(
    df: DataFrame, owner_col: str, also_equal: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose ``key`` also occurs with a smaller owner.

    Rows from different batches must also match on the ``also_equal`` columns.
    """
    has_smaller_owner = F.col(owner_col) > F.min(owner_col).over(
        _key_peer_window(owner_col, *also_equal)
    )
    return _filter_by_window_condition(
        df, (F.col("standing") == OUTRANKED) | has_smaller_owner
    )


def _key_peer_window(owner_col: str, *also_equal: str) -> WindowSpec:
    """Build a window that compares only each batch's smallest owner of a key.

    The other rows are already resolved, so they are salted by owner to avoid skew.
    """
    salt = F.when(F.col("standing") == OUTRANKED, F.col(owner_col))
    return Window.partitionBy("key", *also_equal, salt)


def _filter_by_window_condition(df: DataFrame, condition: Column) -> DataFrame:
    return df.withColumn("standing", condition).filter("standing").drop("standing")
