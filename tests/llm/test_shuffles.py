"""Test that skewed keys are distributed across tasks without changing results."""

import numpy as np
from pyspark.sql import functions as F

from ackline.llm.shuffles import (
    ALONE,
    OUTRANKED,
    SHARED,
    compute_local_key_status,
    filter_non_min_owner_rows,
    salted_left_join,
)
from ackline.llm.words import argsort_uint64
from ackline.session import using_settings

NO_BROADCAST_NO_AQE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    host = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(40_000).withColumn("host", host)
    summary_df = spark.range(100).select(
        F.col("id").alias("host"), (F.col("id") + 1).alias("value")
    )
    with using_settings(
        spark, {**NO_BROADCAST_NO_AQE_SETTINGS, "spark.sql.shuffle.partitions": 40}
    ):
        joined_df = salted_left_join(skewed_df, summary_df, "host", spread=F.col("id"))
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("value"))
            .collect()
        )
    assert sum(row[1] for row in partition_stats) == 40_000
    assert sum(row[2] or 0 for row in partition_stats) == 20_000 + sum(range(2, 101, 2))
    assert max(row[1] for row in partition_stats) < 5000


def test_local_key_status_marks_non_min_owners_as_outranked():
    statuses = compute_local_key_status(
        np.uint64([5, 5, 5, 6, 6, 7]), np.array([3, 1, 2, 4, 4, 9])
    )
    assert statuses.tolist() == [OUTRANKED, SHARED, OUTRANKED, ALONE, ALONE, ALONE]


def test_secondary_hash_resolves_key_collisions(spark):
    colliding_rows = [
        (5, secondary_hash, owner, ALONE)
        for secondary_hash, owner in [(1, 10), (2, 20), (1, 30)]
    ]
    df = spark.createDataFrame(
        colliding_rows, "key long, seal int, owner long, standing byte"
    )
    assert [
        row.owner for row in filter_non_min_owner_rows(df, "owner", ["seal"]).collect()
    ] == [30]


def test_argsort_orders_keys_differing_only_in_low_bits():
    keys = np.random.default_rng(0).integers(0, 5000, 10_000).astype(np.uint64)
    assert np.array_equal(keys[argsort_uint64(keys)], np.sort(keys))
