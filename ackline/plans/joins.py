"""Joins that stay eligible for Spark's skew join optimization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to ``agg_df``, which was aggregated by the same ``keys``.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A plain join would reuse the aggregate's partitioning and leave a hot key in one task.
    Wrapping the join keys in a struct reshuffles the aggregate, which enables the split. A small
    aggregate is still broadcast.
    """
    join_key = F.struct(*keys)
    return (
        df.withColumn("_keys", join_key)
        .join(
            agg_df.dropna(subset=keys).withColumn("_keys", join_key).drop(*keys),
            "_keys",
            how,
        )
        .drop("_keys")
    )
