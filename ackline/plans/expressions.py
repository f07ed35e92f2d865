"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns without letting the optimizer inline them into downstream filters.

    The columns are produced by a single-row generator, which blocks predicate pushdown on them.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(values)))
