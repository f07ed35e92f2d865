"""Text and array column expressions that run in near-linear time, even on very large rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null text with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias("text")


def doc_id() -> Column:
    """Return the document ID as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a non-null key of ID and text hash to distinguish rows with null or duplicate IDs."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash")).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each array element when a lambda references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count <= 0``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum an array as the numeric type ``data_type``."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative numbers with a stride-doubling scan."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_lagged(x: Column, i: Column) -> Column:
            return combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))

        return F.transform(acc, combine_with_lagged)

    return let(
        values,
        lambda bound: F.aggregate(_binary_search_strides(bound), bound, scan_step),
    )


def sorted_contains(values: Column, search_value: Column) -> Column:
    """Binary search an ascending array for ``search_value``. Returns false for a null array."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(values, index + stride) <= target, index + stride
            ).otherwise(index)

        candidate_index = F.aggregate(
            F.reverse(_binary_search_strides(values)), F.lit(0), advance
        )
        return F.get(values, candidate_index).eqNullSafe(target)

    return let(search_value, binary_search)


def _binary_search_strides(values: Column) -> Column:
    """Return the powers of two up to the size of an array."""
    n_strides = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int") + 1
    return F.transform(
        indices(n_strides), lambda power: F.pow(F.lit(2), power).cast("int")
    )
