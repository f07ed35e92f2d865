"""Per-site counts of recurring page parts, used for template and boilerplate removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.llm.shuffles import salted_left_join, settle


def find_recurring_parts(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return one row per ``host`` with the sorted hashes of its ``recurring`` parts.

    ``pages`` has a ``host``, a ``content`` hash and an array of ``parts`` hashes. A part is
    recurring if it appears on more than ``max_share`` of the host's pages and on at least
    ``min_pages``. Pages are deduplicated by content so that the text of a frequently copied page
    is not mistaken for boilerplate. Pages with a null host are ignored.

    A host's array length is bounded by its mean number of parts per page divided by
    ``max_share``, regardless of its page count.
    """
    if not 0 < max_share <= 1:
        raise ValueError(f"max_share must be above 0 and at most 1, not {max_share}")
    # Append a null sentinel part to every page, so that its count is the host's page total.
    part = F.explode(F.array_append("parts", F.lit(None).cast("long"))).alias("part")
    page_counts = settle(
        pages.filter(F.col("host").isNotNull())
        .select("host", "content", part)
        .groupBy("host", "part")
        .agg(F.count_distinct("content").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    host_totals = page_counts.filter(F.col("part").isNull()).select(
        "host", F.col("n_pages").alias("total")
    )
    part_counts = page_counts.filter(F.col("part").isNotNull())
    return settle(
        salted_left_join(part_counts, host_totals, "host", spread=F.col("part"))
        .filter(F.col("n_pages") / F.col("total") > max_share)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("part")).alias("recurring"))
    )
