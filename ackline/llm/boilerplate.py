"""Remove boilerplate lines that recur across a host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ackline.llm.expressions import sorted_contains
from ackline.llm.shuffles import salted_left_join
from ackline.llm.sites import find_recurring_parts
from ackline.plans.expressions import with_columns_no_pushdown

MAX_PAGE_FRACTION = 0.02
MIN_PAGES = 4
TRIM_CHARS = " \t\v\f\r"


def strip_boilerplate(
    docs: DataFrame,
    host: str = "source",
    max_fraction: float = MAX_PAGE_FRACTION,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``doc_id``, ``host``, cleaned ``text``, ``n_lines`` and ``n_dropped`` for each row.

    A line is removed from all of a host's pages if it appears on more than ``max_fraction`` of
    them and on at least ``min_pages``. Lines are split on line feeds and trimmed for comparison.
    Blank lines are kept. Identical texts, including duplicate rows, count as one page. Null text
    stays null, has zero lines and does not count as a page. Rows with no host keep their text.
    """
    stripped = _strip_recurring_lines(docs, host, max_fraction, min_pages)
    return stripped.select("doc.doc_id", "host", "text", "n_lines", "n_dropped")


def with_boilerplate_removed(
    docs: DataFrame,
    host: str = "source",
    max_fraction: float = MAX_PAGE_FRACTION,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Clean ``text`` as in ``strip_boilerplate``, preserving all rows and columns of ``docs``."""
    cleaned_doc = F.col("doc").withField("text", F.col("text")).alias("doc")
    return (
        _strip_recurring_lines(docs, host, max_fraction, min_pages)
        .select(cleaned_doc)
        .select("doc.*")
    )


def _strip_recurring_lines(
    docs: DataFrame, host: str, max_fraction: float, min_pages: int
) -> DataFrame:
    keyed_docs = docs.select(F.struct("*").alias("doc"), F.col(host).alias("host"))
    text = F.col("doc.text")
    lines = F.split(text, "\n")
    page_hashes = keyed_docs.filter(text.isNotNull()).select(
        "host",
        F.xxhash64(text).alias("content"),
        F.array_remove(F.transform(lines, _hash_line), _hash_line(F.lit(""))).alias(
            "parts"
        ),
    )
    boilerplate = find_recurring_parts(page_hashes, max_fraction, min_pages)
    joined = salted_left_join(
        keyed_docs, boilerplate, "host", spread=F.struct("doc.doc_id", F.hash(text))
    )
    kept_lines = F.filter(
        lines, lambda line: ~sorted_contains(F.col("recurring"), _hash_line(line))
    )
    n_lines, n_kept = (
        F.coalesce(F.array_size(x), F.lit(0)).cast("long") for x in (lines, "kept")
    )
    return with_columns_no_pushdown(joined, kept=kept_lines, n_lines=n_lines).select(
        "doc",
        "host",
        F.array_join("kept", "\n").alias("text"),
        "n_lines",
        (F.col("n_lines") - n_kept).alias("n_dropped"),
    )


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(TRIM_CHARS)))
