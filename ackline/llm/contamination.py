"""Finding benchmark passages in a corpus by a prefix-filtered set join, in built-in functions.

Each window of a benchmark item is a set of word shingles. A document contains the window only if
it has all of them, so with the shingles ordered from rare to common in the corpus, the prefix
that it must share is the first shingle alone. Documents are joined on those prefixes only. The
shingle's place in the window says where the window would have to lie in the document; if it fits
there, its words are compared with the document's. Items often share windows, such as those of a
common instruction, so each is searched for once and meets its items only after it has been found.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ackline.llm.expressions import indices, row_key, sanitize_text
from ackline.llm.shuffles import settle, prefilter_by_key
from ackline.plans.expressions import with_columns_no_pushdown
from ackline.plans.joins import join_aggregate

WINDOW = 13
SHINGLE_WORDS = 4
MAX_HIT_PERCENT = 5
# All of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shingle: int = SHINGLE_WORDS,
) -> DataFrame:
    """Every occurrence of a window: ``row``, ``n_words``, ``start``, ``length`` and ``item_id``.

    ``benchmark`` has an ``item_id`` and a ``text``. Words are runs of ASCII letters, digits and
    anything beyond ASCII, with A to Z lowered. A window is ``window`` consecutive words of an
    item, or the whole of a shorter item. Null texts have no words and so no windows.
    """
    item_windows = settle(_build_item_windows(benchmark, window))
    shingle_width = F.least(F.size("window"), F.lit(shingle)).alias("width")
    windows = settle(item_windows.select("window", shingle_width).distinct())
    widths = [width for (width,) in windows.select("width").distinct().collect()] or [
        shingle
    ]
    words = _with_words(docs.select(row_key(), sanitize_text()))
    prefixes = settle(_select_rarest_shingles(windows, words, widths))

    # A sighting takes along just the words that a window around it could cover.
    reach = F.when(F.col("width") == shingle, max(window - shingle, 0)).otherwise(0)
    first = F.greatest(F.col("position") - reach, F.lit(0))
    around = F.slice(
        "words", first + 1, F.col("position") - first + F.col("width") + reach
    )
    sightings = prefilter_by_key(
        _explode_shingles(words, widths), prefixes, "shingle"
    ).select(
        "row",
        "shingle",
        "position",
        F.size("words").alias("n_words"),
        first.alias("first"),
        around.alias("around"),
    )
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    fits = (start >= F.col("first")) & (start + length <= F.col("n_words"))
    found = F.when(fits, F.slice("around", start - F.col("first") + 1, length))
    return (
        sightings.join(prefixes, "shingle")
        .filter(found == F.col("window"))
        .join(item_windows, "window")
        .select(
            "row", "n_words", start.alias("start"), length.alias("length"), "item_id"
        )
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_hit_percent: int = MAX_HIT_PERCENT,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` and ``contaminated``.

    A word is hit if it lies in an occurrence of a benchmark window, and a document is
    contaminated if some and at least ``max_hit_percent`` of its words are. A text without words
    is clean. An item without an id hits words but is not listed; a repeated one is listed once.
    """
    hits = _aggregate_hits(docs, benchmark, window, max_hit_percent).drop("n_words")
    n_words = F.size(_split(sanitize_text()))
    return (
        docs.select(row_key(), n_words.cast("long").alias("n_words"))
        .join(hits, "row", "left")
        .select(
            "row.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_hit_percent: int = MAX_HIT_PERCENT,
) -> DataFrame:
    """The rows of ``docs`` that ``measure_contamination`` finds clean, unchanged."""
    hits = _aggregate_hits(docs, benchmark, window, max_hit_percent)
    contaminated = settle(hits.filter("contaminated").select("row"))
    rows = docs.select(row_key(), F.struct("*").alias("doc"))
    return rows.join(contaminated, "row", "left_anti").select("doc.*")


def _aggregate_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, max_hit_percent: int
) -> DataFrame:
    covered = F.sequence("start", F.col("start") + F.col("length") - 1)
    n_hit = F.size(F.array_distinct(F.flatten(F.collect_set(covered)))).cast("long")
    return (
        find_benchmark_passages(docs, benchmark, window)
        .groupBy("row", "n_words")
        .agg(
            n_hit.alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "contaminated", F.col("n_hit") * 100 / F.col("n_words") >= max_hit_percent
        )
    )


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def _with_words(rows: DataFrame) -> DataFrame:
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return with_columns_no_pushdown(rows, words=_split(lowered)).drop("text")


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """One row for each ``item_id`` and each distinct ``window`` of its words."""
    items = _with_words(benchmark.select("item_id", sanitize_text()))
    n_words = F.size("words")
    n_windows = F.least(n_words, F.greatest(n_words - window + 1, F.lit(1)))
    cut = F.transform(
        indices(n_windows), lambda start: F.slice("words", start + 1, window)
    )
    return items.select("item_id", F.explode(cut).alias("window")).distinct()


def _explode_shingles(rows: DataFrame, widths: list[int]) -> DataFrame:
    """One row per ``position`` and ``width`` in ``words``, with the hash of that ``shingle``."""
    if "width" not in rows.columns:
        rows = rows.withColumn("width", F.explode(F.lit(widths)))
    position = F.col("position")
    width = F.col("width")
    members = [
        F.when(width > i, F.get("words", position + i)) for i in range(max(widths))
    ]
    placed = rows.withColumn(
        "position", F.explode(indices(F.size("words") - width + 1))
    )
    return placed.withColumn("shingle", F.xxhash64(*members))


def _select_rarest_shingles(
    windows: DataFrame, words: DataFrame, widths: list[int]
) -> DataFrame:
    """Each window with its ``shingle`` that is rarest in the corpus, and that one's ``offset``."""
    members = _explode_shingles(windows.withColumn("words", F.col("window")), widths)
    counts = (
        prefilter_by_key(_explode_shingles(words, widths), members, "shingle")
        .groupBy("shingle")
        .count()
    )
    rarity = F.struct(
        F.coalesce("count", F.lit(0)), "shingle", F.col("position").alias("offset")
    )
    return (
        join_aggregate(members, counts, ["shingle"], "left")
        .groupBy("window")
        .agg(F.min(rarity).alias("rarest"))
        .select("window", "rarest.shingle", "rarest.offset")
    )
