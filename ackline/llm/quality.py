"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ackline.llm.expressions import array_sum, indices, let, sanitize_text
from ackline.plans.expressions import with_columns_no_pushdown

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOL_PATTERN = "[#*$%&|<>]+"
BULLET_LINE_PATTERN = rf"\A[{WHITESPACE_CHARS}]*[-*•‣◦]"
ELLIPSIS_LINE_PATTERN = rf"(\.\.\.|…)[{WHITESPACE_CHARS}]*+\z"
REPEAT_WINDOW = 8

# The most common function words of each language supported by the stop-word rule.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

# Ratio metrics available to rules, mapped to their (numerator, denominator) count names.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count or a ratio. A null metric never violates a rule."""

    measure: str
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether a document with these counts is out of bounds."""
        if self.measure in RATIOS:
            value = F.try_divide(*[counts[name] for name in RATIOS[self.measure]])
        else:
            value = counts[self.measure]
        return ((value < F.lit(self.least)) | (value > F.lit(self.most))).eqNullSafe(
            True
        )


# Very short or highly repetitive text is never useful for training.
BASE_RULES = (
    QualityRule("n_words", least=20),
    QualityRule("repeated_word_share", most=0.3),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", least=2.5, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("capital_share", most=0.4),
    QualityRule("stop_word_share", least=0.03),
    QualityRule("duplicate_line_share", most=0.5),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.3),
)


def assess_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> DataFrame:
    """Return each row's ``doc_id``, counts, failing metrics (``broken_rules``) and ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are not counted. A null or empty text
    has counts of 0. If ``lang`` is in ``STOP_WORDS``, stop words are counted against the lists of
    all languages to tolerate mislabelled documents; otherwise their count is null.
    """
    doc_counts = with_columns_no_pushdown(
        docs.select("doc_id", *_get_input_columns(docs)), counts=_compute_text_counts()
    )
    violations = _find_rule_violations(F.col("counts"), rules)
    return doc_counts.select(
        "doc_id",
        "counts.*",
        violations.alias("broken_rules"),
        (F.size(violations) == 0).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. Duplicates are evaluated independently."""
    nested_docs = docs.select(F.struct("*").alias("doc"), *_get_input_columns(docs))
    passes_rules = let(
        _compute_text_counts(),
        lambda counts: F.size(_find_rule_violations(counts, rules)) == 0,
    )
    return nested_docs.filter(passes_rules).select("doc.*")


def _get_input_columns(docs: DataFrame) -> tuple[Column, Column]:
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return sanitize_text(), language.cast("string").alias("lang")


def _find_rule_violations(counts: Column, rules: Sequence[QualityRule]) -> Column:
    violations = F.array(
        *[F.when(rule.is_broken(counts), rule.measure) for rule in rules]
    )
    return F.array_compact(violations.cast("array<string>"))


def _compute_text_counts() -> Column:
    """Compute all counts for the ``text`` column as one struct, splitting the text only once."""

    def split_text(text: Column) -> Column:
        words = F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]+"), "")
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        )
        return F.struct(text.alias("text"), words.alias("words"), lines.alias("lines"))

    def build_counts(parts: Column) -> Column:
        text = parts["text"]
        words = parts["words"]
        lines = parts["lines"]
        stop_words = {
            word for word_list in STOP_WORDS.values() for word in word_list.split()
        }
        stop_words = sorted(stop_words | {word.capitalize() for word in stop_words})
        n_stop_words = _count_where(words, lambda word: word.isin(stop_words))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_characters(text, SYMBOL_PATTERN),
            "n_capitals": _count_characters(text, r"\p{Lu}+"),
            "n_stop_words": F.when(F.col("lang").isin(*STOP_WORDS), n_stop_words),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_where(
                lines, lambda line: line.rlike(BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": _count_where(
                lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN)
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return let(let(F.col("text"), split_text), build_counts)


def _count_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, condition))


def _count_characters(text: Column, pattern: str) -> Column:
    return F.length(F.concat_ws("", F.regexp_extract_all(text, F.lit(pattern), 0)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, comparing n-grams by a 64-bit hash."""

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = indices(F.size(word_hashes) - REPEAT_WINDOW + 1)
        return F.transform(
            starts, lambda i: F.xxhash64(F.slice(word_hashes, i + 1, REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash = F.get(sorted_ngrams, i - 1)["hash"]
            next_hash = F.get(sorted_ngrams, i + 1)["hash"]
            return ngram["hash"].eqNullSafe(prev_hash) | ngram["hash"].eqNullSafe(
                next_hash
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(starts, count_new_words))

    def count_repeats(ngram_hashes: Column) -> Column:
        ngrams = F.transform(
            ngram_hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes)
        starts = let(F.sort_array(ngrams), find_duplicate_starts)
        return F.when(has_duplicates, let(starts, count_covered_words)).otherwise(0)

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams),
        count_repeats,
    )
