"""Finding secrets in texts by their form and by their randomness, in built-in functions.

Known forms are matched by patterns. Beyond them, each long token is assigned the smallest
encoding that can spell it, and a battery of tests asks whether it could have been drawn at random
from that alphabet. Identifiers and paths pass such tests by luck, short ones most often, so the
bar is set from the whole corpus for each encoding and length class to bound the share of false
alarms.
"""

from __future__ import annotations

import operator
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ackline.llm.expressions import array_sum, indices, let, running, sanitize_text
from ackline.llm.shuffles import settle
from ackline.plans.expressions import with_columns_no_pushdown


@dataclass(frozen=True)
class SecretPattern:
    """A kind of secret: matches of a pattern in which one group is long enough."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
RANDOM_TOKEN_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{20,}")
SECRET_KINDS = [form.kind for form in (*KNOWN_SECRET_PATTERNS, RANDOM_TOKEN_PATTERN)]
WORD_OR_NUMBER_PATTERN = r"\A([A-Z]?[a-z]+|[A-Z]+|[0-9]+)\z"

# The alphabets of common encodings, from the smallest to the largest.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64url": "-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
}

FALSE_DISCOVERY_RATE = 0.1
# P-values are counted in steps of one thousandth; those in the lowest step are never secrets.
P_VALUE_BINS = 1000
# How the runs and the serial statistic of uniform values correlate.
RUNS_SERIAL_CORRELATION = 0.75


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Per row: ``doc_id`` and its ``spans``, each a ``kind``, a ``start`` and an ``end``.

    Positions count code points from 0, and ends are exclusive. A known form's span is its whole
    match. Spans of different kinds may overlap, but a ``random`` one is added only if no known
    one covers it. They are ordered by start, then as in ``KINDS``. A null or empty text has none.
    The texts are read once and never shuffled, and no secret is written to scratch space.
    """
    text = F.col("text")
    known = F.concat(
        *[_find_matches(text, form)["span"] for form in KNOWN_SECRET_PATTERNS]
    ).alias("known")
    texts = with_columns_no_pushdown(
        docs.select("doc_id", "text"), text=sanitize_text()
    )
    scanned = settle(
        texts.select("doc_id", known, _find_candidate_tokens(text).alias("tested"))
    )
    bars = _compute_fdr_thresholds(
        scanned.select(F.inline("tested")), false_discovery_rate
    )

    def passes(candidate: Column) -> Column:
        return candidate["step"] >= F.try_element_at(bars, candidate["stratum"])

    def named(span: Column) -> Column:
        kind = F.get(F.lit(SECRET_KINDS), span["rank"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = let(
        F.sort_array(F.concat("known", F.filter("tested", passes)["span"])),
        _drop_nested_random_spans,
    )
    return scanned.select("doc_id", F.transform(spans, named).alias("spans"))


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """The p-value of ``token`` having been drawn uniformly and independently from ``alphabet``.

    Four standard scores make one chi-squared statistic: the uniformity of the symbols, the share
    of letters of one case, the runs below and above the middle of the alphabet, and the
    correlation of each symbol with the next.
    """
    n = F.length(token).cast("double")
    k = F.length(alphabet).cast("double")

    def occurrences(symbol: Column) -> Column:
        return n - F.length(F.replace(token, symbol))

    squares = F.transform(
        F.split(alphabet, ""), lambda symbol: occurrences(symbol) ** 2
    )
    chi_squared = array_sum(squares, "double") * k / n - n
    uniformity = (chi_squared - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    letter = F.when(alphabet.contains("a"), "[a-z]").otherwise("[A-Z]")
    share = F.regexp_count(alphabet, letter) / k
    balance = (F.regexp_count(token, letter) - n * share) / F.sqrt(
        n * share * (1 - share)
    )

    def neighbours(values: Column) -> Column:
        return F.transform(
            indices(F.size(values) - 1), lambda i: values[i] * values[i + 1]
        )

    def order(products: Column) -> Column:
        runs = array_sum(
            F.transform(products, lambda x: F.signum(x)), "double"
        ) / F.sqrt(n - 1)
        serial = array_sum(products, "double") * 12 / (k * k - 1) / F.sqrt(n - 1)
        rho = RUNS_SERIAL_CORRELATION
        return runs**2 + (serial - rho * runs) ** 2 / (1 - rho**2)

    centred = F.transform(
        F.split(token, ""), lambda c: F.position(c, alphabet) - (k + 1) / 2
    )
    statistic = uniformity**2 + balance**2 + let(let(centred, neighbours), order)
    # The tail of the chi-squared distribution with four degrees of freedom.
    return let(statistic / 2, lambda half: F.exp(-half) * (1 + half))


def _drop_nested_random_spans(spans: Column) -> Column:
    """Ordered spans, without the random ones that lie within an earlier span."""

    def keep(reach: Column) -> Column:
        def stays(span: Column, i: Column) -> Column:
            is_known = span["rank"] < len(KNOWN_SECRET_PATTERNS)
            return is_known | (span["end"] > F.coalesce(F.get(reach, i - 1), F.lit(0)))

        return F.filter(spans, stays)

    return let(running(spans["end"], F.greatest), keep)


def _find_matches(text: Column, form: SecretPattern) -> Column:
    """The leftmost non-overlapping matches that are long enough, each a ``token`` and ``span``."""

    def locate(tokens: Column) -> Column:
        def place(ends: Column) -> Column:
            def placed(token: Column, i: Column) -> Column:
                start = ends[i] - F.length(token)
                rank = F.lit(SECRET_KINDS.index(form.kind))
                span = F.struct(
                    start.alias("start"), rank.alias("rank"), ends[i].alias("end")
                )
                return F.struct(token.alias("token"), span.alias("span"))

            return F.transform(tokens, placed)

        gaps = F.when(F.size(tokens) > 0, F.split(text, form.pattern)).otherwise(
            F.array()
        )
        steps = F.zip_with(
            gaps, tokens, lambda gap, token: F.length(gap) + F.length(token)
        )
        return let(running(steps, operator.add), place)

    def is_long_enough(match: Column) -> Column:
        value = F.regexp_extract(match["token"], form.pattern, form.group)
        return F.length(value) >= form.min_length

    return F.filter(
        let(F.regexp_extract_all(text, F.lit(form.pattern), 0), locate), is_long_enough
    )


def _find_candidate_tokens(text: Column) -> Column:
    """The long tokens that some encoding can spell, with their stratum and p-value step."""

    def tested(match: Column) -> Column:
        token = match["token"]

        def measured(alphabet: Column) -> Column:
            length_class = F.floor(2 * F.log2(F.length(token)))
            encoding = F.array_position(F.lit(list(ENCODINGS.values())), alphabet)
            result = F.struct(
                match["span"].alias("span"),
                F.xxhash64(token).alias("token_hash"),
                (length_class * len(ENCODINGS) + encoding).alias("stratum"),
                F.floor(randomness_p_value(token, alphabet) * P_VALUE_BINS).alias(
                    "step"
                ),
            )
            return F.when(
                alphabet.isNotNull() & ~token.rlike(WORD_OR_NUMBER_PATTERN), result
            )

        spelling = [
            F.when(F.translate(token, a, "") == "", a) for a in ENCODINGS.values()
        ]
        return let(F.coalesce(*spelling), measured)

    return F.array_compact(
        F.transform(_find_matches(text, RANDOM_TOKEN_PATTERN), tested)
    )


def _compute_fdr_thresholds(candidates: DataFrame, rate: float) -> Column:
    """A map from each stratum to the lowest step from which at most ``rate`` are false alarms.

    Random tokens have uniform p-values and others hardly ever reach one half, so twice the count
    above one half estimates how many are random (Storey, 2002). Two standard errors are added,
    so that a small stratum is not made stricter by chance. Whatever passes a bar beyond the
    random tokens' share is a false alarm. A token counts once, however often it occurs.
    """
    step, count = F.col("step"), F.col("count")
    tokens = candidates.select("stratum", "step", "token_hash").distinct()
    stratum = Window.partitionBy("stratum")
    upper_half = (
        F.sum(F.when(step >= P_VALUE_BINS // 2, count).otherwise(0)).over(stratum) + 1
    )
    random_passing = (
        2 * (upper_half + 2 * F.sqrt(upper_half)) * (1 - step / P_VALUE_BINS)
    )
    passing = F.sum(count).over(stratum.orderBy(step.desc()))
    # One row per encoding and length class: a few hundred at most.
    bars = (
        tokens.groupBy("stratum", "step")
        .count()
        .withColumn("false_share", 1 - random_passing / passing)
        .filter((step > 0) & (F.col("false_share") <= rate))
        .groupBy("stratum")
        .agg(F.min(step))
        .collect()
    )
    return F.create_map(*[F.lit(value) for bar in bars for value in bar]).cast(
        "map<long,long>"
    )
