"""Sentiment scores, labels and their aggregations.

Scores are computed from the `lexicon_result` struct produced by `Lexicon.read`. It contains a text's
token count and its `matches`: the lexicon words found in the text, with their preceding modifiers.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count_if,
    format_number,
    format_string,
    greatest,
    least,
    lit,
    regexp_replace,
    rint,
    signum,
    size,
    sqrt,
    try_divide,
    when,
)

LABELS = ("positive", "neutral", "negative")

# The report labels scores within this distance of zero as neutral; the chart uses only the sign.
NEUTRAL_BAND = 0.1

# Main scorer: polarity multiplier for negated words.
NEGATED_POLARITY = -0.5

# Fallback scorer, based on VADER (Hutto and Gilbert, 2014): the valence increment for intensifiers,
# the negation multiplier, and the constant that normalizes the sum to (-1, 1).
INTENSIFIER_STEP = 0.293
NEGATED_VALENCE = -0.74
COMPOUND_ALPHA = 15

POLARITY_DECIMALS = 6
POLARITY_UNITS = 10**POLARITY_DECIMALS
MEAN_DECIMALS = 9


def round_half_up(value: Column, decimals: int) -> Column:
    """Round ties away from zero, including values just short of a tie due to floating-point error."""
    return F.round(F.round(value, decimals + 6), decimals)


def _sum_over_matches(
    lexicon_result: Column, score_fn: Callable[[Column], Column]
) -> Column:
    return aggregate(
        lexicon_result["matches"], lit(0.0), lambda acc, match: acc + score_fn(match)
    )


def _mean_over_matches(
    lexicon_result: Column, score_fn: Callable[[Column], Column]
) -> Column:
    return round_half_up(
        _sum_over_matches(lexicon_result, score_fn)
        / greatest(size(lexicon_result["matches"]), lit(1)),
        POLARITY_DECIMALS,
    )


def match_score(match: Column) -> Column:
    """Scale a matched word's polarity by its intensity, clamp it to [-1, 1], then apply any negation."""
    intensified = match["polarity"] * coalesce(match["intensity"], lit(1.0))
    clamped = greatest(lit(-1.0), least(lit(1.0), intensified))
    return clamped * when(match["negated"], NEGATED_POLARITY).otherwise(1.0)


def _match_valence(match: Column) -> Column:
    boost_sign = (
        when(match["intensity"] >= 1, 1).when(match["intensity"] < 1, -1).otherwise(0)
    )
    adjusted_valence = (
        match["valence"] + signum(match["valence"]) * boost_sign * INTENSIFIER_STEP
    )
    return adjusted_valence * when(match["negated"], NEGATED_VALENCE).otherwise(1.0)


def polarity(lexicon_result: Column) -> Column:
    """Return the mean score of the matched words in [-1, 1], or 0 if there are no matches."""
    return _mean_over_matches(lexicon_result, match_score)


def subjectivity(lexicon_result: Column) -> Column:
    """Return the mean subjectivity of the matched words in [0, 1], or 0 if there are no matches."""
    return _mean_over_matches(lexicon_result, lambda match: match["subjectivity"])


def compound(lexicon_result: Column) -> Column:
    """Return the fallback score: the sum of valences, normalized to (-1, 1).

    Capitalization, punctuation, idioms and contrastive conjunctions such as "but" add no emphasis.
    """
    total = _sum_over_matches(lexicon_result, _match_valence)
    return F.round(total / sqrt(F.pow(total, 2) + COMPOUND_ALPHA), 4)


def neutral_share(lexicon_result: Column) -> Column:
    """Return the proportion of neutral tokens, weighting each other token by its absolute valence plus one."""
    abs_valence_sum = _sum_over_matches(
        lexicon_result, lambda match: F.abs(_match_valence(match))
    )
    non_neutral_count = size(
        F.filter(lexicon_result["matches"], lambda match: _match_valence(match) != 0)
    )
    return coalesce(
        try_divide(
            lexicon_result["tokens"] - non_neutral_count,
            lexicon_result["tokens"] + abs_valence_sum,
        ),
        lit(0.0),
    )


def band_label(score: Column, threshold: Column | float = NEUTRAL_BAND) -> Column:
    """Return 'positive' if score > threshold, 'negative' if score < -threshold, otherwise 'neutral'."""
    return (
        when(score > threshold, "positive")
        .when(score < -threshold, "negative")
        .otherwise("neutral")
    )


def sign_label(score: Column) -> Column:
    """Label a score by its sign for the chart. Only a score of exactly zero is 'neutral'."""
    return band_label(score, 0.0)


def polarity_units(score: Column) -> Column:
    """Convert a polarity to fixed-point millionths. Integer sums are exact, so they do not depend on partitioning."""
    return rint(score * POLARITY_UNITS).cast("long")


def mean_of_units(total_units: Column, count: Column) -> Column:
    """Return the unrounded mean of `count` polarities that sum to `total_units` millionths."""
    return total_units / (count * float(POLARITY_UNITS))


def mean_score(score: Column) -> Column:
    """Return an aggregate expression for the mean of polarities, or of other scores with the same precision."""
    return F.round(
        mean_of_units(F.sum(polarity_units(score)), F.count(score)), MEAN_DECIMALS
    )


def label_counts(label: Column) -> list[Column]:
    """Return one count aggregate per label, aliased to the label name."""
    return [count_if(label == name).alias(name) for name in LABELS]


def format_report_line(
    account: Column, text_preview: Column, label: Column, score: Column
) -> Column:
    """Format a sentiment report line, such as `ann@host.example | Lovely day... | positive (0.50)`."""
    author = coalesce(account, lit("unknown"))
    line = format_string(
        "%s | %s | %s (%s)", author, text_preview, label, format_number(score, 2)
    )
    return regexp_replace(line, r"\R", " ")
