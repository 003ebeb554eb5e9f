"""Rule-based URL filtering that falls back to two character-level language models. Uses only DataFrame functions.

One variable-order Markov model is trained on URLs allowed by rules or lists, and another on blocked URLs. Both use
Witten-Bell smoothing, which weights longer contexts by how well they were observed. A URL's score is its per-character
log-likelihood ratio, and a holdout set of labeled URLs is used to calibrate that score as a probability.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tagtide.workspace import scratch_table

# Model alphabet: lowercase letters, this punctuation, 0 for any digit, * for anything else, and boundary markers ^ and $.
_PUNCTUATION = "./_?=&%:#-"
_ALPHABET_SIZE = len(string.ascii_lowercase + _PUNCTUATION + "0*^$")
# With 40 symbols and contexts of up to 3, there are at most 2,560,000 n-grams, so the n-gram table can be broadcast.
_MAX_CONTEXT = 3
# Log-likelihoods are summed as fixed-point integers (millionths) so the result is independent of summation order.
_UNITS_PER_NAT = 1_000_000
_CALIBRATION_ONE_IN = 5
_VERDICTS = ("allow", "block")


class Rule(NamedTuple):
    """Matches URLs on a lowercase host or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class _Calibration:
    """Logistic calibration parameters. The log-odds of blocking are `slope * (score - midpoint)`."""

    midpoint: float = 0.0
    slope: float = 1.0


def with_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the longest matching `rule` and its `verdict` (null if no match).

    The host follows the first `://` and has its ASCII letters lowercased. Host and path are empty if the URL is null
    or has no `://`. Ties in rule length go to the first rule. Existing columns with these four names are overwritten.
    """

    def extract_url_part(group: int) -> Column:
        return regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)

    def get_first_match(values: list[str]) -> Column:
        return coalesce(
            *[when(condition, value) for condition, value in zip(conditions, values)],
            lit(None).cast("string"),
        )

    host, path = col("host"), col("path")
    rules = sorted(rules, key=lambda rule: -len(rule.name))
    conditions = [
        ((host == rule.host) | host.endswith(f".{rule.host}"))
        & path.startswith(rule.path)
        for rule in rules
    ]
    url_columns = {
        "host": translate(
            extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
        ),
        "path": extract_url_part(2),
    }
    rule_columns = {
        "rule": get_first_match([rule.name for rule in rules]),
        "verdict": get_first_match([rule.verdict for rule in rules]),
    }
    return pages.withColumns(url_columns).withColumns(rule_columns)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    block_threshold: float = 0.5,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Classify each row (`page_id`, `url`), adding the `with_rule` columns, a `score` and a `block_probability`.

    A matching rule's `verdict` takes precedence. Other URLs are blocked if their probability, which assumes equal
    class priors, exceeds `block_threshold`. All rule-labeled URLs are used, and the result is independent of row order.
    `examples` (`url`, `verdict`), such as a blocklist, provide additional training data and are not returned.
    Examples with a verdict other than allow or block are ignored.

    Unless both classes have training data, every score is 0 and every probability is 0.5. URLs are never truncated,
    and null URLs are scored as empty strings. Duplicate rows and rows with a null ID each get a verdict. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    urls = with_rule(scratch_table(pages.select("page_id", "url")), rules).withColumn(
        "is_page", lit(True)
    )
    if examples is not None:
        example_urls = examples.select("url", "verdict", lit(False).alias("is_page"))
        urls = urls.unionByName(
            example_urls.filter(col("verdict").isin(*_VERDICTS)),
            allowMissingColumns=True,
        )
    urls = urls.withColumns(
        {
            # A struct makes the join key null-safe: structs compare equal even when the ID field is null.
            "key": struct("page_id", xxhash64("url").alias("url_hash")),
            "held_out": pmod(xxhash64("url"), lit(_CALIBRATION_ONE_IN)) == 0,
        }
    )
    training_label = when(~col("held_out"), col("verdict")).alias("teaches")
    ngrams = urls.select(
        "key", training_label, explode(_extract_ngrams(col("url"))).alias("gram")
    )
    log_ratios = _log_likelihood_ratios(
        ngrams.groupBy("gram").agg(
            *[count_if(col("teaches") == v).alias(v) for v in _VERDICTS]
        )
    )
    scores = ngrams.join(broadcast(log_ratios), "gram").groupBy("key")
    scores = scores.agg(
        (F.sum("log_ratio") / count("*") / _UNITS_PER_NAT).alias("score")
    )
    scored_urls = scratch_table(urls.join(scores, "key").drop("key"))

    calibration = _calibrate(scored_urls.filter("held_out"))
    probability = 1 / (
        1 + exp(-calibration.slope * (col("score") - calibration.midpoint))
    )
    verdict = coalesce(
        "verdict", when(probability > block_threshold, "block").otherwise("allow")
    )
    scored_pages = scored_urls.filter("is_page").drop("is_page", "held_out")
    return scored_pages.withColumns(
        {"verdict": verdict, "block_probability": probability}
    )


def _extract_ngrams(url: Column) -> Column:
    """Normalize a URL, pad it with boundary markers and extract its overlapping character n-grams."""
    normalized = translate(
        url, string.ascii_uppercase + string.digits, string.ascii_lowercase + "0" * 10
    )
    symbols = regexp_replace(normalized, f"[^a-z0{_PUNCTUATION}]", "*")
    padded = concat_ws("", lit("^" * _MAX_CONTEXT), symbols, lit("$"))
    return regexp_extract_all(padded, lit(f"(?=(.{{{_MAX_CONTEXT + 1}}}))"), 1)


def _log_likelihood_ratios(counts: DataFrame) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last symbol given its context.

    `counts` contains every n-gram in the corpus, with its number of occurrences in each class of training data.
    """
    counts = scratch_table(counts)
    if not all(counts.agg(*[F.sum(verdict) for verdict in _VERDICTS]).first()):
        return counts.select("gram", lit(0).cast("long").alias("log_ratio"))

    suffixes = array(
        *[right("gram", lit(length)) for length in range(1, _MAX_CONTEXT + 2)]
    )
    ngram_suffixes = counts.select(
        "gram", *_VERDICTS, posexplode(suffixes).alias("context_length", "ending")
    )
    # Window partitions are bounded: each context has at most one row per alphabet symbol.
    context_window = Window.partitionBy(left("ending", F.length("ending") - 1))

    def build_context_stats(verdict: str) -> Column:
        total = F.sum(verdict).over(context_window)
        distinct_symbols = count_if(col(verdict) > 0).over(context_window)
        return struct(
            col(verdict).alias("count"),
            total.alias("total"),
            distinct_symbols.alias("kinds"),
        ).alias(verdict)

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        smoothed = (stats["count"] + stats["kinds"] * lower_order_prob) / (
            stats["total"] + stats["kinds"]
        )
        return when(stats["total"] > 0, smoothed).otherwise(lower_order_prob)

    def log_probability(verdict: str) -> Column:
        return log(
            aggregate(col("orders")[verdict], lit(1 / _ALPHABET_SIZE), interpolate)
        )

    suffix_counts = ngram_suffixes.groupBy("ending").agg(
        *[F.sum(verdict).alias(verdict) for verdict in _VERDICTS]
    )
    log_ratio = F.round(
        (log_probability("block") - log_probability("allow")) * _UNITS_PER_NAT
    ).cast("long")
    return (
        ngram_suffixes.drop(*_VERDICTS)
        .join(
            suffix_counts.select("ending", *map(build_context_stats, _VERDICTS)),
            "ending",
        )
        .groupBy("gram")
        .agg(
            sort_array(collect_list(struct("context_length", *_VERDICTS))).alias(
                "orders"
            )
        )
        .select("gram", log_ratio.alias("log_ratio"))
    )


def _calibrate(holdout: DataFrame) -> _Calibration:
    """Fit equal-variance Gaussians to the holdout scores of both classes.

    Fall back to treating raw scores as log-odds if a class is missing or blocked URLs do not score higher on average.
    """
    score = col("score").cast("decimal(15, 9)")
    allowed, blocked = (when(col("verdict") == verdict, score) for verdict in _VERDICTS)
    moments = holdout.agg(
        avg(allowed), avg(blocked), avg(allowed * allowed), avg(blocked * blocked)
    ).first()
    if None in list(moments) or moments[1] <= moments[0]:
        return _Calibration()
    allowed_mean, blocked_mean, allowed_mean_square, blocked_mean_square = map(
        float, moments
    )
    variance = (
        allowed_mean_square - allowed_mean**2 + blocked_mean_square - blocked_mean**2
    ) / 2
    return _Calibration(
        (allowed_mean + blocked_mean) / 2,
        (blocked_mean - allowed_mean) / max(variance, 1e-6),
    )
