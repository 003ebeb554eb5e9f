"""A sentiment classifier trained on rated posts to improve on the lexicon.

Uses naive Bayes with a post's words and lexicon outputs as features. Training only counts terms,
and the model is a table with one row per term, so neither is limited by vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    transform,
    when,
)

from tagtide.functions.scores import LABELS, compound
from tagtide.functions.text import strip_tags, tokens
from tagtide.models.ratings import filter_valid_ratings
from tagtide.operators.joins import size_in_narrow_rows, skew_safe_join
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.sentiment import score_content
from tagtide.workspace import checkpoint, checkpoint_with_metric

# Scores in [-1, 1] are discretized into terms, with this many buckets on either side of zero.
_SCORE_STEPS = 4
# Naive Bayes assumes independent features, but a post's words and its three lexicon features are highly correlated.
_EVIDENCE_MULTIPLICITY = 4
# Bias term present in every post. Its weights are the unnormalized log class priors.
_PRIOR_TERM = "prior:"
# Weights are fixed-point integers, so sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1_000_000


class NoTrainingDataError(ValueError):
    """Raised when the training set has no posts with a valid rating."""


def train_classifier(rated_posts: DataFrame, lexicon: Lexicon, model_path: str) -> None:
    """Fit the model on posts with a valid rating that are not held out, and save it to a new path."""
    train_df = filter_valid_ratings(rated_posts).filter(~col("held_out"))
    examples = (
        _with_terms(train_df, lexicon).select("post_id", "terms", "rating").distinct()
    )
    counts = examples.select("rating", explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(
        *[count_if(col("rating") == label).alias(label) for label in LABELS]
    )
    totals = array(count("*"), *[F.sum(label) for label in LABELS])
    counts, (vocab_size, *label_totals) = checkpoint_with_metric(counts, totals)
    if vocab_size == 0:
        raise NoTrainingDataError("There are no rated posts to train on.")

    def compute_weight(label: str, label_total: int) -> Column:
        # A class with no training examples gets a prior so low that it is never predicted.
        log_prior = coalesce(log(label), lit(-1e9))
        log_likelihood = log((col(label) + 1) / (label_total + vocab_size))
        return (
            F.round(
                when(col("term") == _PRIOR_TERM, log_prior).otherwise(log_likelihood)
                * _FIXED_POINT_SCALE
            )
            .cast("long")
            .alias(label)
        )

    counts.select("term", *map(compute_weight, LABELS, label_totals)).write.parquet(
        model_path
    )


def classify(posts: DataFrame, lexicon: Lexicon, model_path: str) -> DataFrame:
    """Classify `content` with the saved model, adding `predicted`, `confidence` and `lexicon_label` columns."""
    weights = posts.sparkSession.read.parquet(model_path)
    indexed_posts = checkpoint(
        _with_terms(posts, lexicon).withColumn("_row", monotonically_increasing_id())
    )
    post_terms = indexed_posts.select("_row", explode("terms").alias("term"))
    class_scores = (
        skew_safe_join(
            post_terms,
            weights,
            ["term"],
            at_most=weights.agg(size_in_narrow_rows(weights)).first()[0],
        )
        .groupBy("_row")
        .agg(
            array(*[F.sum(label) / _FIXED_POINT_SCALE for label in LABELS]).alias(
                "_evidence"
            )
        )
    )
    predicted_index = array_position("_evidence", array_max("_evidence")).cast("int")
    return (
        indexed_posts.drop("terms")
        .join(class_scores, "_row")
        .select(
            *posts.columns,
            element_at(lit(list(LABELS)), predicted_index).alias("predicted"),
            _confidence(col("_evidence")).alias("confidence"),
            "lexicon_label",
        )
    )


def classify_without_model(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Fall back to the lexicon label with chance-level confidence, using the same output schema as `classify`."""
    return score_content(posts, lexicon).select(
        *posts.columns,
        col("label").alias("predicted"),
        lit(1 / len(LABELS)).alias("confidence"),
        col("label").alias("lexicon_label"),
    )


def _confidence(logits: Column) -> Column:
    """Return the top label's softmax probability, temperature-scaled to correct for correlated features."""
    odds = transform(
        logits, lambda x: exp((x - array_max(logits)) / _EVIDENCE_MULTIPLICITY)
    )
    return 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)


def _with_terms(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `lexicon_label` and a `terms` array of plain words, prefixed negated words and lexicon features."""
    negated_words = F.filter("reading.matches", lambda match: match["negated"])["w"]
    lexicon_features = array(
        lit(_PRIOR_TERM),
        _prefixed_term("label", col("label")),
        _prefixed_term("polarity", F.round(col("polarity") * _SCORE_STEPS)),
        _prefixed_term("compound", F.round(compound(col("reading")) * _SCORE_STEPS)),
    )
    plain_words = array_except(tokens(strip_tags("content")), negated_words)
    terms = array_distinct(
        concat(
            plain_words,
            transform(negated_words, lambda word: _prefixed_term("negated", word)),
            lexicon_features,
        )
    )
    scored = score_content(posts, lexicon)
    return scored.select(
        *posts.columns, col("label").alias("lexicon_label"), terms.alias("terms")
    )


def _prefixed_term(prefix: str, value: Column) -> Column:
    """Build a `prefix:value` term. It cannot collide with a word, since words contain no colon."""
    return concat(lit(f"{prefix}:"), value.cast("string"))
