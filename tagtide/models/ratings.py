"""Evaluate, tune and extend the lexicon scorers using human-rated posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    signum,
    struct,
    try_divide,
    when,
)

from tagtide.functions.scores import (
    LABELS,
    MEAN_DECIMALS,
    POLARITY_UNITS,
    band_label,
    polarity_units,
)
from tagtide.functions.text import strip_tags, tokens
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.sentiment import score_content, with_fallback_scores

# Maps each labelling rule to its label column.
_RULE_LABEL_COLUMNS = {
    "band": "label",
    "sign": "sign_label",
    "compound": "compound_label",
}
_MAX_VALENCE = 4


def filter_valid_ratings(rated_posts: DataFrame) -> DataFrame:
    """Keep rows rated with one of the three labels, dropping 'unsure' and missing ratings."""
    return rated_posts.filter(col("rating").isin(*LABELS))


def evaluate_rules(rated_posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute precision, recall and F1 per labelling rule and label. Always returns nine rows."""
    scored = with_fallback_scores(
        score_content(filter_valid_ratings(rated_posts), lexicon)
    )
    posts = scored.select("post_id", "rating", *_RULE_LABEL_COLUMNS.values()).distinct()
    count_exprs = [
        struct(
            lit(rule).alias("scorer"),
            lit(label).alias("label"),
            count_if(col("rating") == label).alias("rated"),
            count_if(col(column) == label).alias("predicted"),
            count_if((col("rating") == label) & (col(column) == label)).alias(
                "correct"
            ),
        )
        for rule, column in _RULE_LABEL_COLUMNS.items()
        for label in LABELS
    ]
    metrics = {
        "precision": try_divide("correct", "predicted"),
        "recall": try_divide("correct", "rated"),
        "f1": try_divide(2 * col("correct"), col("rated") + col("predicted")),
    }
    return (
        posts.agg(array(*count_exprs).alias("tallies"))
        .select(inline("tallies"))
        .withColumns(metrics)
    )


def tune_neutral_band(
    rated_posts: DataFrame, lexicon: Lexicon, max_band_percent: int = 50
) -> DataFrame:
    """Grid-search the neutral band in 1% steps. The `chosen` band is selected on training accuracy alone."""
    units = polarity_units(col("polarity"))
    # Rounding away from zero to a whole percent keeps each polarity on the same side of every band threshold.
    percent = signum(units) * ceil(F.abs(units) / (POLARITY_UNITS // 100))
    histogram = (
        score_content(filter_valid_ratings(rated_posts), lexicon)
        .select("post_id", "held_out", "rating", percent.alias("percent"))
        .distinct()
        .groupBy("held_out", "rating", "percent")
        .count()
    )
    is_correct = band_label(col("percent"), col("band_percent")) == col("rating")
    accuracies = [
        (
            F.sum(when(in_split & is_correct, col("count")).otherwise(0))
            / F.sum(when(in_split, col("count")))
        ).alias(name)
        for name, in_split in {
            "train_accuracy": ~col("held_out"),
            "test_accuracy": col("held_out"),
        }.items()
    ]
    bands = explode(sequence(lit(0), lit(max_band_percent))).alias("band_percent")
    # Ensure one output row per band, even when there are no rated posts.
    all_bands = rated_posts.sparkSession.range(1).select(bands)
    # An unpartitioned window is safe here because there is only one row per band.
    rank_window = Window.orderBy(desc("train_accuracy"), "band_percent")
    return (
        histogram.select("*", bands)
        .unionByName(all_bands, allowMissingColumns=True)
        .groupBy("band_percent")
        .agg(*accuracies)
        .withColumn("chosen", row_number().over(rank_window) == 1)
    )


def learn_lexicon_entries(
    rated_posts: DataFrame, entries: DataFrame, min_posts: int = 5
) -> DataFrame:
    """Learn lexicon entries for words missing from `entries`, and include their training post counts.

    Polarity compares a word's smoothed rates in positive and negative posts. Ratings provide no other
    signal, so valence and subjectivity are derived from the polarity.
    """
    train_df = rated_posts.filter(
        ~col("held_out") & col("rating").isin("positive", "negative")
    )
    count_exprs = [
        count_if(col("rating") == rating).alias(f"{rating}_posts")
        for rating in ("positive", "negative")
    ]
    totals = (
        train_df.select("post_id", "rating")
        .distinct()
        .agg(struct(*count_exprs))
        .scalar()
    )
    new_words = (
        train_df.dropDuplicates(["post_id"])
        .select(
            "rating", explode(array_distinct(tokens(strip_tags("content")))).alias("w")
        )
        .groupBy("w")
        .agg(*count_exprs)
        .filter(col("positive_posts") + col("negative_posts") >= min_posts)
        .join(entries, "w", "anti")
    )
    positive_rate = (col("positive_posts") + 1) / (totals["positive_posts"] + 2)
    negative_rate = (col("negative_posts") + 1) / (totals["negative_posts"] + 2)
    polarity = F.round(
        (positive_rate - negative_rate) / (positive_rate + negative_rate), MEAN_DECIMALS
    )
    return new_words.withColumn("polarity", polarity).withColumns(
        {
            "kind": lit("word"),
            "subjectivity": F.abs("polarity"),
            "intensity": lit(1.0),
            "valence": col("polarity") * _MAX_VALENCE,
        }
    )
