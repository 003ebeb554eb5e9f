"""Feed-wide sentiment metrics: over time, by attribute and by labelling rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, size, try_divide

from tagtide.functions import scores
from tagtide.functions.scores import (
    LABELS,
    MEAN_DECIMALS,
    label_counts,
    mean_of_units,
    mean_score,
    polarity_units,
)
from tagtide.functions.statuses import is_reblog, is_sensitive, language
from tagtide.functions.times import utc_day, utc_hour
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import ARRIVAL_ORDER_COLUMNS, POSITION_COLUMNS
from tagtide.operators.posts import get_latest_posts, filter_dated_posts
from tagtide.operators.running import with_running_aggregates
from tagtide.operators.sentiment import (
    chart_labels,
    score_content,
    with_fallback_scores,
)
from tagtide.workspace import checkpoint

ALL_VALUES = "ALL"


def hourly_sentiment(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute label counts and mean polarity for the posts created in each UTC hour."""
    return (
        filter_dated_posts(
            get_latest_posts(
                score_content(statuses, lexicon), "created_at", "polarity", "label"
            )
        )
        .groupBy(utc_hour("created_at").alias("window_start"))
        .agg(
            count("*").alias("posts"),
            *label_counts(col("label")),
            mean_score(col("polarity")).alias("mean_polarity"),
        )
    )


def sentiment_breakdown(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute label counts and mean polarity by language, reblog and content warning, with subtotals under 'ALL'."""
    dimensions = {
        "lang": language(),
        "reblog": is_reblog().cast("string"),
        "sensitive": is_sensitive().cast("string"),
    }
    posts = get_latest_posts(
        score_content(statuses, lexicon).withColumns(dimensions),
        *dimensions,
        "polarity",
        "label",
    )
    # Pre-aggregate, because the cube expands each input row into eight.
    pre_aggregated = posts.groupBy(*dimensions).agg(
        count("*").alias("posts"),
        *label_counts(col("label")),
        F.sum(polarity_units(col("polarity"))).alias("units"),
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            *[F.sum(name).alias(name) for name in ("posts", *LABELS)],
            F.round(mean_of_units(F.sum("units"), F.sum("posts")), MEAN_DECIMALS).alias(
                "mean_polarity"
            ),
        )
        .fillna(ALL_VALUES, list(dimensions))
    )


def lexicon_coverage(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute lexicon coverage per language, separating neutral posts from those with no tokens or no matches."""
    posts = get_latest_posts(
        score_content(statuses, lexicon),
        language().alias("lang"),
        "label",
        col("reading.tokens").alias("words"),
        size("reading.matches").alias("known"),
    )
    token_count = col("words")
    match_count = col("known")
    return posts.groupBy("lang").agg(
        count("*").alias("posts"),
        count_if(token_count == 0).alias("empty_posts"),
        count_if((token_count > 0) & (match_count == 0)).alias("unread_posts"),
        count_if((match_count > 0) & (col("label") == "neutral")).alias(
            "neutral_posts"
        ),
        F.sum(token_count).alias("tokens"),
        F.sum(match_count).alias("scoring_tokens"),
        try_divide(F.sum(match_count), F.sum(token_count)).alias("coverage"),
    )


def label_agreement(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count posts for each combination of report, chart and fallback scorer labels."""
    label_columns = ("band_label", "sign_label", "compound_label")
    scored = with_fallback_scores(score_content(statuses, lexicon)).withColumnRenamed(
        "label", "band_label"
    )
    combinations = (
        get_latest_posts(scored, *label_columns)
        .groupBy(*label_columns)
        .agg(count("*").alias("posts"))
    )
    # An unpartitioned window is safe here: there are at most 27 combinations.
    return combinations.withColumn(
        "share", col("posts") / F.sum("posts").over(Window.partitionBy())
    )


def score_drift(records: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compare the published polarity of processed records with the lexicon's polarity, per UTC arrival day.

    A backfill mixes both scores, which is valid only as long as they agree.
    """
    published = col("sentiment_polarity")
    recomputed = col("polarity")
    metrics = {
        "mean_published": published,
        "mean_lexicon": recomputed,
        "mean_distance": F.abs(published - recomputed),
    }
    return (
        score_content(records.filter(published.isNotNull()), lexicon)
        .groupBy(utc_day("msg_time").alias("day"))
        .agg(
            count("*").alias("records"),
            *[
                scores.round_half_up(avg(value), MEAN_DECIMALS).alias(name)
                for name, value in metrics.items()
            ],
            (count_if(scores.band_label(published) == col("label")) / count("*")).alias(
                "same_label_share"
            ),
        )
    )


def running_label_counts(raw_messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each charted message with the cumulative label counts up to and including it, by arrival order."""
    labelled = checkpoint(
        chart_labels(raw_messages, lexicon).select(*ARRIVAL_ORDER_COLUMNS, "label")
    )
    indicators = {name: (col("label") == name).cast("long") for name in LABELS}
    return with_running_aggregates(
        labelled, ARRIVAL_ORDER_COLUMNS, F.sum, indicators
    ).select(*POSITION_COLUMNS, "label", *LABELS)
