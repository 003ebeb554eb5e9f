"""Per-hashtag sentiment metrics, and the posts and words that contribute to them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tagtide import schemas
from tagtide.functions import scores
from tagtide.functions.scores import (
    LABELS,
    MEAN_DECIMALS,
    mean_of_units,
    polarity_units,
)
from tagtide.functions.statuses import distinct_hashtags, is_reblog
from tagtide.functions.times import parse_record_time, utc_day
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import arrival_order, decode
from tagtide.operators.posts import (
    filter_dated_posts,
    get_post_hashtags,
    join_post_details,
)
from tagtide.operators.ranking import keep_last, top_n_per_group
from tagtide.operators.sentiment import score_content, with_sentiment_scores
from tagtide.operators.trends import preceding_days_window
from tagtide.operators.watchlist import Watchlist


def sentiment_profiles(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the post count, label counts, mean scores and exact median polarity per hashtag.

    The median is computed from a histogram. Polarity has six decimal places, so each window partition
    holds at most two million rows, regardless of the hashtag's volume.
    """
    histogram = (
        get_post_hashtags(score_content(statuses, lexicon), "polarity", "subjectivity")
        .groupBy("hashtag", "polarity")
        .agg(
            count("*").alias("n"),
            F.sum(polarity_units(col("subjectivity"))).alias("subjectivity_units"),
        )
    )
    hashtag_window = Window.partitionBy("hashtag")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("n").over(hashtag_window.orderBy("polarity")),
            "total": F.sum("n").over(hashtag_window),
        }
    )
    n = col("n")
    units = polarity_units(col("polarity"))
    label = scores.band_label(col("polarity"))
    lower_median = F.min(when(2 * col("so_far") >= col("total"), units))
    upper_median = F.min(when(2 * col("so_far") > col("total"), units))
    return cumulative.groupBy("hashtag").agg(
        F.sum(n).alias("posts"),
        *[F.sum(when(label == name, n).otherwise(0)).alias(name) for name in LABELS],
        F.round(mean_of_units(F.sum(units * n), F.sum(n)), MEAN_DECIMALS).alias(
            "mean_polarity"
        ),
        mean_of_units(lower_median + upper_median, lit(2)).alias("median_polarity"),
        F.round(
            mean_of_units(F.sum("subjectivity_units"), F.sum(n)), MEAN_DECIMALS
        ).alias("mean_subjectivity"),
    )


def sentiment_shifts(
    statuses: DataFrame,
    lexicon: Lexicon,
    baseline_days: int = 7,
    min_posts: int = 3,
    min_shift: float = 0.2,
) -> DataFrame:
    """Find days when a hashtag's mean polarity differs from its trailing baseline by at least `min_shift`."""
    baseline_window = preceding_days_window(baseline_days)
    daily = (
        filter_dated_posts(
            get_post_hashtags(
                score_content(statuses, lexicon), "created_at", "polarity"
            )
        )
        .groupBy("hashtag", utc_day("created_at").alias("day"))
        .agg(
            count("*").alias("posts"),
            F.sum(polarity_units(col("polarity"))).alias("units"),
        )
        .withColumns(
            {
                "baseline_posts": F.sum("posts").over(baseline_window),
                "baseline_units": F.sum("units").over(baseline_window),
            }
        )
        .filter((col("posts") >= min_posts) & (col("baseline_posts") >= min_posts))
    )
    mean = mean_of_units(col("units"), col("posts"))
    baseline = mean_of_units(col("baseline_units"), col("baseline_posts"))
    return daily.select(
        "day",
        "hashtag",
        "posts",
        F.round(mean, MEAN_DECIMALS).alias("mean_polarity"),
        "baseline_posts",
        F.round(baseline, MEAN_DECIMALS).alias("baseline_polarity"),
        scores.round_half_up(mean - baseline, MEAN_DECIMALS).alias("shift"),
    ).filter(F.abs("shift") >= min_shift)


def extreme_posts(
    statuses: DataFrame, lexicon: Lexicon, watchlist: Watchlist, limit: int = 5
) -> DataFrame:
    """Return the most positive and most negative original posts for each watchlist hashtag."""
    # Skip scoring for ineligible posts. They are labelled neutral and filtered out below.
    scored = score_content(
        statuses,
        lexicon,
        wanted=~is_reblog() & watchlist.may_match(distinct_hashtags()),
    )
    candidates = watchlist.keep(
        get_post_hashtags(scored, "polarity", "label").filter(col("label") != "neutral")
    )
    top_posts = top_n_per_group(
        candidates, ["hashtag", "label"], [F.abs("polarity").desc(), desc("id")], limit
    )
    return join_post_details(
        top_posts, 2 * limit * watchlist.size, statuses, "content"
    ).select("hashtag", "label", "rank", "id", "polarity", "content")


def top_sentiment_words(
    statuses: DataFrame, lexicon: Lexicon, watchlist: Watchlist, limit: int = 10
) -> DataFrame:
    """Return the top lexicon words for each watchlist hashtag, ranked by absolute total score."""
    scored = score_content(
        statuses, lexicon, wanted=watchlist.may_match(distinct_hashtags())
    )
    word_scores = transform(
        "reading.matches",
        lambda match: struct(
            match["w"].alias("word"), scores.match_score(match).alias("score")
        ),
    )
    # Decimal sums are exact, so ties between words do not depend on task completion order.
    total_score = F.round(
        F.sum(col("score").cast("decimal(14,12)")), scores.POLARITY_DECIMALS
    ).cast("double")
    word_totals = (
        watchlist.keep(get_post_hashtags(scored, word_scores.alias("words")))
        .select("hashtag", inline("words"))
        .groupBy("hashtag", "word")
        .agg(count("*").alias("uses"), total_score.alias("total_score"))
        .filter(col("total_score") != 0)
    )
    top_words = top_n_per_group(
        word_totals, ["hashtag"], [F.abs("total_score").desc(), "word"], limit
    )
    return top_words.select("hashtag", "rank", "word", "uses", "total_score")


def tracked_daily_report(raw_messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute daily volume and sentiment per tracked hashtag, using the latest v1 record of each of its posts."""
    keys = ["id", "hashtag_tracked"]
    schema = schemas.select_fields(
        schemas.V1_RECORD, *keys, "created_at", "account_acct", "content_text"
    )
    versions = with_sentiment_scores(
        decode(raw_messages, schema).dropna(subset=keys), col("content_text"), lexicon
    ).select(
        *keys,
        arrival_order().alias("arrival"),
        utc_day(parse_record_time(col("created_at"))).alias("day"),
        "account_acct",
        "polarity",
        "label",
    )
    return (
        keep_last(versions, keys, "arrival")
        .filter(col("day").isNotNull())
        .groupBy("hashtag_tracked", "day")
        .agg(
            count("*").alias("posts"),
            count_distinct("account_acct").alias("accounts"),
            *scores.label_counts(col("label")),
            scores.mean_score(col("polarity")).alias("mean_polarity"),
        )
    )
