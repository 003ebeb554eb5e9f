"""Sentiment estimation for rare hashtags by propagating polarity over the co-occurrence graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, size, sort_array

from tagtide.functions.scores import MEAN_DECIMALS, mean_of_units, polarity_units
from tagtide.functions.statuses import distinct_hashtags
from tagtide.operators.joins import SkewedRows, checkpoint_with_size
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.posts import explode_hashtags, get_latest_posts
from tagtide.operators.sentiment import score_content
from tagtide.workspace import checkpoint


def smoothed_polarity(
    statuses: DataFrame,
    lexicon: Lexicon,
    iterations: int = 10,
    prior_weight: float = 5.0,
) -> DataFrame:
    """Return each hashtag's mean polarity, both raw and iteratively smoothed towards the mean of its neighbours.

    Neighbours are weighted by co-occurrence count, and their mean counts as `prior_weight` additional posts.
    Pairs are never materialized: within a post, a hashtag's neighbour sum is the post's total minus its own value.
    """
    hashtag_sets = checkpoint(
        get_latest_posts(
            score_content(statuses, lexicon), distinct_hashtags(), "polarity"
        )
        .groupBy(sort_array("hashtags").alias("hashtags"))
        .agg(
            F.min("id").alias("set_id"),
            count("*").alias("shared"),
            F.sum(polarity_units(col("polarity"))).alias("units"),
        )
    )
    raw_scores, scores_size = checkpoint_with_size(
        explode_hashtags(hashtag_sets)
        .groupBy("hashtag")
        .agg(
            F.sum("shared").alias("posts"),
            mean_of_units(F.sum("units"), F.sum("shared")).alias("own"),
        )
    )
    sized_sets = hashtag_sets.select(
        "set_id", "hashtags", "shared", (size("hashtags") - 1).alias("others")
    )
    members = SkewedRows(
        explode_hashtags(sized_sets.filter(col("others") > 0)), ["hashtag"]
    )

    neighbour_mean = F.sum(col("shared") * col("others_total")) / F.sum(
        col("shared") * col("others")
    )
    smoothed_score = (col("posts") * col("own") + prior_weight * neighbour_mean) / (
        col("posts") + prior_weight
    )
    neighbour_sum = F.sum("value").over(Window.partitionBy("set_id")) - col("value")
    scores = raw_scores.withColumn("value", col("own"))
    for _ in range(iterations):
        scores = checkpoint(
            members.join(scores, scores_size)
            .withColumn("others_total", neighbour_sum)
            .groupBy("hashtag", "posts", "own")
            .agg(smoothed_score.alias("value"))
        )
    return raw_scores.join(scores.select("hashtag", "value"), "hashtag", "left").select(
        "hashtag",
        "posts",
        F.round("own", MEAN_DECIMALS).alias("own_polarity"),
        F.round(coalesce("value", "own"), MEAN_DECIMALS).alias("smoothed_polarity"),
    )
