"""Account profiles and top accounts per hashtag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from tagtide.functions.scores import MEAN_DECIMALS, mean_of_units, polarity_units
from tagtide.functions.statuses import distinct_hashtags, is_reblog
from tagtide.functions.times import utc_day
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.posts import get_latest_posts, get_post_hashtags
from tagtide.operators.ranking import top_n_per_group
from tagtide.operators.sentiment import score_content


def build_account_profiles(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each account's latest names, activity counts, hashtag usage and mean polarity.

    Each post is counted once for its day and once per hashtag, so a single scan of the feed yields both aggregates.
    """
    posts = get_latest_posts(
        score_content(statuses, lexicon),
        "account_id",
        struct("account.acct", "account.display_name").alias("names"),
        is_reblog().alias("is_reblog"),
        utc_day("created_at").alias("day"),
        "polarity",
        distinct_hashtags(),
    )
    is_daily_row = col("hashtag").isNull()
    partial_aggregates = (
        posts.filter(col("account_id").isNotNull())
        .withColumn(
            "hashtag", explode(array_prepend("hashtags", lit(None).cast("string")))
        )
        .groupBy("account_id", "hashtag", when(is_daily_row, col("day")).alias("day"))
        .agg(
            F.max(when(is_daily_row, struct("delivery_id", "names"))).alias("latest"),
            count("*").alias("posts"),
            count_if("is_reblog").alias("reblogs"),
            F.sum(polarity_units(col("polarity"))).alias("units"),
            count("polarity").alias("scored"),
        )
    )

    def sum_daily(name: str) -> Column:
        return F.sum(when(is_daily_row, col(name)))

    return partial_aggregates.groupBy("account_id").agg(
        *[
            F.max("latest")["names"][name].alias(name)
            for name in ("acct", "display_name")
        ],
        sum_daily("posts").alias("posts"),
        sum_daily("reblogs").alias("reblogs"),
        count("day").alias("active_days"),
        count("hashtag").alias("hashtags"),
        min_by("hashtag", when(~is_daily_row, struct(-col("posts"), "hashtag"))).alias(
            "top_hashtag"
        ),
        F.round(
            mean_of_units(sum_daily("units"), sum_daily("scored")), MEAN_DECIMALS
        ).alias("mean_polarity"),
    )


def top_accounts(statuses: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top accounts by post count for each hashtag, with their `share` of its posts."""
    post_hashtags = get_post_hashtags(statuses, "account_id").filter(
        col("account_id").isNotNull()
    )
    counts = post_hashtags.groupBy("hashtag", "account_id").agg(
        count("*").alias("posts")
    )
    totals = counts.groupBy("hashtag").agg(F.sum("posts").alias("all_posts"))
    return (
        top_n_per_group(counts, ["hashtag"], [desc("posts"), "account_id"], limit)
        .join(totals, "hashtag")
        .select(
            "hashtag",
            "rank",
            "account_id",
            "posts",
            (col("posts") / col("all_posts")).alias("share"),
        )
    )
