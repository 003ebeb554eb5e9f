"""Reblog metrics by sentiment. Reblogs often have no text or hashtags, so they are joined to their original posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, size

from tagtide.functions.statuses import distinct_hashtags, has_tags, is_reblog
from tagtide.functions.times import SECOND, micros_between
from tagtide.operators.joins import skew_safe_join
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.posts import explode_hashtags, get_latest_posts
from tagtide.operators.running import exact_medians
from tagtide.operators.sentiment import score_content
from tagtide.workspace import scratch_table

_SENTIMENT_KEYS = ["hashtag", "label"]


def amplification_by_sentiment(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return counts of original posts, reblogs and rebloggers, and the median reblog delay, per hashtag and label.

    Reblogs of other reblogs or of posts missing from the feed are ignored.
    """
    scored = score_content(statuses, lexicon, wanted=~is_reblog() & has_tags())
    posts = scratch_table(
        get_latest_posts(
            scored, "created_at", "account_id", "label", "reblog", distinct_hashtags()
        )
    )
    originals = posts.filter(~is_reblog() & (size("hashtags") > 0))
    reblogs = posts.filter(col("reblog.id").isNotNull()).select(
        "reblog.id", "account_id", "created_at"
    )
    reblogged_posts = originals.join(reblogs.select("id").distinct(), "id").select(
        "id", "created_at", "label", "hashtags"
    )
    matched_reblogs = skew_safe_join(
        reblogs.withColumnRenamed("created_at", "shared_at"),
        explode_hashtags(reblogged_posts),
        ["id"],
    )
    delay = micros_between("created_at", "shared_at").alias("delay")
    matched_reblogs = scratch_table(
        matched_reblogs.select(*_SENTIMENT_KEYS, "id", "account_id", delay)
    )

    reblog_stats = matched_reblogs.groupBy(*_SENTIMENT_KEYS).agg(
        count_distinct("id").alias("shared_originals"),
        count("*").alias("reblogs"),
        count_distinct("account_id").alias("accounts"),
    )
    median = (col("median") / SECOND).alias("median_delay_seconds")
    return (
        explode_hashtags(originals)
        .groupBy(*_SENTIMENT_KEYS)
        .agg(count("*").alias("originals"))
        .join(reblog_stats, _SENTIMENT_KEYS, "left")
        .fillna(0)
        .join(
            exact_medians(matched_reblogs, _SENTIMENT_KEYS, "delay").select(
                *_SENTIMENT_KEYS, median
            ),
            _SENTIMENT_KEYS,
            "left",
        )
    )
