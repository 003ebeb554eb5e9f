"""Post listings for display: hashtag timelines, most reblogged posts and previews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    max_by,
)

from tagtide.functions.statuses import DEFAULT_HASHTAG, has_hashtag
from tagtide.functions.text import DASHBOARD_PREVIEW_LENGTH, display_text, preview
from tagtide.functions.times import utc_day
from tagtide.operators.joins import broadcast_if_small
from tagtide.operators.posts import (
    get_latest_posts,
    get_post_hashtags,
    join_post_details,
)
from tagtide.operators.ranking import top_n_overall, top_n_per_group
from tagtide.operators.watchlist import Watchlist
from tagtide.workspace import checkpoint_with_count

TIMELINE_LENGTH = 40


def _newest_first() -> list[Column]:
    return [desc_nulls_last("created_at"), desc("id")]


def get_recent_posts(
    statuses: DataFrame, hashtag: str = DEFAULT_HASHTAG, limit: int = TIMELINE_LENGTH
) -> DataFrame:
    """Return the most recent posts whose latest version has the hashtag (case-insensitive).

    Posts are selected from a narrow projection, then their few delivery IDs are pushed down to the content scan.
    """
    delivery_ids = (
        find_latest_deliveries_with_hashtag(statuses, hashtag)
        .limit(limit)
        .toArrow()["delivery_id"]
        .to_pylist()
    )
    recent_posts = statuses.filter(col("delivery_id").isin(delivery_ids))
    return top_n_overall(recent_posts, _newest_first(), limit).select(
        "rank", "id", "created_at", "content"
    )


def find_latest_deliveries_with_hashtag(statuses: DataFrame, hashtag: str) -> DataFrame:
    """Return the latest `delivery_id` of each post that currently has the hashtag, newest post first.

    Only posts that ever had the hashtag are compared with their other deliveries, reading just the ID columns.
    """
    latest_delivery_id = F.max("delivery_id").alias("delivery_id")
    created_at = max_by("created_at", "delivery_id").alias("created_at")
    candidates = (
        statuses.filter(has_hashtag(hashtag))
        .groupBy("id")
        .agg(latest_delivery_id, created_at)
    )
    candidates, candidate_count = checkpoint_with_count(
        candidates.withColumnRenamed("delivery_id", "carried_in")
    )
    return (
        statuses.select("id", "delivery_id")
        .join(broadcast_if_small(candidates, candidate_count), "id")
        .groupBy("id", "carried_in", "created_at")
        .agg(latest_delivery_id)
        .filter(col("delivery_id") == col("carried_in"))
        .orderBy(*_newest_first())
    )


def build_watchlist_timelines(
    statuses: DataFrame, watchlist: Watchlist, limit: int = TIMELINE_LENGTH
) -> DataFrame:
    """Return the most recent posts for each watchlist hashtag."""
    recent_posts = top_n_per_group(
        watchlist.keep(get_post_hashtags(statuses, "created_at")),
        ["hashtag"],
        _newest_first(),
        limit,
    )
    return join_post_details(
        recent_posts, limit * watchlist.size, statuses, "account.acct", "content"
    ).select("hashtag", "rank", "id", "created_at", "acct", "content")


def get_most_reblogged_posts(statuses: DataFrame, limit: int = 10) -> DataFrame:
    """Return the posts reblogged by the most accounts per UTC day. The original posts need not be in the feed."""
    reblogs = get_latest_posts(
        statuses,
        "created_at",
        "account_id",
        col("reblog.id").alias("original_id"),
        "reblog.acct",
    ).dropna(subset=["created_at", "original_id"])
    reblog_counts = reblogs.groupBy(
        utc_day("created_at").alias("day"), "original_id"
    ).agg(
        F.min("acct").alias("original_acct"),
        count_distinct("account_id").alias("accounts"),
        count("*").alias("reblogs"),
    )
    top_posts = top_n_per_group(
        reblog_counts,
        ["day"],
        [desc("accounts"), desc("reblogs"), "original_id"],
        limit,
    )
    return top_posts.select(
        "day", "rank", "original_id", "original_acct", "accounts", "reblogs"
    )


def build_previews(statuses: DataFrame) -> DataFrame:
    """Build the short dashboard `preview` for each post."""
    text_preview = preview(display_text(col("content")), DASHBOARD_PREVIEW_LENGTH)
    return get_latest_posts(statuses, text_preview.alias("preview")).select(
        "id", "preview"
    )
