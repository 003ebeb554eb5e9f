"""Queries for post timelines, reblogs, edits and author activity."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.statuses import DEFAULT_HASHTAG
from tagtide.operators import accounts, edits, timelines
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.watchlist import Watchlist
from tagtide.sources.tables import DataFolder


def recent_by_hashtag(
    spark: SparkSession, data_dir: str, hashtag: str = DEFAULT_HASHTAG
) -> DataFrame:
    """Return the forty most recent posts with the given hashtag."""
    return timelines.get_recent_posts(
        DataFolder(spark, data_dir).read("statuses"), hashtag
    )


def watchlist_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forty most recent posts for each watchlist hashtag."""
    data = DataFolder(spark, data_dir)
    return timelines.build_watchlist_timelines(
        data.read("statuses"), Watchlist(data.read("watchlist"))
    )


def most_reblogged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten posts reblogged by the most accounts each day."""
    return timelines.get_most_reblogged_posts(
        DataFolder(spark, data_dir).read("statuses")
    )


def post_edit_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts where an edit changed the polarity or hashtags, causing streaming and batch results to diverge."""
    data = DataFolder(spark, data_dir)
    return edits.edit_effects(
        data.read("statuses", spread=True), Lexicon(data.read("lexicon"))
    )


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity, hashtags and sentiment."""
    data = DataFolder(spark, data_dir)
    return accounts.build_account_profiles(
        data.read("statuses", spread=True), Lexicon(data.read("lexicon"))
    )


def top_accounts_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active authors per hashtag, to reveal trends inflated by a single account."""
    return accounts.top_accounts(DataFolder(spark, data_dir).read("statuses"))
