"""Sketch-based approximate queries for cases where exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import sketches
from tagtide.operators.messages import get_valid_processed_records
from tagtide.operators.watchlist import Watchlist
from tagtide.sources.tables import DataFolder
from tagtide.workspace import new_scratch_path, write_table


def _read_processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_processed_records(
        DataFolder(spark, data_dir).read("processed_messages", spread=True)
    )


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags estimated to appear in at least 0.4% of processed records, using bounded memory."""
    return sketches.frequent_hashtags(_read_processed_records(spark, data_dir))


def approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of published polarity per hashtag."""
    return sketches.polarity_quantiles(_read_processed_records(spark, data_dir))


def approx_dashboard_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency from post creation to arrival in the processed topic."""
    return sketches.daily_latency(_read_processed_records(spark, data_dir))


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors and posts per hashtag without deduplicating the feed first."""
    return sketches.hashtag_reach(DataFolder(spark, data_dir).read("statuses"))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct authors per watchlist hashtag from stored daily sketches."""
    data = DataFolder(spark, data_dir)
    daily_sketches = sketches.build_daily_author_sketches(
        data.read("statuses"), Watchlist(data.read("watchlist"))
    )
    return sketches.rolling_reach(
        write_table(daily_sketches, new_scratch_path(spark, "daily-audiences"))
    )
