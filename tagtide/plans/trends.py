"""Batch and streaming queries for hashtag and post trends."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import trends
from tagtide.operators.offsets import count_late_deliveries
from tagtide.plans.trial import TrialRun
from tagtide.sources.tables import DataFolder
from tagtide.streaming.trends import ClosedHours, HashtagHeat, HourlyTrend, SlidingTrend
from tagtide.streaming.waves import HashtagWaves


def hashtag_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and authors per hashtag and hour of creation."""
    return trends.hourly_hashtag_counts(DataFolder(spark, data_dir).read("statuses"))


def top_hashtags_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags with their rank and count on the previous day."""
    return trends.daily_top_hashtags(DataFolder(spark, data_dir).read("statuses"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a hashtag's usage spikes relative to the previous week."""
    return trends.find_trending_hashtags(DataFolder(spark, data_dir).read("statuses"))


def hashtag_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's trend slope over the last two weeks and forecast the next day's post count."""
    return trends.forecast_hashtag_counts(DataFolder(spark, data_dir).read("statuses"))


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each hashtag first appeared, peaked and was last used."""
    return trends.lifecycles(DataFolder(spark, data_dir).read("statuses"))


def hashtag_audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning authors per hashtag and week."""
    return trends.audience_growth(DataFolder(spark, data_dir).read("statuses"))


def post_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly post counts with a trailing one-day moving average."""
    return trends.hourly_volume(DataFolder(spark, data_dir).read("statuses"))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late deliveries that a streaming trend would miss for each of five watermark delays."""
    return count_late_deliveries(DataFolder(spark, data_dir).read("statuses"))


def hashtag_trend_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed records per hashtag in one-hour windows that slide every fifteen minutes."""
    trial = TrialRun(spark, "sliding-trend")
    trend = SlidingTrend(spark, trial.folder)
    trend.start(
        DataFolder(spark, data_dir).stream("processed_messages", spread=True),
        trial.settings,
    ).wait()
    return trend.current()


def hashtag_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly post counts per hashtag, counting posts over an hour late separately."""
    trial = TrialRun(spark, "hourly-trend")
    trend = HourlyTrend(spark, trial.folder)
    trend.start(DataFolder(spark, data_dir).feed_in_order(), trial.settings).wait()
    return trend.current()


def hashtag_closed_hours_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize hourly post counts per hashtag after six hours, flagging open windows and separating late posts."""
    trial = TrialRun(spark, "closed-hours")
    hourly_counts = ClosedHours(spark, trial.folder)
    hourly_counts.start(
        DataFolder(spark, data_dir).feed_in_order(), trial.settings
    ).wait()
    return hourly_counts.current()


def hashtag_heat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially decayed hashtag counts with a one-day half-life."""
    trial = TrialRun(spark, "heat")
    decayed_counts = HashtagHeat(spark, trial.folder)
    decayed_counts.start(
        DataFolder(spark, data_dir).feed_in_order(), trial.settings
    ).wait()
    return decayed_counts.current()


def hashtag_waves_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each hashtag's posts, starting a new session after more than 30 minutes of inactivity."""
    trial = TrialRun(spark, "waves")
    sessions = HashtagWaves(spark, trial.folder)
    sessions.start(DataFolder(spark, data_dir).feed_in_order(), trial.settings).wait()
    return sessions.current()
