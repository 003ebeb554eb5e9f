"""Queries for the hashtag and sentiment dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.statuses import DEFAULT_HASHTAG
from tagtide.functions.times import HOUR
from tagtide.operators import dashboard, moods
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import get_valid_processed_records
from tagtide.plans.trial import TrialRun
from tagtide.sources.tables import DataFolder
from tagtide.streaming.dashboards import LatestRows, SentimentChart, TopHashtags
from tagtide.streaming.end_to_end import HashtagPath, SentimentPath
from tagtide.workspace import new_scratch_path


def _read_processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_processed_records(
        DataFolder(spark, data_dir).read("processed_messages", spread=True)
    )


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags in the stored processed topic, using a single batch query."""
    return dashboard.top_hashtags(_read_processed_records(spark, data_dir)).select(
        "rank", "hashtag", "count"
    )


def top_hashtags_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent lowercased hashtags in the processed topic per hourly event-time window."""
    return dashboard.leading_per_window(
        dashboard.window_counts(_read_processed_records(spark, data_dir), HOUR, HOUR)
    )


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-insensitive hashtag counts with a display spelling for each hashtag."""
    return dashboard.case_insensitive_hashtag_counts(
        _read_processed_records(spark, data_dir)
    )


def latest_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest distinct posts in the processed topic, each with all its hashtags."""
    return dashboard.latest_posts(
        DataFolder(spark, data_dir).read("processed_messages")
    )


def running_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment chart's cumulative label counts after each message."""
    data = DataFolder(spark, data_dir)
    return moods.running_label_counts(
        data.read("raw_messages", spread=True), Lexicon(data.read("lexicon"))
    )


def dashboard_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire processed topic and return the dashboard's top ten hashtags."""
    trial = TrialRun(spark, "top-hashtags")
    view = TopHashtags(spark, trial.folder)
    view.start(
        DataFolder(spark, data_dir).stream("processed_messages", spread=True),
        trial.settings,
    ).wait()
    return view.current()


def dashboard_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire processed topic and return the dashboard's twenty latest records."""
    trial = TrialRun(spark, "latest-rows")
    view = LatestRows(spark, trial.folder)
    view.start(
        DataFolder(spark, data_dir).stream("processed_messages", spread=True),
        trial.settings,
    ).wait()
    return view.current()


def sentiment_distribution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire raw topic and return the chart's label counts and latest preview."""
    data = DataFolder(spark, data_dir)
    trial = TrialRun(spark, "sentiment-chart")
    chart = SentimentChart(spark, trial.folder)
    chart.start(
        data.stream("raw_messages", spread=True),
        Lexicon(data.read("lexicon")),
        trial.settings,
    ).wait()
    return chart.current()


def hashtag_dashboard_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the raw and processed topics and return the top ten hashtags."""
    pipeline = HashtagPath(spark, new_scratch_path(spark, "hashtag-path"))
    pipeline.start(
        DataFolder(spark, data_dir).stream("statuses", spread=True), drain=True
    ).wait()
    return pipeline.current()


def sentiment_dashboard_end_to_end(
    spark: SparkSession, data_dir: str, hashtag: str = DEFAULT_HASHTAG
) -> DataFrame:
    """Stream the tracked hashtag's posts through the raw topic and return the report and chart label counts."""
    data = DataFolder(spark, data_dir)
    pipeline = SentimentPath(spark, new_scratch_path(spark, "sentiment-path"))
    pipeline.start(
        data.stream("statuses"), Lexicon(data.read("lexicon")), hashtag, drain=True
    ).wait()
    return pipeline.current()
