"""Sentiment aggregations by time, attribute and hashtag."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import amplification, hashtag_moods, moods
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import get_valid_processed_records
from tagtide.operators.watchlist import Watchlist
from tagtide.plans.trial import TrialRun
from tagtide.sources.tables import DataFolder
from tagtide.streaming.alerts import NegativeSurges


def _read_statuses_and_lexicon(data: DataFolder) -> tuple[DataFrame, Lexicon]:
    return data.read("statuses", spread=True), Lexicon(data.read("lexicon"))


def sentiment_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly label counts and mean polarity for the entire feed."""
    return moods.hourly_sentiment(
        *_read_statuses_and_lexicon(DataFolder(spark, data_dir))
    )


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by language, reblog flag and content warning, with all subtotals."""
    return moods.sentiment_breakdown(
        *_read_statuses_and_lexicon(DataFolder(spark, data_dir))
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lexicon coverage per language."""
    return moods.lexicon_coverage(
        *_read_statuses_and_lexicon(DataFolder(spark, data_dir))
    )


def label_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the three labelling rules on the same posts."""
    return moods.label_agreement(
        *_read_statuses_and_lexicon(DataFolder(spark, data_dir))
    )


def published_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift between the polarities in the processed topic and those computed from the lexicon."""
    data = DataFolder(spark, data_dir)
    records = get_valid_processed_records(data.read("processed_messages", spread=True))
    return moods.score_drift(records, Lexicon(data.read("lexicon")))


def hashtag_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, label counts and summary score statistics per hashtag."""
    return hashtag_moods.sentiment_profiles(
        *_read_statuses_and_lexicon(DataFolder(spark, data_dir))
    )


def hashtag_sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a hashtag's sentiment deviates from the preceding week's baseline."""
    return hashtag_moods.sentiment_shifts(
        *_read_statuses_and_lexicon(DataFolder(spark, data_dir))
    )


def extreme_posts_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative posts per watchlist hashtag."""
    data = DataFolder(spark, data_dir)
    return hashtag_moods.extreme_posts(
        *_read_statuses_and_lexicon(data), Watchlist(data.read("watchlist"))
    )


def leading_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words that contribute most to each watchlist hashtag's sentiment."""
    data = DataFolder(spark, data_dir)
    return hashtag_moods.top_sentiment_words(
        *_read_statuses_and_lexicon(data), Watchlist(data.read("watchlist"))
    )


def sentiment_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure reblog reach and speed per hashtag and sentiment label."""
    return amplification.amplification_by_sentiment(
        *_read_statuses_and_lexicon(DataFolder(spark, data_dir))
    )


def tracked_hashtag_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume and sentiment per tracked hashtag from the raw topic's v1 records."""
    data = DataFolder(spark, data_dir)
    return hashtag_moods.tracked_daily_report(
        data.read("raw_messages", spread=True), Lexicon(data.read("lexicon"))
    )


def negative_surge_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each watchlist hashtag and hour that reaches three negative posts."""
    data = DataFolder(spark, data_dir)
    trial = TrialRun(spark, "surges")
    alerts = NegativeSurges(spark, trial.folder)
    lexicon = Lexicon(data.read("lexicon"))
    watchlist = Watchlist(data.read("watchlist"))
    alerts.start(data.feed_in_order(), lexicon, watchlist, trial.settings).wait()
    return alerts.current()
