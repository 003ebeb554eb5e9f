"""Queries that run the streaming jobs linking the feed, raw topic and processed topic, then read back their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.functions.statuses import DEFAULT_HASHTAG
from tagtide.functions.text import join_with_commas
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import decode, with_parsed_record
from tagtide.plans.trial import TrialRun
from tagtide.sources.tables import DataFolder
from tagtide.streaming import processors, publishers
from tagtide.streaming.runner import Job


def _with_csv_column(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, join_with_commas(name)).withColumnRenamed(
        name, f"{name}_csv"
    )


def _read_published_records(
    spark: SparkSession, trial: TrialRun, schema: StructType
) -> DataFrame:
    return with_parsed_record(trial.topic.read(spark), schema).select(
        col("msg_origin")[0].alias("delivery_id"), "record.*"
    )


def publish_tracked_hashtag(
    spark: SparkSession, data_dir: str, hashtag: str = DEFAULT_HASHTAG
) -> DataFrame:
    """Publish a cleaned, keyed v1 record for each delivery with the tracked hashtag."""
    trial = TrialRun(spark, "tracked")
    statuses = DataFolder(spark, data_dir).stream("statuses")
    publishers.publish_tracked(
        statuses, trial.topic, trial.sink, trial.settings, hashtag
    ).wait()
    return _with_csv_column(
        _read_published_records(spark, trial, schemas.V1_RECORD), "tags"
    )


def publish_tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a v2 record for each delivery that has tags, an author and a timestamp."""
    trial = TrialRun(spark, "tagged")
    statuses = DataFolder(spark, data_dir).stream("statuses", spread=True)
    publishers.publish_tagged(statuses, trial.topic, trial.sink, trial.settings).wait()
    return _with_csv_column(
        _read_published_records(spark, trial, schemas.V2_RECORD), "hashtags"
    )


def publisher_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, published, skipped and quarantined deliveries per publisher and hour."""
    data = DataFolder(spark, data_dir)
    jobs = Job()
    reports = {}
    for name, publish in (
        ("tracked", publishers.publish_tracked),
        ("tagged", publishers.publish_tagged),
    ):
        trial = TrialRun(spark, name)
        reports[name] = publishers.PublisherProgress(spark, f"{trial.folder}/report")
        jobs += publish(
            data.stream("statuses"),
            trial.topic,
            trial.sink,
            trial.settings,
            progress=reports[name],
        )
    jobs.wait()
    tracked, tagged = (
        report.current().select(lit(name).alias("publisher"), "*")
        for name, report in reports.items()
    )
    return tracked.union(tagged)


def explode_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw v2 post into one processed record per hashtag."""
    trial = TrialRun(spark, "exploded")
    raw_messages = DataFolder(spark, data_dir).stream("raw_messages", spread=True)
    processors.explode_hashtags(raw_messages, trial.topic, trial.settings).wait()
    records = decode(trial.topic.read(spark), schemas.PROCESSED_RECORD)
    return _with_csv_column(records.select(processors.PLAIN_FIELDS), "hashtags")


def score_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw v2 post into one processed record per hashtag, including the post's polarity."""
    data = DataFolder(spark, data_dir)
    trial = TrialRun(spark, "scored")
    raw_messages = data.stream("raw_messages", spread=True)
    processors.score_hashtags(
        raw_messages, Lexicon(data.read("lexicon")), trial.topic, trial.settings
    ).wait()
    return decode(trial.topic.read(spark), schemas.PROCESSED_RECORD).select(
        processors.SCORED_FIELDS
    )


def lowercase_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw v2 post into one row per lowercased hashtag."""
    trial = TrialRun(spark, "lowercased")
    raw_messages = DataFolder(spark, data_dir).stream("raw_messages", spread=True)
    processors.lowercase_hashtags(raw_messages, trial.sink, trial.settings).wait()
    return _with_csv_column(
        trial.sink.read(spark, f"{schemas.V2_RECORD.toDDL()}, hashtag string"),
        "hashtags",
    )


def sentiment_report_stream(
    spark: SparkSession, data_dir: str, scorer: str = "main"
) -> DataFrame:
    """Replay the raw topic from the start and report the author, preview and sentiment of each v1 record."""
    data = DataFolder(spark, data_dir)
    trial = TrialRun(spark, "report")
    raw_messages = data.stream("raw_messages", spread=True)
    processors.report_sentiment(
        raw_messages, Lexicon(data.read("lexicon")), trial.sink, trial.settings, scorer
    ).wait()
    return trial.sink.read(
        spark,
        """msg_partition bigint, msg_offset bigint, account_acct string, preview string,
           polarity double, subjectivity double, label string""",
    )


def fallback_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment report with the fallback scorer: compound score as polarity, neutral share as subjectivity."""
    return sentiment_report_stream(spark, data_dir, "fallback")
