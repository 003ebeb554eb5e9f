"""Queries that run the ingestion, archive and upsert jobs and return their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size

from tagtide.functions.statuses import is_reblog, tag_names
from tagtide.functions.text import join_with_commas
from tagtide.loads.backfill import SentimentBackfill
from tagtide.loads.post_store import PostStore
from tagtide.operators.feed import LANDED
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import POSITION_COLUMNS
from tagtide.plans.trial import TrialRun
from tagtide.sources.tables import DataFolder
from tagtide.streaming.deletes import LiveHashtagCounts, QuickDeletes
from tagtide.streaming.intake import (
    DeleteLanding,
    FirstDeliveries,
    RecordArchive,
    StatusLanding,
)
from tagtide.streaming.serving import HashtagSentiment, KeyedRecords
from tagtide.workspace import new_scratch_path


def land_feed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's update lines and return the parsed status or quarantine reason for each."""
    trial = TrialRun(spark, "landing")
    ingestion = StatusLanding(spark, trial.folder)
    ingestion.start(
        DataFolder(spark, data_dir).stream("feed_lines"), trial.settings
    ).wait()
    landed_df = ingestion.current().select(
        col("delivery_id").alias("line_id"),
        lit(LANDED).alias("outcome"),
        "id",
        "created_at",
        "language",
        "account.acct",
        is_reblog().alias("reblog"),
        "sensitive",
        size(tag_names()).alias("n_tags"),
        "content",
    )
    quarantined_df = ingestion.quarantine.read().select(
        "line_id", col("reason").alias("outcome")
    )
    return landed_df.unionByName(quarantined_df, allowMissingColumns=True)


def land_feed_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's delete notices and return them in the format that downstream jobs consume."""
    trial = TrialRun(spark, "delete-landing")
    ingestion = DeleteLanding(spark, trial.folder)
    ingestion.start(
        DataFolder(spark, data_dir).stream("feed_lines"), trial.settings
    ).wait()
    return ingestion.current()


def dedupe_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first delivery of each post."""
    trial = TrialRun(spark, "first-deliveries")
    deduplicator = FirstDeliveries(spark, trial.folder)
    deduplicator.start(
        DataFolder(spark, data_dir).feed_in_order(), trial.settings
    ).wait()
    return deduplicator.current()


def archive_processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all valid processed records and return the archive."""
    trial = TrialRun(spark, "archive")
    archive = RecordArchive(spark, trial.folder)
    archive.start(
        DataFolder(spark, data_dir).stream("processed_messages", spread=True),
        trial.settings,
    ).wait()
    return archive.current()


def compact_archive(spark: SparkSession, data_dir: str, loads: int = 4) -> DataFrame:
    """Return the archive's inventory by day and partition after several loads with periodic and final compaction."""
    messages_df = DataFolder(spark, data_dir).read("processed_messages")
    archive = RecordArchive(spark, new_scratch_path(spark, "archive"), compact_every=2)
    for batch_id in range(loads):
        archive.load(
            messages_df.filter(pmod(F.hash(*POSITION_COLUMNS), lit(loads)) == batch_id),
            batch_id,
        )
    archive.compact()
    return archive.inventory()


def backfill_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each processed record's polarity, backfilling records that were published without one."""
    data = DataFolder(spark, data_dir)
    backfill = SentimentBackfill(spark, new_scratch_path(spark, "backfill"))
    backfill.run(
        data.read("processed_messages", spread=True), Lexicon(data.read("lexicon"))
    )
    return backfill.current().select(
        *POSITION_COLUMNS, "hashtag", "sentiment_polarity", "backfilled"
    )


def upsert_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw topic's v1 records and return the latest record for each key."""
    trial = TrialRun(spark, "keyed-records")
    table = KeyedRecords(spark, trial.folder)
    table.start(
        DataFolder(spark, data_dir).stream("raw_messages"), trial.settings
    ).wait()
    records_df = table.current().withColumn("tags_csv", join_with_commas("tags"))
    return records_df.select(
        "record_key",
        "versions",
        "msg_time",
        "account_acct",
        "lang",
        "tags_csv",
        "content_text",
    )


def hashtag_sentiment_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of volume and published sentiment per hashtag."""
    trial = TrialRun(spark, "hashtag-sentiment")
    table = HashtagSentiment(spark, trial.folder)
    table.start(
        DataFolder(spark, data_dir).stream("processed_messages", spread=True),
        trial.settings,
    ).wait()
    return table.current()


def merge_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries and delete notices in several incremental loads and return the remaining posts."""
    data = DataFolder(spark, data_dir)
    store = PostStore(spark, new_scratch_path(spark, "post-store"))
    store.load_history(data.read("statuses"), data.read("status_deletes"))
    return (
        store.current()
        .withColumn("tags", size("tags"))
        .withColumnRenamed("tags", "n_tags")
    )


def live_hashtag_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live and deleted posts per hashtag, accounting for edits and delete notices."""
    data = DataFolder(spark, data_dir)
    trial = TrialRun(spark, "live-counts")
    counts = LiveHashtagCounts(spark, trial.folder)
    counts.start(
        data.stream("statuses"), data.stream("status_deletes"), trial.settings
    ).wait()
    return counts.current()


def quick_deletes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that were deleted within an hour of arrival."""
    data = DataFolder(spark, data_dir)
    trial = TrialRun(spark, "quick-deletes")
    quick_deletes = QuickDeletes(spark, trial.folder)
    quick_deletes.start(
        data.stream("statuses"), data.stream("status_deletes"), trial.settings
    ).wait()
    return quick_deletes.current()
