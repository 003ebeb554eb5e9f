"""Payload parsing, data quality and consumer offset queries for the raw and processed topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, lit, octet_length

from tagtide import schemas
from tagtide.functions.text import join_with_commas
from tagtide.loads.catch_up import CatchUp
from tagtide.operators import messages
from tagtide.operators.messages import POSITION_COLUMNS
from tagtide.operators.offsets import daily_lag, find_offset_gaps
from tagtide.plans.trial import TrialRun
from tagtide.sources.tables import DataFolder
from tagtide.streaming.intake import RawQuarantine
from tagtide.workspace import new_scratch_path


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message as a v2 post. All post fields are null for messages that are not v2 posts."""
    posts = messages.decode(
        DataFolder(spark, data_dir).read("raw_messages", spread=True), schemas.V2_RECORD
    )
    return posts.select(
        *POSITION_COLUMNS,
        "user",
        "content",
        array_size("hashtags").alias("n_hashtags"),
        join_with_commas("hashtags").alias("hashtags_csv"),
        "timestamp",
    )


def unify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw v1 and v2 messages to a common post schema with a parsed event time."""
    posts = messages.with_unified_post(
        DataFolder(spark, data_dir).read("raw_messages", spread=True)
    )
    return posts.select(
        *POSITION_COLUMNS,
        "payload",
        "user",
        "content",
        join_with_commas("hashtags").alias("hashtags_csv"),
        "posted_at",
    )


def payload_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count v1, v2 and unusable messages per raw topic partition, along with how many fail validation."""
    return messages.payload_mix(
        DataFolder(spark, data_dir).read("raw_messages", spread=True)
    )


def quarantine_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarantine job and return the invalid raw messages with their rejection reasons."""
    trial = TrialRun(spark, "quarantine")
    quarantine_job = RawQuarantine(spark, trial.folder)
    quarantine_job.start(
        DataFolder(spark, data_dir).stream("raw_messages", spread=True), trial.settings
    ).wait()
    value_bytes = coalesce(octet_length("msg_value"), lit(0)).cast("long")
    return quarantine_job.quarantine.read().select(
        *POSITION_COLUMNS, "reason", value_bytes.alias("value_bytes")
    )


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the raw and processed topics."""
    data = DataFolder(spark, data_dir)
    raw_gaps, processed_gaps = (
        find_offset_gaps(data.read(f"{topic}_messages")).select(
            lit(topic).alias("topic"), "*"
        )
        for topic in ("raw", "processed")
    )
    return raw_gaps.unionByName(processed_gaps)


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each raw topic consumer from its committed offsets and report consumed and lost messages."""
    data = DataFolder(spark, data_dir)
    return CatchUp(spark, new_scratch_path(spark, "catch-up")).run(
        data.read("raw_messages"), data.read("offset_commits")
    )


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's daily lag per raw topic partition."""
    data = DataFolder(spark, data_dir)
    return daily_lag(data.read("raw_messages"), data.read("offset_commits"))
