"""Ingestion jobs that validate input, store valid records and track rejected ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, octet_length, when
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.functions.times import utc_day
from tagtide.operators.feed import (
    LANDED,
    parse_deletes,
    parse_updates,
    filter_update_lines,
)
from tagtide.operators.messages import (
    validate_processed_messages,
    validate_raw_messages,
)
from tagtide.sources.batch_tables import (
    AppendTable,
    SnapshotTable,
    write_batch_if_absent,
    merge_by_sum,
)
from tagtide.sources.daily_tables import DailyTable
from tagtide.sources.tables import write_in_delivery_order
from tagtide.streaming.first_seen import for_each_deduplicated_batch
from tagtide.streaming.runner import Job, StreamSettings, for_each_batch
from tagtide.workspace import cached


class StatusLanding:
    """Parses landed feed lines into `statuses` and writes invalid lines to `quarantine`.

    Lines are deduplicated by `line_id`, which becomes the status's `delivery_id`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.statuses = AppendTable(spark, f"{folder}/statuses", schemas.STATUS)
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "line_id bigint, received_at timestamp, payload string, reason string",
        )

    def start(self, feed_lines: DataFrame, settings: StreamSettings) -> Job:
        tables = [self.statuses, self.quarantine]
        return for_each_deduplicated_batch(
            filter_update_lines(feed_lines),
            self._land,
            tables,
            settings,
            key="line_id",
            order="received_at",
        )

    def current(self) -> DataFrame:
        return self.statuses.read()

    def _land(self, lines: DataFrame, batch_id: int) -> None:
        is_valid = col("outcome") == LANDED
        with cached(
            parse_updates(lines).withColumn("payload", when(~is_valid, col("payload")))
        ) as parsed_df:
            self.statuses.commit(parsed_df.filter(is_valid), batch_id)
            self.quarantine.commit(
                parsed_df.filter(~is_valid).withColumnRenamed("outcome", "reason"),
                batch_id,
            )


class DeleteLanding:
    """Parses delete notices from landed feed lines into `notices`, deduplicated by `line_id`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.notices = AppendTable(
            spark,
            f"{folder}/notices",
            "line_id bigint, status_id bigint, deleted_at timestamp",
        )

    def start(self, feed_lines: DataFrame, settings: StreamSettings) -> Job:
        notices = parse_deletes(feed_lines)
        return for_each_deduplicated_batch(
            notices,
            self.notices.commit,
            [self.notices],
            settings,
            key="line_id",
            order="deleted_at",
        )

    def current(self) -> DataFrame:
        return self.notices.read()


class OrderedFeed:
    """Copies the feed into `statuses` so that streams read its files in delivery order at any batch size.

    Jobs that depend on a post's first delivery can then process a backlog of unordered files in bounded batches.
    This job sorts only within each of its own batches, so it should receive all available files in one batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.statuses = AppendTable(spark, f"{folder}/statuses", schemas.STATUS)

    def start(self, statuses: DataFrame, settings: StreamSettings) -> Job:
        return for_each_batch(statuses, self._sort, [self.statuses], settings)

    def current(self) -> DataFrame:
        return self.statuses.read()

    def _sort(self, statuses: DataFrame, batch_id: int) -> None:
        write_batch_if_absent(
            statuses, batch_id, self.statuses.path, write_in_delivery_order
        )


class FirstDeliveries:
    """Appends each post to `posts` once, dropping the duplicates that the feed replays after reconnects."""

    def __init__(self, spark: SparkSession, folder: str):
        post_schema = schemas.select_fields(
            schemas.STATUS,
            "id",
            "delivery_id",
            "received_at",
            "created_at",
            "account_id",
            "content",
        )
        self.posts = AppendTable(spark, f"{folder}/posts", post_schema)

    def start(self, statuses: DataFrame, settings: StreamSettings) -> Job:
        return for_each_deduplicated_batch(
            statuses.select(self.posts.schema.names),
            self.posts.commit,
            [self.posts],
            settings,
        )

    def current(self) -> DataFrame:
        return self.posts.read()


class RawQuarantine:
    """Splits the raw topic into `clean` (a file topic) and `quarantine` (original bytes plus a rejection reason)."""

    def __init__(self, spark: SparkSession, folder: str):
        quarantine_schema = StructType([*schemas.MESSAGE]).add("reason", "string")
        self.clean = AppendTable(spark, f"{folder}/clean", schemas.MESSAGE)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", quarantine_schema)

    def start(self, raw_messages: DataFrame, settings: StreamSettings) -> Job:
        return for_each_batch(
            validate_raw_messages(raw_messages),
            self._split,
            [self.clean, self.quarantine],
            settings,
        )

    def current(self) -> DataFrame:
        """Return the number of quarantined messages per reason."""
        return (
            self.quarantine.read().groupBy("reason").agg(count("*").alias("messages"))
        )

    def _split(self, messages: DataFrame, batch_id: int) -> None:
        with cached(messages):
            self.clean.commit(messages.filter(col("reason").isNull()), batch_id)
            self.quarantine.commit(messages.filter(col("reason").isNotNull()), batch_id)


class RecordArchive:
    """Archives valid processed records by day in `records` and counts `rejected` messages per topic partition.

    The stream compacts the archive after every `compact_every` batches.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 3_600):
        self._compact_every = compact_every
        self.records = DailyTable(
            spark, f"{folder}/records", schemas.ARCHIVED_RECORD, "msg_time"
        )
        self.rejected = SnapshotTable(
            spark,
            f"{folder}/rejected",
            "msg_partition bigint, count bigint",
            merge_by_sum("msg_partition"),
        )

    def start(self, processed_messages: DataFrame, settings: StreamSettings) -> Job:
        return for_each_batch(
            processed_messages, self.load, [self.records, self.rejected], settings
        )

    def load(self, processed_messages: DataFrame, batch_id: int) -> None:
        """Load messages under the zero-based `batch_id`. Idempotent: replaying a batch adds nothing."""
        with cached(validate_processed_messages(processed_messages)) as validated_df:
            self.records.commit(validated_df.filter("is_valid"), batch_id)
            if batch_id >= self.rejected.next_batch():
                self.rejected.commit(
                    validated_df.filter(~col("is_valid"))
                    .groupBy("msg_partition")
                    .count(),
                    batch_id,
                )
        if (batch_id + 1) % self._compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Compact the archive's small files into a few files per day."""
        self.records.compact()

    def current(self) -> DataFrame:
        return self.records.read()

    def inventory(self) -> DataFrame:
        """Return archive statistics per day and topic partition."""
        return (
            self.current()
            .groupBy(utc_day("msg_time").alias("day"), "msg_partition")
            .agg(
                count("*").alias("records"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                count_distinct("hashtag").alias("hashtags"),
                count("sentiment_polarity").alias("scored"),
                F.sum(octet_length("content")).alias("content_bytes"),
            )
        )
