"""Jobs that publish the status feed to the raw topic.

A publisher reads the feed once. Each batch reports its `received`, `published` and `set_aside` counts in the
`deliveries` observed metrics, and `PublisherProgress` stores the same counts per hour.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tagtide import schemas
from tagtide.functions.statuses import DEFAULT_HASHTAG, has_hashtag, has_tags
from tagtide.functions.text import PUBLISHER_PREVIEW_LENGTH, clean_html, preview
from tagtide.functions.times import utc_hour
from tagtide.operators.messages import encode
from tagtide.operators.posts import join_post_details
from tagtide.operators.ranking import keep_last
from tagtide.operators.records import to_v1, to_v2
from tagtide.sources.batch_tables import MergedTable
from tagtide.sources.sinks import Sink
from tagtide.sources.topics import Topic
from tagtide.streaming.runner import Job, StreamSettings, for_each_batch
from tagtide.workspace import cached, checkpoint_with_count

_OUTCOMES = ("published", "passed_over", "set_aside")


class PublisherProgress:
    """Tracks delivery counts by outcome and the last published delivery for each hour of arrival."""

    def __init__(self, spark: SparkSession, folder: str):
        sums = {name: F.sum(name) for name in ("received", *_OUTCOMES)}
        self.hours = MergedTable(
            spark,
            f"{folder}/hours",
            """window_start timestamp, received bigint, published bigint, passed_over bigint, set_aside bigint,
               last_delivery_id bigint, last_author string, last_text string""",
            lambda df: keep_last(df, ["window_start"], "last_delivery_id", **sums),
        )

    def add(
        self, deliveries: DataFrame, batch_id: int, author: Column, text: Column
    ) -> None:
        """Count a batch by `outcome`, storing author and text only for each hour's last published delivery."""
        last_delivery_id = F.max(
            when(col("outcome") == "published", col("delivery_id"))
        ).alias("last_delivery_id")
        hourly_stats = deliveries.groupBy(
            utc_hour("received_at").alias("window_start")
        ).agg(*_outcome_counts(), last_delivery_id)
        hourly_stats, hour_count = checkpoint_with_count(hourly_stats)
        last_published_ids = hourly_stats.select(
            col("last_delivery_id").alias("delivery_id")
        )
        details = join_post_details(
            last_published_ids, hour_count, deliveries, "account", "content"
        )
        last_published_df = details.select("delivery_id", author, text).toDF(
            "last_delivery_id", "last_author", "last_text"
        )
        self.hours.commit(
            hourly_stats.join(last_published_df, "last_delivery_id", "left"), batch_id
        )

    def current(self) -> DataFrame:
        return self.hours.read()


@dataclass(frozen=True)
class _Publisher:
    """Publishes deliveries that match the `wanted` filter and have a null `fault` (rejection reason).

    `author` and `text` are the expressions recorded in `PublisherProgress`.
    """

    wanted: Column
    fault: Column
    to_messages: Callable[[DataFrame], DataFrame]
    author: Column
    text: Column

    def start(
        self,
        statuses: DataFrame,
        topic: Topic,
        set_aside: Sink,
        settings: StreamSettings,
        progress: PublisherProgress | None,
    ) -> Job:
        write_messages, write_rejected = (
            sink.batch_writer(statuses.sparkSession) for sink in (topic, set_aside)
        )
        outcome = col("outcome")

        def publish_batch(deliveries: DataFrame, batch_id: int) -> None:
            with cached(
                deliveries if progress else deliveries.filter(outcome != "passed_over")
            ) as batch_df:
                write_messages(
                    self.to_messages(batch_df.filter(outcome == "published")), batch_id
                )
                write_rejected(
                    batch_df.filter(outcome == "set_aside")
                    .drop("outcome")
                    .withColumn("reason", self.fault),
                    batch_id,
                )
                if progress:
                    progress.add(batch_df, batch_id, self.author, self.text)

        outcome_expr = (
            when(~self.wanted, "passed_over")
            .when(self.fault.isNull(), "published")
            .otherwise("set_aside")
        )
        classified_df = statuses.withColumns(
            {"outcome": outcome_expr, "content": when(self.wanted, col("content"))}
        )
        observed_df = classified_df.observe("deliveries", *_outcome_counts())
        tables = [progress.hours] if progress else []
        return for_each_batch(
            observed_df, publish_batch, tables, settings, sinks=[topic, set_aside]
        )


def publish_tracked(
    statuses: DataFrame,
    topic: Topic,
    set_aside: Sink,
    settings: StreamSettings,
    hashtag: str = DEFAULT_HASHTAG,
    progress: PublisherProgress | None = None,
) -> Job:
    """Publish every delivery with the hashtag as a gzipped v1 record, keyed by post id.

    Deliveries without an id cannot be keyed, so they go to the `set_aside` dead-letter sink without failing the job.
    """
    publisher = _Publisher(
        wanted=has_hashtag(hashtag),
        fault=when(col("id").isNull(), "no_id"),
        to_messages=lambda df: encode(
            to_v1(df, hashtag), schemas.V1_RECORD.names, key="id", keep_nulls=True
        ),
        author=col("account.acct"),
        text=preview(clean_html(col("content")), PUBLISHER_PREVIEW_LENGTH),
    )
    return publisher.start(
        statuses, replace(topic, compression="gzip"), set_aside, settings, progress
    )


def publish_tagged(
    statuses: DataFrame,
    topic: Topic,
    set_aside: Sink,
    settings: StreamSettings,
    progress: PublisherProgress | None = None,
) -> Job:
    """Publish tagged deliveries as unkeyed v2 records. Those missing `account` or `created_at` go to `set_aside`."""
    publisher = _Publisher(
        wanted=has_tags(),
        fault=when(col("account").isNull(), "no_account").when(
            col("created_at").isNull(), "no_created_at"
        ),
        to_messages=lambda df: encode(
            to_v2(df), schemas.V2_RECORD.names, keep_nulls=True
        ),
        author=col("account.username"),
        text=col("content"),
    )
    return publisher.start(statuses, topic, set_aside, settings, progress)


def _outcome_counts() -> list[Column]:
    return [
        count("*").alias("received"),
        *[count_if(col("outcome") == name).alias(name) for name in _OUTCOMES],
    ]
