"""Jobs that consume both posts and delete notices. Either may arrive first, with no bound on the delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tagtide.functions.statuses import distinct_hashtags
from tagtide.functions.times import HOUR, MINUTE, SECOND, micros_between
from tagtide.operators.joins import skew_safe_join
from tagtide.operators.posts import explode_hashtags
from tagtide.operators.ranking import keep_first, keep_last
from tagtide.sources.batch_tables import MergedTable, merge_by_sum
from tagtide.streaming.runner import Job, StreamSettings, for_each_batch
from tagtide.workspace import cached


def _union_post_events(deliveries: DataFrame, deletes: DataFrame) -> DataFrame:
    """Union deliveries and deletes, keyed by post `id`. Delete notices have a `deleted_at` and a null `delivery_id`."""
    return deliveries.unionByName(
        deletes.withColumnRenamed("status_id", "id"), allowMissingColumns=True
    )


class LiveHashtagCounts:
    """Counts live and deleted posts per hashtag. An edit or delete retracts the post's previous contribution."""

    def __init__(self, spark: SparkSession, folder: str):
        self.posts = MergedTable(
            spark,
            f"{folder}/posts",
            "id bigint, delivery_id bigint, hashtags array<string>, deleted_at timestamp",
            lambda df: keep_last(
                df, ["id"], "delivery_id", deleted_at=F.min("deleted_at")
            ),
            sorted_by=["id"],
        )
        self.counts = MergedTable(
            spark,
            f"{folder}/counts",
            "hashtag string, live_posts bigint, deleted_posts bigint",
            merge_by_sum("hashtag"),
        )

    def start(
        self, statuses: DataFrame, deletes: DataFrame, settings: StreamSettings
    ) -> Job:
        events = _union_post_events(
            statuses.select("id", "delivery_id", distinct_hashtags()), deletes
        )
        return for_each_batch(events, self._apply, [self.posts, self.counts], settings)

    def current(self) -> DataFrame:
        return self.counts.read()

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        with cached(self.posts.merge(events)) as changes:
            self.posts.commit(changes, batch_id)
            previous_posts = self.posts.lookup(
                changes.select("id"), through=batch_id - 1
            )
            updated_posts = self.posts.merge(changes.unionByName(previous_posts))
            self.counts.merge_in(
                self._counted(updated_posts, 1).union(
                    self._counted(previous_posts, -1)
                ),
                batch_id,
            )

    @staticmethod
    def _counted(posts: DataFrame, weight: int) -> DataFrame:
        is_live = col("deleted_at").isNull()
        return explode_hashtags(posts).select(
            "hashtag",
            when(is_live, weight).otherwise(0).alias("live_posts"),
            when(is_live, 0).otherwise(weight).alias("deleted_posts"),
        )


class QuickDeletes:
    """Flags posts with a delete notice between `early` microseconds before and `within` after their first delivery.

    A stream-stream join cannot select the first delivery or the earliest notice, so both sides
    are stored in narrow tables and each batch re-evaluates the post ids it contains.
    """

    def __init__(
        self, spark: SparkSession, folder: str, early: int = MINUTE, within: int = HOUR
    ):
        self._early, self._within = early, within
        self.posts = MergedTable(
            spark,
            f"{folder}/posts",
            "id bigint, delivery_id bigint, account_id bigint, received_at timestamp",
            lambda df: keep_first(df, ["id"], "delivery_id"),
            sorted_by=["id"],
        )
        self.notices = MergedTable(
            spark,
            f"{folder}/notices",
            "id bigint, deleted_at timestamp",
            DataFrame.distinct,
            sorted_by=["id"],
        )
        self.verdicts = MergedTable(
            spark,
            f"{folder}/verdicts",
            "id bigint, account_id bigint, received_at timestamp, deleted_at timestamp, judged_in bigint",
            lambda df: keep_last(df, ["id"], "judged_in"),
        )

    def start(
        self, statuses: DataFrame, deletes: DataFrame, settings: StreamSettings
    ) -> Job:
        events = _union_post_events(statuses.select(self.posts.schema.names), deletes)
        return for_each_batch(
            events, self._judge, [self.posts, self.notices, self.verdicts], settings
        )

    def current(self) -> DataFrame:
        seconds_alive = micros_between("received_at", "deleted_at") / SECOND
        flagged_posts = self.verdicts.read().filter(col("deleted_at").isNotNull())
        return flagged_posts.drop("judged_in").withColumn(
            "seconds_alive", seconds_alive
        )

    def _judge(self, events: DataFrame, batch_id: int) -> None:
        is_notice = col("delivery_id").isNull()
        is_quick_delete = micros_between("received_at", "deleted_at").between(
            -self._early, self._within
        )
        with cached(events):
            self.posts.merge_in(events.filter(~is_notice), batch_id)
            self.notices.merge_in(
                events.filter(is_notice).select("id", "deleted_at"), batch_id
            )
            notices = self.notices.lookup(
                events.select("id").distinct(), through=batch_id
            )
            with cached(notices.select("id").distinct()) as deleted_ids:
                posts = self.posts.lookup(deleted_ids, through=batch_id)
                results = (
                    skew_safe_join(notices, posts, ["id"], at_most=deleted_ids.count())
                    .groupBy("id", "account_id", "received_at")
                    .agg(
                        F.min(when(is_quick_delete, col("deleted_at"))).alias(
                            "deleted_at"
                        )
                    )
                )
                self.verdicts.commit(
                    results.withColumn("judged_in", lit(batch_id).cast("long")),
                    batch_id,
                )
