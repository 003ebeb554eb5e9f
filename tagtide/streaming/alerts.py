"""Alerts on surges of negative posts for watchlisted hashtags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when

from tagtide.functions.statuses import distinct_hashtags
from tagtide.functions.times import utc_hour
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.posts import explode_hashtags
from tagtide.operators.ranking import top_n_per_group
from tagtide.operators.sentiment import score_content
from tagtide.operators.watchlist import Watchlist
from tagtide.sources.batch_tables import AppendTable, MergedTable, merge_by_sum
from tagtide.streaming.first_seen import for_each_deduplicated_batch
from tagtide.streaming.runner import Job, StreamSettings
from tagtide.workspace import cached, consume

_HOUR_KEY = ["hour", "hashtag"]


class NegativeSurges:
    """Appends one alert when a watchlisted hashtag reaches `threshold` negative posts in an hour.

    Late posts are always counted. `tallies` stores each hour's progress toward the threshold. Within a batch,
    only the first `threshold` posts per hashtag and hour can trigger an alert.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: int = 3):
        self._threshold = threshold
        self.alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            "hashtag string, window_start timestamp, trigger_id bigint, raised_at timestamp",
        )
        self.tallies = MergedTable(
            spark,
            f"{folder}/tallies",
            "hour bigint, hashtag string, count bigint",
            merge_by_sum(*_HOUR_KEY),
            ["hour"],
        )

    def start(
        self,
        statuses: DataFrame,
        lexicon: Lexicon,
        watchlist: Watchlist,
        settings: StreamSettings,
    ) -> Job:
        window_start = utc_hour("created_at").alias("window_start")
        deliveries = statuses.select(
            "id",
            "delivery_id",
            "received_at",
            window_start,
            distinct_hashtags(),
            "content",
        )
        # Deduplication must see every delivery, but only those that could trigger an alert need their content.
        may_alert = col("window_start").isNotNull() & watchlist.may_match(
            col("hashtags")
        )

        def process_batch(posts: DataFrame, batch_id: int) -> None:
            if watchlist.size == 0:
                # Force evaluation: Spark would otherwise detect that nothing can match and skip reading the batch.
                consume(posts)
            scored_df = score_content(posts.filter(col("content").isNotNull()), lexicon)
            self._raise_alerts(
                watchlist.keep(
                    explode_hashtags(scored_df.filter(col("label") == "negative"))
                ),
                batch_id,
            )

        pruned_df = deliveries.withColumn("content", when(may_alert, col("content")))
        return for_each_deduplicated_batch(
            pruned_df, process_batch, [self.alerts, self.tallies], settings
        )

    def current(self) -> DataFrame:
        return self.alerts.read()

    def _raise_alerts(self, negative_posts: DataFrame, batch_id: int) -> None:
        candidates = negative_posts.select(
            "hashtag",
            "window_start",
            unix_seconds("window_start").alias("hour"),
            "delivery_id",
            col("id").alias("trigger_id"),
            col("received_at").alias("raised_at"),
        )
        with cached(
            top_n_per_group(candidates, _HOUR_KEY, ["delivery_id"], self._threshold)
        ) as earliest_posts:
            batch_counts = earliest_posts.groupBy(*_HOUR_KEY).count()
            self.tallies.commit(batch_counts, batch_id)
            previous_counts = self.tallies.lookup(
                batch_counts.select(*_HOUR_KEY), through=batch_id - 1
            )
            running_count = coalesce("count", lit(0)) + col("rank")
            self.alerts.commit(
                earliest_posts.join(previous_counts, _HOUR_KEY, "left").filter(
                    running_count == self._threshold
                ),
                batch_id,
            )
