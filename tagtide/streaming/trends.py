"""Streaming hashtag trends, each with a different strategy for late-arriving posts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tagtide.functions.statuses import distinct_hashtags
from tagtide.functions.times import DAY, HOUR, floor_time, micros_between, utc_hour
from tagtide.operators.dashboard import window_counts
from tagtide.operators.messages import get_valid_processed_records
from tagtide.operators.posts import explode_hashtags, filter_dated_posts
from tagtide.sources.batch_tables import (
    AppendTable,
    MergedTable,
    SnapshotTable,
    merge_by_sum,
)
from tagtide.streaming.first_seen import for_each_deduplicated_batch
from tagtide.streaming.runner import Job, StreamSettings, for_each_batch
from tagtide.workspace import cached


class SlidingTrend:
    """Processed record counts per hashtag in one-hour windows that slide every 15 minutes.

    Late records are always counted, so windows never close. Counts are therefore merged directly
    into the table; a state store would have to retain a second copy of them indefinitely.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.counts = MergedTable(
            spark,
            f"{folder}/counts",
            "window_start timestamp, hashtag string, count bigint",
            merge_by_sum("window_start", "hashtag"),
        )

    def start(self, processed_messages: DataFrame, settings: StreamSettings) -> Job:
        records = get_valid_processed_records(processed_messages).select(
            "hashtag", "timestamp"
        )
        return for_each_batch(records, self._count, [self.counts], settings)

    def current(self) -> DataFrame:
        return self.counts.read()

    def _count(self, records: DataFrame, batch_id: int) -> None:
        self.counts.commit(window_counts(records), batch_id)


class HourlyTrend:
    """Post counts per hashtag and event-time hour. Posts received over `grace` after the hour ends are counted as late.

    Late and undated posts are also written to `side_output`. Unlike a watermark, the lateness check uses only
    the post's own timestamps, so results do not depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, grace: int = HOUR):
        self._grace = grace
        self.counts = MergedTable(
            spark,
            f"{folder}/counts",
            "window_start timestamp, hashtag string, posts bigint, late_posts bigint",
            merge_by_sum("window_start", "hashtag"),
        )
        self.side_output = AppendTable(
            spark,
            f"{folder}/side_output",
            """id bigint, delivery_id bigint, received_at timestamp, created_at timestamp,
               hashtags array<string>, reason string""",
        )

    def start(self, statuses: DataFrame, settings: StreamSettings) -> Job:
        is_late = (
            micros_between(utc_hour("created_at"), "received_at") > HOUR + self._grace
        )
        reason = when(col("created_at").isNull(), "undated").when(is_late, "late")
        posts = statuses.select(
            "id",
            "delivery_id",
            "received_at",
            "created_at",
            distinct_hashtags(),
            reason.alias("reason"),
        )
        return for_each_deduplicated_batch(
            posts, self._count, [self.counts, self.side_output], settings
        )

    def current(self) -> DataFrame:
        return self.counts.read()

    def _count(self, posts: DataFrame, batch_id: int) -> None:
        is_on_time = col("reason").isNull()
        with cached(posts):
            counts = (
                explode_hashtags(filter_dated_posts(posts))
                .groupBy(utc_hour("created_at").alias("window_start"), "hashtag")
                .agg(
                    count_if(is_on_time).alias("posts"),
                    count_if(~is_on_time).alias("late_posts"),
                )
            )
            self.counts.commit(counts, batch_id)
            self.side_output.commit(posts.filter(~is_on_time), batch_id)


class ClosedHours:
    """Post counts per hashtag and event-time hour, finalized once event time advances `wait` past the end of the hour.

    A post counts once for each hashtag in any of its versions. If an earlier batch closed its window, it is written to
    `late` and counted separately, so the sum of `posts` and `late_posts` does not depend on batch boundaries.
    Use `operators.offsets.count_late_deliveries` to choose `wait`, the watermark delay. No state store is used: rows
    are deduplicated against `uses`, from which each batch reads only its own hours and IDs.

    Event time is capped at arrival time. Otherwise a single future timestamp could close all upcoming windows.
    """

    def __init__(self, spark: SparkSession, folder: str, wait: int = 6 * HOUR):
        self._wait = wait
        self.uses = MergedTable(
            spark,
            f"{folder}/uses",
            "hour bigint, id bigint, hashtag string",
            lambda df: df,
            ["hour", "id"],
        )
        self.counts = MergedTable(
            spark,
            f"{folder}/counts",
            "window_start timestamp, hashtag string, posts bigint, late_posts bigint",
            merge_by_sum("window_start", "hashtag"),
        )
        self.late = AppendTable(
            spark, f"{folder}/late", "window_start timestamp, hashtag string, id bigint"
        )
        self.clock = SnapshotTable(
            spark,
            f"{folder}/clock",
            "closed_to bigint",
            lambda df: df.agg(F.max("closed_to").alias("closed_to")),
        )

    def start(self, statuses: DataFrame, settings: StreamSettings) -> Job:
        event_time = least("created_at", "received_at")
        hour = unix_micros(utc_hour(event_time))
        watermark = unix_micros(event_time) - self._wait
        posts = filter_dated_posts(statuses).select(
            "id", hour.alias("hour"), watermark.alias("closed_to"), distinct_hashtags()
        )
        return for_each_batch(
            posts,
            self._count,
            [self.uses, self.counts, self.late, self.clock],
            settings,
        )

    def current(self) -> DataFrame:
        """Return the hourly counts, with `is_open` marking windows whose `posts` count can still increase."""
        batch_id = self.clock.next_batch() - 1
        return self.counts.read(batch_id).withColumn("is_open", self._is_open(batch_id))

    def _is_open(self, as_of_batch_id: int) -> Column:
        watermark = self.clock.read(as_of_batch_id).agg(F.max("closed_to")).scalar()
        return coalesce(unix_micros("window_start") + HOUR > watermark, lit(True))

    def _count(self, posts: DataFrame, batch_id: int) -> None:
        with cached(posts):
            uses = explode_hashtags(posts).select(self.uses.schema.names).distinct()
            new_uses = uses.join(
                self.uses.lookup(uses, through=batch_id - 1), uses.columns, "anti"
            )
            new_uses = new_uses.withColumn("window_start", timestamp_micros("hour"))
            with cached(
                new_uses.withColumn("is_late", ~self._is_open(batch_id - 1))
            ) as new_uses:
                aggregates = count_if(~col("is_late")).alias("posts"), count_if(
                    "is_late"
                ).alias("late_posts")
                self.uses.commit(new_uses, batch_id)
                self.late.commit(new_uses.filter("is_late"), batch_id)
                self.counts.commit(
                    new_uses.groupBy("window_start", "hashtag").agg(*aggregates),
                    batch_id,
                )
            self.clock.merge_in(posts, batch_id)


class HashtagHeat:
    """Exponentially decayed post counts per hashtag, where a post's weight halves every `half_life`.

    Each hashtag's score (`heat`) is stored as of its own latest post, so a batch writes only the hashtags it contains.
    Posts without hashtags also advance the reference time, so they are tracked under a null hashtag.
    """

    def __init__(self, spark: SparkSession, folder: str, half_life: int = DAY):
        self._half_life = half_life
        self.scores = MergedTable(
            spark,
            f"{folder}/scores",
            "hashtag string, posts bigint, heat double, as_of timestamp",
            self._merge,
        )

    def start(self, statuses: DataFrame, settings: StreamSettings) -> Job:
        posts = statuses.select("id", "delivery_id", "created_at", distinct_hashtags())
        return for_each_deduplicated_batch(posts, self._add, [self.scores], settings)

    def current(self) -> DataFrame:
        """Return each hashtag's score, decayed to the time of the latest post overall."""
        scores = self.scores.read()
        return (
            scores.withColumn("now", scores.agg(F.max("as_of")).scalar())
            .filter(col("hashtag").isNotNull())
            .select(
                "hashtag",
                "posts",
                self._heat_at("now").alias("heat"),
                col("now").alias("as_of"),
            )
        )

    def _weight(self, event_time: Column | str, reference_time: Column | str) -> Column:
        return F.pow(0.5, micros_between(event_time, reference_time) / self._half_life)

    def _heat_at(self, reference_time: str) -> Column:
        # Capping at the post count only guards against floating-point error.
        return least(col("heat") * self._weight("as_of", reference_time), col("posts"))

    def _add(self, posts: DataFrame, batch_id: int) -> None:
        # Compute weights relative to the start of each post's own period first, to avoid overflow.
        decayed_count = F.sum(self._weight("created_at", "period")) * self._weight(
            "period", F.max("created_at")
        )
        period_scores = (
            explode_hashtags(filter_dated_posts(posts), keep_untagged=True)
            .withColumn("period", floor_time("created_at", self._half_life))
            .groupBy("hashtag", "period")
            .agg(
                count("*").alias("posts"),
                decayed_count.alias("heat"),
                F.max("created_at").alias("as_of"),
            )
        )
        self.scores.merge_in(period_scores, batch_id)

    def _merge(self, scores: DataFrame) -> DataFrame:
        return (
            scores.withColumn("now", F.max("as_of").over(Window.partitionBy("hashtag")))
            .groupBy("hashtag")
            .agg(
                F.sum("posts").alias("posts"),
                F.sum(self._heat_at("now")).alias("heat"),
                F.max("now").alias("as_of"),
            )
        )
