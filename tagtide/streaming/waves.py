"""Sessionization of hashtag activity into sessions ("waves") separated by inactivity gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from tagtide.functions.statuses import distinct_hashtags
from tagtide.functions.times import MINUTE, floor_time, micros_between
from tagtide.operators.joins import checkpoint_with_size, skew_safe_join
from tagtide.operators.posts import explode_hashtags, filter_dated_posts
from tagtide.operators.ranking import keep_last
from tagtide.sources.batch_tables import MergedTable
from tagtide.streaming.first_seen import for_each_deduplicated_batch
from tagtide.streaming.runner import Job, StreamSettings
from tagtide.workspace import checkpoint

_SESSION_KEY = ["wave", "hashtag"]


class HashtagWaves:
    """Maintains sessions per hashtag. A post extends or merges the sessions within `gap` of it, however late it arrives.

    Spark's session windows would send all of a hashtag's posts to one task and cannot count distinct authors exactly.
    Instead, time is bucketed into slots of length `gap`, so a slot never spans two sessions. `slots` maps slots to
    sessions, `waves` holds session totals, and `authors` tracks the authors already counted. A session's ID (`wave`)
    is one of the slots it covered when it was created.

    Each batch reads only the sessions adjacent to its posts and increments their totals, so a long-running session
    costs no more than a new one. Sessions merge into the largest one, and only the others' rows are rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = 30 * MINUTE):
        self._gap = gap
        self.slots = MergedTable(
            spark,
            f"{folder}/slots",
            "slot bigint, hashtag string, wave bigint, written_in bigint",
            lambda df: keep_last(df, ["slot", "hashtag"], "written_in"),
            sorted_by=["slot"],
        )
        self.waves = MergedTable(
            spark,
            f"{folder}/waves",
            """wave bigint, hashtag string, wave_start timestamp, wave_end timestamp,
               posts bigint, accounts bigint, written_in bigint""",
            lambda df: keep_last(df, _SESSION_KEY, "written_in"),
            sorted_by=["wave"],
        )
        self.authors = MergedTable(
            spark,
            f"{folder}/authors",
            "wave bigint, hashtag string, account_id bigint",
            lambda df: df,
            sorted_by=["wave", "account_id"],
        )

    def start(self, statuses: DataFrame, settings: StreamSettings) -> Job:
        posts = statuses.select(
            "id", "delivery_id", "created_at", "account_id", distinct_hashtags()
        )
        return for_each_deduplicated_batch(
            posts, self._add, [self.slots, self.waves, self.authors], settings
        )

    def current(self) -> DataFrame:
        return (
            self.waves.read()
            .filter(col("posts").isNotNull())
            .drop("wave", "written_in")
        )

    def _add(self, posts: DataFrame, batch_id: int) -> None:
        """Process a batch of previously unseen posts. Each of their slots starts as a separate session."""
        activity = checkpoint(
            explode_hashtags(filter_dated_posts(posts))
            .withColumns(
                {
                    "wave_start": col("created_at"),
                    "wave_end": col("created_at"),
                    "posts": lit(1),
                }
            )
            .groupBy(self._slot_of("created_at").alias("wave"), "hashtag", "account_id")
            .agg(*_session_aggregates())
        )
        segments, segments_size = checkpoint_with_size(
            self._pieces(activity, through=batch_id - 1)
        )
        new_authors = checkpoint(
            self._new_authors(activity, segments, segments_size, through=batch_id - 1)
        )
        batch_id_col = lit(batch_id).cast("long").alias("written_in")
        self.authors.commit(new_authors, batch_id)
        self.slots.commit(
            self._moved_slots(segments).select("*", batch_id_col), batch_id
        )
        self.waves.commit(
            _merge_sessions(segments, new_authors).select("*", batch_id_col), batch_id
        )

    def _slot_of(self, timestamp_col: str) -> Column:
        return unix_micros(floor_time(timestamp_col, self._gap))

    def _pieces(self, activity: DataFrame, through: int) -> DataFrame:
        """Return the batch's slots and the adjacent `stored` sessions, each with its target session ID in `into`."""
        batch_slots = activity.groupBy(*_SESSION_KEY).agg(*_session_aggregates())
        slot_range = sequence(
            col("wave") - self._gap, col("wave") + self._gap, lit(self._gap)
        )
        adjacent_slots = self.slots.lookup(
            batch_slots.select(explode(slot_range).alias("slot"), "hashtag"), through
        )
        stored_sessions = self.waves.lookup(
            adjacent_slots.select(*_SESSION_KEY), through
        ).drop("written_in")

        # These windows process only one row per batch slot and one per adjacent stored session.
        running_window = Window.partitionBy("hashtag").orderBy("wave_start", "stored")
        previous_end = F.max("wave_end").over(
            running_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = micros_between(previous_end, "wave_start") <= self._gap
        target_id = max_by("wave", struct("stored", "posts", "wave")).over(
            Window.partitionBy("hashtag", "opened_at")
        )
        return (
            batch_slots.unionByName(stored_sessions, allowMissingColumns=True)
            .withColumn("stored", col("accounts").isNotNull())
            .withColumn(
                "opened_at", when(is_within_gap, None).otherwise(col("wave_start"))
            )
            .withColumn("opened_at", F.max("opened_at").over(running_window))
            .withColumn("into", target_id)
            .withColumn("stays", col("stored") & (col("wave") == col("into")))
        )

    def _new_authors(
        self, activity: DataFrame, segments: DataFrame, segments_size: int, through: int
    ) -> DataFrame:
        """Return authors from the batch and from absorbed sessions who are not yet in their target session."""
        source_segments = segments.filter(~col("stays"))
        stored_authors = self.authors.lookup(
            source_segments.filter("stored").select(*_SESSION_KEY), through
        )
        authors = (
            activity.filter(col("account_id").isNotNull())
            .select(stored_authors.columns)
            .union(stored_authors)
        )
        session_mapping = source_segments.select(*_SESSION_KEY, "into").distinct()
        mapped_authors = skew_safe_join(
            authors, session_mapping, _SESSION_KEY, at_most=segments_size
        )
        candidates = mapped_authors.select(
            col("into").alias("wave"), "hashtag", "account_id"
        ).distinct()
        return candidates.join(
            self.authors.lookup(candidates, through), candidates.columns, "anti"
        )

    def _moved_slots(self, segments: DataFrame) -> DataFrame:
        slot_range = sequence(
            self._slot_of("wave_start"), self._slot_of("wave_end"), lit(self._gap)
        )
        reassigned_slots = segments.filter(~col("stays")).select(
            explode(slot_range), "hashtag", "into"
        )
        return reassigned_slots.toDF("slot", "hashtag", "wave").distinct()


def _session_aggregates() -> list[Column]:
    return [
        F.min("wave_start").alias("wave_start"),
        F.max("wave_end").alias("wave_end"),
        F.sum("posts").alias("posts"),
    ]


def _merge_sessions(segments: DataFrame, new_authors: DataFrame) -> DataFrame:
    """Return updated totals for the target sessions, plus a tombstone for each stored session merged into another."""
    existing_account_count = when(col("stays"), col("accounts")).otherwise(0)
    totals = (
        segments.withColumns({"wave": col("into"), "accounts": existing_account_count})
        .unionByName(
            new_authors.withColumn("accounts", lit(1)), allowMissingColumns=True
        )
        .groupBy(*_SESSION_KEY)
        .agg(*_session_aggregates(), F.sum("accounts").alias("accounts"))
    )
    tombstones = segments.filter(col("stored") & ~col("stays")).select(*_SESSION_KEY)
    return totals.unionByName(tombstones, allowMissingColumns=True)
