"""Maintain the current state of posts by merging batches of deliveries and delete events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tagtide.functions.statuses import tag_names
from tagtide.sources.batch_tables import MergedTable

# Each post has one state row, plus one row per delivery that only records the delivery id in `counted`.
# This deduplicates deliveries across loads and lets both row types be written in the same commit.
_SCHEMA = """
    id bigint,
    deleted boolean,
    version struct<
        delivery_id: bigint, created_at: timestamp, account_id: bigint, tags: array<string>, content: string>,
    first_received_at timestamp,
    counted bigint
"""


class PostStore:
    """Stores the latest version of every non-deleted post.

    Loads are idempotent and may overlap or arrive out of order. A deleted id is retained
    as a tombstone without content, so later deliveries cannot recreate the post.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.posts = MergedTable(spark, f"{base_path}/posts", _SCHEMA, _merge)

    def load(self, statuses: DataFrame, deletes: DataFrame) -> None:
        """Upsert posts and apply deletes in a single atomic merge."""
        version = struct(
            "delivery_id",
            "created_at",
            "account_id",
            tag_names().alias("tags"),
            "content",
        )
        upserts = statuses.select("id", lit(False), version, "received_at").toDF(
            *self.posts.schema.names[:-1]
        )
        tombstones = deletes.select(
            col("status_id").alias("id"), lit(True).alias("deleted")
        )
        deliveries = statuses.select("id", col("delivery_id").alias("counted"))
        changes = upserts.unionByName(tombstones, allowMissingColumns=True).unionByName(
            deliveries, allowMissingColumns=True
        )
        self.posts.merge_in(changes, self.posts.next_batch())

    def load_history(
        self, statuses: DataFrame, deletes: DataFrame, num_batches: int = 3
    ) -> None:
        """Load a backlog in `num_batches` equal arrival-time intervals, so a failure loses at most one batch of work."""
        arrival_times = statuses.select("received_at").union(
            deletes.select("deleted_at")
        )
        min_micros, max_micros = arrival_times.agg(
            unix_micros(F.min("received_at")), unix_micros(F.max("received_at"))
        ).first()
        if min_micros is None:
            return
        interval_micros = (max_micros - min_micros) // num_batches + 1
        for start in range(min_micros, max_micros + 1, interval_micros):
            bounds = timestamp_micros(lit(start)), timestamp_micros(
                lit(start + interval_micros - 1)
            )
            self.load(
                statuses.filter(col("received_at").between(*bounds)),
                deletes.filter(col("deleted_at").between(*bounds)),
            )

    def current(self) -> DataFrame:
        """Return each non-deleted post with its `deliveries` count and first delivery time."""
        df = self.posts.read()
        delivery_counts = (
            df.filter(col("counted").isNotNull())
            .groupBy("id")
            .agg(count("*").alias("deliveries"))
        )
        active_posts = df.filter(~col("deleted"))
        return active_posts.join(delivery_counts, "id").select(
            "id", "version.*", "deliveries", "first_received_at"
        )


def _merge(rows: DataFrame) -> DataFrame:
    is_state_row = col("counted").isNull()
    states = (
        rows.filter(is_state_row)
        .groupBy("id")
        .agg(
            bool_or("deleted").alias("deleted"),
            when(~bool_or("deleted"), max_by("version", "version.delivery_id")).alias(
                "version"
            ),
            F.min("first_received_at").alias("first_received_at"),
        )
    )
    return states.unionByName(
        rows.filter(~is_state_row).select("id", "counted").distinct(),
        allowMissingColumns=True,
    )
