"""Stream deduplication by key, with no limit on how late a duplicate can arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    lit,
    raise_error,
    unix_millis,
    when,
)

from tagtide.operators.ranking import keep_first
from tagtide.sources.batch_tables import AppendTable, BatchHandler
from tagtide.streaming.runner import Job, StreamSettings, for_each_batch

# Larger than any epoch timestamp in milliseconds.
_BATCH_TIME_BASE = 10**14
_OUT_OF_ORDER_MESSAGE = "A batch has an earlier delivery than one that was already passed on. Run order-feed first. The id is "


def for_each_deduplicated_batch(
    df: DataFrame,
    handler: BatchHandler,
    tables: Sequence[AppendTable],
    settings: StreamSettings,
    key: str = "id",
    order: str = "delivery_id",
) -> Job:
    """Like `for_each_batch`, but `handler` receives only the first row per key (by default, a post's first delivery).

    Rows may be unordered within a batch. If a key's first row arrives in a later batch than another of its rows,
    the job fails rather than keep an incorrect result. Use `intake.OrderedFeed` to order a feed across batches.

    `dropDuplicates` would keep an arbitrary row from the batch and shuffle all duplicates of a key to one task.
    Instead, the state store holds a running count per key: a key is new if its batch count equals that total.
    """
    # Break ties on `order` by batch timestamp, so the row from the earlier batch ranks first.
    rank = col(order).cast("long").cast(
        "decimal(19, 0)"
    ) * _BATCH_TIME_BASE + unix_millis(current_timestamp())
    ranked_df = df.withColumn("_rank", rank)
    state_df = ranked_df.groupBy(key).agg(
        count("*").alias("_ever"), F.min("_rank").alias("_least_ever")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregations = {
            "_ever": F.max("_ever"),
            "_least_ever": F.max("_least_ever"),
            "_now": count(order),
        }
        is_new = col("_now") == col("_ever")
        out_of_order_error = raise_error(
            concat(lit(_OUT_OF_ORDER_MESSAGE), col(key).cast("string"))
        )
        should_emit = (
            when(is_new, True)
            .when(col("_rank") == col("_least_ever"), out_of_order_error)
            .otherwise(False)
        )
        handler(
            keep_first(batch_df, [key], order, **aggregations)
            .filter(should_emit)
            .select(df.columns),
            batch_id,
        )

    return for_each_batch(
        ranked_df.unionByName(state_df, allowMissingColumns=True),
        process_batch,
        tables,
        settings,
        "update",
    )
