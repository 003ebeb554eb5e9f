"""Resume a topic's consumer groups from their committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, greatest
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.functions.times import add_micros
from tagtide.operators.offsets import (
    READER_KEYS,
    catch_up_report,
    get_pending_messages,
    get_start_offsets,
)
from tagtide.sources.batch_tables import AppendTable

_STARTS_SCHEMA = "reader_group string, msg_partition bigint, start_offset bigint"
_RUNS_SCHEMA = f"{_STARTS_SCHEMA}, end_offset bigint, messages bigint, lost bigint, committed_at timestamp"


class CatchUp:
    """Writes each consumer group's unread messages to `outputs` and records its new offsets in `runs`.

    Start offsets are persisted to `starts` first, so a partially failed run is retried from the same offsets.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        # Output is partitioned as `reader=<name>`. Paths cannot represent every string, so rows also store the name.
        output_schema = (
            StructType([*schemas.MESSAGE])
            .add("reader_group", "string")
            .add("reader", "string")
        )
        self.starts = AppendTable(spark, f"{base_path}/starts", _STARTS_SCHEMA)
        self.outputs = AppendTable(
            spark, f"{base_path}/outputs", output_schema, partition_by=["reader"]
        )
        self.runs = AppendTable(spark, f"{base_path}/runs", _RUNS_SCHEMA)

    def run(self, messages: DataFrame, commits: DataFrame) -> DataFrame:
        """Resume from the consumers' `commits` and those of previous runs, and report delivered and lost messages."""
        batch_id = self.runs.next_batch()
        all_commits = commits.unionByName(self.commits())
        self.starts.commit(get_start_offsets(messages, all_commits), batch_id)
        start_offsets = self.starts.read_batches(batch_id)
        self.outputs.commit(
            get_pending_messages(messages, start_offsets).withColumn(
                "reader", col("reader_group")
            ),
            batch_id,
        )

        # The new commits must have the latest timestamp, even if a consumer's clock is ahead.
        committed_at = greatest(
            current_timestamp(),
            all_commits.agg(add_micros(F.max("committed_at"), 1)).scalar(),
        )
        self.runs.commit(
            catch_up_report(
                start_offsets, self.outputs.read_batches(batch_id)
            ).withColumn("committed_at", committed_at),
            batch_id,
        )
        return self.runs.read_batches(batch_id).drop("committed_at")

    def commits(self) -> DataFrame:
        """Return the offsets committed by previous runs as `schemas.OFFSET_COMMIT` rows."""
        return self.runs.read().select(
            *READER_KEYS, col("end_offset").alias("next_offset"), "committed_at"
        )
