"""Backfill sentiment scores for processed records that were published without a polarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import POSITION_COLUMNS, get_valid_processed_records
from tagtide.operators.sentiment import score_content
from tagtide.sources.batch_tables import AppendTable


class SentimentBackfill:
    """Stores processed `records`, filling missing polarities from the lexicon and flagging them as `backfilled`."""

    def __init__(self, spark: SparkSession, base_path: str):
        schema = StructType([*schemas.ARCHIVED_RECORD]).add("backfilled", "boolean")
        self.records = AppendTable(spark, f"{base_path}/records", schema)

    def run(self, processed_messages: DataFrame, lexicon: Lexicon) -> None:
        """Append records that are not yet in the table. Existing records are not rescored."""
        new_messages = processed_messages.join(
            self.records.read(), list(POSITION_COLUMNS), "anti"
        )
        records = get_valid_processed_records(new_messages).withColumn(
            "backfilled", col("sentiment_polarity").isNull()
        )
        scored = score_content(records, lexicon, wanted=col("backfilled"))
        filled = scored.withColumn(
            "sentiment_polarity", coalesce("sentiment_polarity", "polarity")
        )
        self.records.commit(filled, self.records.next_batch())

    def current(self) -> DataFrame:
        return self.records.read()
