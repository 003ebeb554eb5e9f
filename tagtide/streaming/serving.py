"""Keyed serving tables maintained by upserting each micro-batch from a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, lower, struct
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.functions.scores import MEAN_DECIMALS, NEUTRAL_BAND, round_half_up
from tagtide.operators.messages import (
    ARRIVAL_ORDER_COLUMNS,
    get_valid_processed_records,
    decode_utf8,
    with_parsed_record,
)
from tagtide.operators.ranking import keep_last
from tagtide.sources.batch_tables import MergedTable
from tagtide.streaming.runner import Job, StreamSettings, for_each_batch


class KeyedRecords:
    """The latest v1 record per key of the raw topic, by arrival order, with the key's version count in `versions`."""

    def __init__(self, spark: SparkSession, folder: str):
        key_fields = StructType.fromDDL("record_key string, versions bigint")
        self.records = MergedTable(
            spark,
            f"{folder}/records",
            StructType(
                [
                    *key_fields,
                    *schemas.select_fields(schemas.MESSAGE, *ARRIVAL_ORDER_COLUMNS),
                    *schemas.V1_RECORD,
                ]
            ),
            lambda df: keep_last(
                df,
                ["record_key"],
                struct(*ARRIVAL_ORDER_COLUMNS),
                versions=F.sum("versions"),
            ),
        )

    def start(self, raw_messages: DataFrame, settings: StreamSettings) -> Job:
        keyed_messages = raw_messages.withColumn(
            "record_key", decode_utf8("msg_key")
        ).filter(col("record_key").isNotNull())
        versions = (
            with_parsed_record(keyed_messages, schemas.V1_RECORD)
            .select(
                "record_key",
                lit(1).cast("long").alias("versions"),
                *ARRIVAL_ORDER_COLUMNS,
                "record.*",
            )
            .filter(col("id").isNotNull())
        )
        return for_each_batch(versions, self.records.merge_in, [self.records], settings)

    def current(self) -> DataFrame:
        return self.records.read()


class HashtagSentiment:
    """Running record counts and published sentiment for each lowercased hashtag on the processed topic."""

    def __init__(self, spark: SparkSession, folder: str):
        self.hashtags = MergedTable(
            spark,
            f"{folder}/hashtags",
            """hashtag string, records bigint, scored bigint, positive bigint, negative bigint,
               mean_polarity double, last_seen timestamp""",
            lambda df: keep_last(df, ["hashtag"], "records"),
        )

    def start(self, processed_messages: DataFrame, settings: StreamSettings) -> Job:
        polarity = col("sentiment_polarity")
        totals = (
            get_valid_processed_records(processed_messages)
            .groupBy(lower("hashtag").alias("hashtag"))
            .agg(
                count("*").alias("records"),
                count(polarity).alias("scored"),
                count_if(polarity > NEUTRAL_BAND).alias("positive"),
                count_if(polarity < -NEUTRAL_BAND).alias("negative"),
                round_half_up(avg(polarity), MEAN_DECIMALS).alias("mean_polarity"),
                F.max("msg_time").alias("last_seen"),
            )
        )
        return for_each_batch(
            totals, self.hashtags.commit, [self.hashtags], settings, "update"
        )

    def current(self) -> DataFrame:
        return self.hashtags.read()
