"""Message topics backed by Kafka or a directory. Both are read as `schemas.TOPIC_MESSAGE` rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.streaming import DataStreamWriter

from tagtide import schemas
from tagtide.sources.batch_tables import (
    AppendTable,
    BatchHandler,
    SnapshotTable,
    make_file_writer,
    write_batch_if_absent,
    merge_by_sum,
)
from tagtide.sources.files import Location
from tagtide.sources.tables import read_table, stream_messages

START_POSITIONS = ("earliest", "latest")

# Without this limit, Spark reads each Kafka partition in a single task regardless of its size.
_MESSAGES_PER_TASK = 250_000
_ORIGIN_HEADER = "tagtide-origin"
# The lower 33 bits of `monotonically_increasing_id` hold the row index within a Spark partition.
_ROW_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class Subscription:
    """A job's settings for consuming a topic.

    `start` applies only to the first run; later runs resume from the job's `checkpoint`.
    `batch_limit` caps the batch size while catching up: messages for Kafka topics, files for file topics.
    """

    checkpoint: str
    start: str = "earliest"
    batch_limit: int | None = None

    def __post_init__(self) -> None:
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {START_POSITIONS}, not {self.start!r}"
            )


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a directory of Parquet files."""

    path: str
    compression: str = "snappy"

    @property
    def folders(self) -> tuple[str, ...]:
        return (self.path,)

    def create(self, spark: SparkSession) -> None:
        """Create the topic if it does not exist, so consumers can start before the first message."""
        Location(spark, self.path).make_folder()

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, schemas.TOPIC_MESSAGE)

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        """Stream the topic. When starting from 'latest', the first run records each partition's end offset."""
        messages = stream_messages(spark, self.path, subscription.batch_limit)
        if subscription.start == "earliest":
            return messages
        end_offsets = AppendTable(
            spark,
            f"{subscription.checkpoint}/skipped",
            "msg_partition bigint, last_skipped bigint",
        )
        if end_offsets.next_batch() == 0:
            end_offsets.commit(
                self.read(spark)
                .groupBy("msg_partition")
                .agg(F.max("msg_offset").alias("last_skipped")),
                0,
            )
        is_new = col("last_skipped").isNull() | (
            col("msg_offset") > col("last_skipped")
        )
        return (
            messages.join(end_offsets.read(), "msg_partition", "left")
            .filter(is_new)
            .select(messages.columns)
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(
            self.batch_writer(messages.sparkSession)
        )

    def batch_writer(self, spark: SparkSession) -> BatchHandler:
        """Return a handler that appends Spark partition n to topic partition n, assigning contiguous offsets."""
        end_offsets = SnapshotTable(
            spark,
            f"{self.path}/_ends",
            "msg_partition bigint, count bigint",
            merge_by_sum("msg_partition"),
        )
        topic_table = AppendTable(spark, self.path, "msg_partition bigint")

        def write_batch(messages: DataFrame, batch_id: int) -> None:
            row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
            messages_with_offsets = (
                messages.withColumns(
                    {
                        "msg_partition": spark_partition_id().cast("long"),
                        "msg_offset": row_index,
                    }
                )
                # Small enough to broadcast: one end offset per task of the largest batch.
                .join(
                    broadcast(end_offsets.read(through=batch_id - 1)),
                    "msg_partition",
                    "left",
                )
                .withColumn("msg_offset", col("msg_offset") + coalesce("count", lit(0)))
                .select(schemas.TOPIC_MESSAGE.names)
            )
            write_batch_if_absent(
                messages_with_offsets,
                batch_id,
                self.path,
                make_file_writer(compression=self.compression),
            )
            end_offsets.commit(
                topic_table.read_batches(batch_id).groupBy("msg_partition").count(),
                batch_id,
            )

        return write_batch


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives `options` unchanged."""

    servers: str
    name: str
    compression: str = "none"
    options: Mapping[str, str] = field(default_factory=dict)
    folders = ()

    def create(self, spark: SparkSession) -> None:
        """No-op: topic creation is left to the broker and its administrators."""

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.read_options("earliest")).load()
        )

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        options = self.read_options(subscription.start, subscription.batch_limit)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def batch_writer(self, spark: SparkSession) -> BatchHandler:
        return lambda messages, batch_id: to_kafka(messages).write.save(
            format="kafka", **self.write_options()
        )

    def read_options(
        self, start: str, batch_limit: int | None = None
    ) -> dict[str, str]:
        """Return the Kafka source options. Expired offsets do not fail the read; `operators.offsets` reports them."""
        rate_limit_options = (
            {} if batch_limit is None else {"maxOffsetsPerTrigger": str(batch_limit)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **rate_limit_options,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.compression.type": self.compression,
            **self.options,
        }


Topic = FileTopic | KafkaTopic


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic message schema."""
    origin = get(
        F.filter("headers", lambda header: header["key"] == _ORIGIN_HEADER), 0
    )["value"]
    return kafka_df.select(
        col("partition").cast("long").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        from_json(origin.cast("string"), "array<bigint>").alias("msg_origin"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows with an origin header. Kafka assigns partitions, offsets and timestamps."""
    origin_header = struct(
        lit(_ORIGIN_HEADER).alias("key"),
        to_json("msg_origin").cast("binary").alias("value"),
    )
    return messages.select("msg_key", "msg_value", array(origin_header)).toDF(
        "key", "value", "headers"
    )


def open_topic(address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://servers/name?option=value`, or a `FileTopic` for any other address."""
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return FileTopic(address)
    name = parts.path.strip("/")
    if not parts.netloc or not name:
        raise ValueError("A Kafka address has the form kafka://host:port/topic")
    return KafkaTopic(parts.netloc, name, options=dict(parse_qsl(parts.query)))
