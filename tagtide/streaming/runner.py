"""Helpers for starting streaming queries with a checkpoint and trigger, and awaiting their termination."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide.session import is_local, session_defaults
from tagtide.sources.batch_tables import AppendTable, BatchHandler, Transform
from tagtide.sources.daily_tables import DailyTable
from tagtide.sources.files import Location
from tagtide.sources.sinks import Sink
from tagtide.sources.tables import empty_dataframe

# How often the dashboards are refreshed.
REFRESH_INTERVAL = "2 seconds"

# Keep state off-heap and upload only each batch's changes. Cluster settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Aggregates with variable-size values would otherwise fall back to sort-based aggregation after 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "200000",
}
# A plain rename is atomic on a mounted filesystem, and Spark's default manager spawns several processes per rename.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger settings for a streaming job.

    A job restarted with the same `checkpoint` resumes where it stopped. With `drain`, it processes
    all available input and terminates; otherwise it triggers a micro-batch every `interval` until stopped.
    """

    checkpoint: str
    interval: str = REFRESH_INTERVAL
    drain: bool = False

    def stage(self, name: str) -> "StreamSettings":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


@dataclass(frozen=True)
class Job:
    """A group of streaming queries managed together."""

    queries: tuple[StreamingQuery, ...] = ()

    def __add__(self, other: "Job") -> "Job":
        return Job(self.queries + other.queries)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = list(self.queries)
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            if query.isActive:
                query.stop()


def append_to(sink: Sink, stream_df: DataFrame, settings: StreamSettings) -> Job:
    """Append a stream to a topic, a folder or the console."""
    return _start_query(
        stream_df.sparkSession, sink.writer(stream_df), settings, sink.folders
    )


def append_transformed(
    sink: Sink, stream_df: DataFrame, transform: Transform, settings: StreamSettings
) -> Job:
    """Transform and append each micro-batch. `transform` receives a static DataFrame, so it can join and aggregate."""
    write_batch = sink.batch_writer(stream_df.sparkSession)
    return for_each_batch(
        stream_df,
        lambda df, batch_id: write_batch(transform(df), batch_id),
        [],
        settings,
        sinks=[sink],
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    tables: Sequence[AppendTable | DailyTable],
    settings: StreamSettings,
    mode: str = "append",
    sinks: Sequence[Sink] = (),
) -> Job:
    """Pass each micro-batch and its batch ID to `handler`, which writes to `tables` and `sinks` under that ID."""
    spark = stream_df.sparkSession

    def handle_in_session(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream's session has adaptive query execution disabled, so it neither splits skewed joins
        # nor coalesces small output files. The union rebinds the batch to the caller's session.
        handler(
            (
                batch_df
                if mode == "append"
                else empty_dataframe(spark, batch_df.schema).union(batch_df)
            ),
            batch_id,
        )

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(handle_in_session)
    output_paths = [table.path for table in tables] + [
        folder for sink in sinks for folder in sink.folders
    ]
    return _start_query(spark, writer, settings, output_paths)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: StreamSettings,
    output_paths: Sequence[str],
) -> Job:
    if not Location(spark, f"{settings.checkpoint}/offsets").exists():
        # Batch IDs would restart at 0, so an existing output would treat the new batches as replays.
        for path in output_paths:
            if Location(spark, path).names():
                raise ValueError(
                    f"{path} was written under another checkpoint than {settings.checkpoint}."
                )
    trigger = (
        {"availableNow": True}
        if settings.drain
        else {"processingTime": settings.interval}
    )
    with session_defaults(spark, _stream_defaults(spark, settings.checkpoint)):
        return Job(
            (
                writer.option("checkpointLocation", settings.checkpoint)
                .trigger(**trigger)
                .start(),
            )
        )


def _stream_defaults(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if Location(spark, checkpoint_path).is_mounted():
        defaults |= _MOUNTED_FOLDER_DEFAULTS
    return defaults
