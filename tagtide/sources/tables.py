"""Batch and streaming readers for Parquet tables with explicit schemas."""

import math
import re
import time
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.sources.files import Location
from tagtide.workspace import new_scratch_path

# Key columns used to evenly repartition each table that contains text.
_ROW_KEYS = {
    "statuses": ("delivery_id",),
    "rated_posts": ("post_id",),
    "raw_messages": ("msg_partition", "msg_offset"),
    "processed_messages": ("msg_partition", "msg_offset"),
}
_ROW_GROUP_BYTES = 128 * 2**20
_BACKLOG_BATCH_BYTES = 256 * 2**30
# By default, Spark skips new files modified over a week before the latest one, which can drop restored or copied files.
_UNLIMITED_FILE_AGE = "3650000d"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory as a batch DataFrame."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_limit: int | None = None,
    **options: object,
) -> DataFrame:
    """Read a Parquet file or growing directory as a stream, oldest file first.

    Micro-batches are capped at `batch_limit` files, or by size if it is unset, so a failure reprocesses only one batch.
    """
    rate_limit = (
        {"maxBytesPerTrigger": _BACKLOG_BATCH_BYTES}
        if batch_limit is None
        else {"maxFilesPerTrigger": batch_limit}
    )
    if Location(spark, path).is_file():
        # The file source requires a directory or glob, so convert a single file path to a glob that matches only it.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.options(**rate_limit, **options).parquet(path)


def stream_messages(
    spark: SparkSession, path: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream a file-backed topic with `stream_table`. As in Kafka, messages that expire before being read are skipped."""
    return stream_table(
        spark, path, schemas.TOPIC_MESSAGE, batch_limit, ignoreMissingFiles=True
    )


def write_in_delivery_order(rows: DataFrame, path: str) -> None:
    """Write a new table sorted by `delivery_id`, setting file modification times so that a stream reads it in order."""
    rows.orderBy("delivery_id").write.parquet(path)
    part_files = [
        name
        for name in Location(rows.sparkSession, path).names()
        if name.startswith("part-")
    ]
    now_ms = time.time_ns() // 1_000_000
    # Sort by length first, because a longer file name has a higher part number.
    for age_ms, name in enumerate(
        sorted(part_files, key=lambda name: (len(name), name), reverse=True)
    ):
        Location(rows.sparkSession, f"{path}/{name}").set_modified(now_ms - age_ms)


def repartition_if_small(
    rows: DataFrame, path: str, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition by `key_cols` across all cores if the table at `path` has too few row groups to use half of them."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    file_sizes = islice(Location(rows.sparkSession, path).file_sizes(), num_cores)
    estimated_row_groups = sum(
        max(1, math.ceil(size / _ROW_GROUP_BYTES)) for size in file_sizes
    )
    return (
        rows.repartition(num_cores, *key_cols)
        if 2 * estimated_row_groups < num_cores
        else rows
    )


@dataclass(frozen=True)
class DataFolder:
    """A directory that holds each input table as `<name>.parquet`.

    Jobs with expensive text processing pass `spread=True` to apply `repartition_if_small`, which skips large tables.
    """

    spark: SparkSession
    path: str

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read one of `schemas.TABLES` as a batch DataFrame."""
        rows = read_table(self.spark, self._path_of(name), schemas.TABLES[name])
        return self._spread(name, rows) if spread else rows

    def stream(self, name: str, spread: bool = False) -> DataFrame:
        """Stream one of `schemas.TABLES` from the beginning, picking up new files as they arrive."""
        path = self._path_of(name)
        schema = schemas.TABLES[name]
        is_topic = schema == schemas.MESSAGE
        rows = (
            stream_messages(self.spark, path)
            if is_topic
            else stream_table(self.spark, path, schema)
        )
        return self._spread(name, rows) if spread else rows

    def feed_in_order(self) -> DataFrame:
        """Stream the existing `statuses` with micro-batches in delivery order.

        Input files may be unordered, so a feed larger than one batch is first sorted into the shared scratch directory.
        """
        path = self._path_of("statuses")
        if any(
            total > _BACKLOG_BATCH_BYTES
            for total in accumulate(Location(self.spark, path).file_sizes())
        ):
            path = new_scratch_path(self.spark, "ordered-feed")
            write_in_delivery_order(self.read("statuses"), path)
        return stream_table(self.spark, path, schemas.STATUS)

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _spread(self, name: str, rows: DataFrame) -> DataFrame:
        return repartition_if_small(rows, self._path_of(name), _ROW_KEYS[name])
