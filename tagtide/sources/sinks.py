"""Append-only sinks for streaming DataFrames."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tagtide.sources.batch_tables import (
    BatchHandler,
    make_file_writer,
    write_batch_if_absent,
)


class Sink(Protocol):
    @property
    def folders(self) -> tuple[str, ...]:
        """The sink's output directories, which are tied to a single job's checkpoint."""

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for `df`. The caller sets the checkpoint location and trigger."""

    def batch_writer(self, spark: SparkSession) -> BatchHandler:
        """Return a function that appends a micro-batch by batch ID, for jobs that use `foreachBatch`."""


@dataclass(frozen=True)
class FileSink:
    """Writes files to a directory with exactly-once semantics."""

    path: str
    file_format: str = "parquet"

    @property
    def folders(self) -> tuple[str, ...]:
        return (self.path,)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format(self.file_format).option("path", self.path)

    def batch_writer(self, spark: SparkSession) -> BatchHandler:
        return lambda df, batch_id: write_batch_if_absent(
            df, batch_id, self.path, make_file_writer(self.file_format)
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the rows committed so far, selecting only the columns in `schema`."""
        return spark.read.load(self.path, self.file_format, schema).select(
            StructType.fromDDL(schema).names
        )


@dataclass(frozen=True)
class ConsoleSink:
    """Prints the first rows of every batch, for monitoring a running job."""

    rows_shown: int = 20
    folders = ()

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("console").options(
            numRows=self.rows_shown, truncate=False
        )

    def batch_writer(self, spark: SparkSession) -> BatchHandler:
        return lambda df, batch_id: df.show(self.rows_shown, truncate=False)
