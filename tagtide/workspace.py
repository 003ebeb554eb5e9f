"""Helpers for storing intermediate results in the cluster's shared folder so that they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tagtide.session import is_local, session_defaults, get_shuffle_partitions
from tagtide.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_NARROW_ROWS_PER_FILE = 250_000
# An extra shuffle is only worthwhile if it reduces the file count by at least this factor.
_MIN_FILE_REDUCTION = 16


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tagtide-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_for_write(rows: DataFrame, estimated_rows: int | None) -> DataFrame:
    """Repartition narrow rows based on `estimated_rows` to avoid writing one small file per shuffle partition.

    Unlike `coalesce`, this preserves upstream parallelism. A DataFrame that is large, or
    whose size is unknown, is returned unchanged.
    """
    if estimated_rows is None:
        return rows
    num_files = max(1, math.ceil(estimated_rows / _NARROW_ROWS_PER_FILE))
    return (
        rows.repartition(num_files)
        if num_files * _MIN_FILE_REDUCTION <= get_shuffle_partitions(rows.sparkSession)
        else rows
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. An existing table is never overwritten."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame like `checkpoint`, but as Parquet.

    This enables column pruning and gives the optimizer the actual size
    instead of an estimate, which would blow up in iterative self-joins.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "scratch"))


class IterationTables:
    """Writes one scratch table per loop iteration, retaining the latest `kept` tables and deleting older ones."""

    def __init__(self, kept: int = 1):
        self._kept = kept
        self._paths: list[str] = []

    def __call__(self, rows: DataFrame) -> DataFrame:
        self._paths.append(new_scratch_path(rows.sparkSession, "pass"))
        table = write_table(rows, self._paths[-1])
        if len(self._paths) > self._kept:
            Location(rows.sparkSession, self._paths.pop(0)).remove()
        return table


def checkpoint_with_metric(
    rows: DataFrame, metric: Column, keep: Callable[[DataFrame], DataFrame] = checkpoint
) -> tuple[DataFrame, Any]:
    """Checkpoint the DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = keep(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and count its rows in the same pass."""
    return checkpoint_with_metric(rows, count("*"))


def write_scratch_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count like `checkpoint_with_count`, but as Parquet, which writes no files for empty partitions."""
    return checkpoint_with_metric(rows, count("*"), keep=scratch_table)


def consume(rows: DataFrame) -> None:
    """Evaluate the DataFrame and discard the result. Streaming state advances only when the entire output is read."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse across writes and unpersist it on exit. Blocks on a lost executor are recomputed."""
    # Without this setting, a small batch would keep all its shuffle partitions and write one file for each.
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
