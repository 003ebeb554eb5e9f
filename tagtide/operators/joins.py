"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tagtide.session import get_shuffle_partitions
from tagtide.workspace import checkpoint, checkpoint_with_count, checkpoint_with_metric

BROADCAST_ROWS_SETTING = "spark.tagtide.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000
_NARROW_ROW_BYTES = 64
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in narrow rows."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if `at_most`, an upper bound on the row count, is within the broadcast limit."""
    return broadcast(df) if at_most <= get_broadcast_limit(df.sparkSession) else df


def skew_safe_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Run a single `SkewedRows.join`. Measure `other` unless `at_most` already bounds its size in narrow rows."""
    if at_most is None:
        other, at_most = checkpoint_with_size(other)
    return SkewedRows(df, keys).join(other, at_most, how)


def checkpoint_with_size(
    df: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpoint
) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and compute its `size_in_narrow_rows` in the same pass."""
    return checkpoint_with_metric(df, size_in_narrow_rows(df), keep)


def size_in_narrow_rows(df: DataFrame) -> Column:
    """Return an aggregate of the table size in narrow rows. Wide rows count as several, so it also bounds bytes."""
    return coalesce(F.sum(_estimate_row_width(df)), lit(0))


def max_size_in_narrow_rows(df: DataFrame) -> Column:
    """Return an aggregate that bounds `size_in_narrow_rows` even if one row's value propagates to all rows."""
    return count("*") * coalesce(F.max(_estimate_row_width(df)), lit(0))


def _estimate_row_width(df: DataFrame) -> Column:
    values = [
        col(field.name).cast("string")
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return 1 + floor(octet_length(concat_ws("", *values)) / _NARROW_ROW_BYTES)


class SkewedRows:
    """A DataFrame with potentially skewed join keys, for joining to tables with few rows per key.

    The other table is broadcast if it fits the broadcast limit. Otherwise, hot keys are salted: each is
    split across partitions in proportion to its row count, and only the matching rows of the other
    table are replicated. Reuse one instance across loop iterations so that keys are counted only once.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows = df
        self._keys = list(keys)

    def join(self, other: DataFrame, at_most: int, how: str = "inner") -> DataFrame:
        """Run an inner or left join on the keys. `at_most` bounds the size of `other` in narrow rows."""
        if at_most <= get_broadcast_limit(self._rows.sparkSession):
            return self._rows.join(broadcast(other), self._keys, how)
        df, hot_keys = self._rows_and_hot_keys
        salt = when(col("_salts") > 1, pmod(xxhash64(*df.columns), "_salts")).otherwise(
            0
        )
        all_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
        salted = df.join(hot_keys, self._keys, "left").select(
            *df.columns, salt.alias("_salt")
        )
        replicated = other.join(hot_keys, self._keys, "left").select(
            *other.columns, all_salts.alias("_salt")
        )
        return salted.join(replicated.hint("merge"), [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    @cached_property
    def _rows_and_hot_keys(self) -> tuple[DataFrame, DataFrame]:
        """Return the checkpointed DataFrame and its hot keys with their salt counts.

        A hot key has more rows than an average partition, so there are fewer hot keys than partitions.
        """
        spark = self._rows.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        df, row_count = checkpoint_with_count(self._rows)
        num_salts = ceil(count("*") / row_count * num_partitions)
        hot_keys = (
            df.groupBy(*self._keys)
            .agg(num_salts.alias("_salts"))
            .filter(col("_salts") > 1)
        )
        return df, broadcast(checkpoint(hot_keys))
