"""Deduplication and top-N selection. Each task reduces its rows before the shuffle, limiting the cost of hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, min_by, row_number, struct


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest `order` value per key. `aggregates` add or replace columns."""
    return _select_row_per_key(df, keys, lambda row: min_by(row, order), aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order` value per key. `aggregates` add or replace columns."""
    return _select_row_per_key(df, keys, lambda row: max_by(row, order), aggregates)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    row = struct(
        *[name for name in df.columns if name not in keys and name not in aggregates]
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(select_row(row).alias("_kept"), *agg_exprs)
        .select(*keys, "_kept.*", *aggregates)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based `rank`."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def top_n_overall(
    df: DataFrame, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows, with a 1-based `rank`. Only those rows reach the single-partition window."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def last_n_overall(df: DataFrame, order: str, limit: int) -> DataFrame:
    """Return the last `limit` rows, with a 1-based `place` numbering them from earliest to latest."""
    return (
        df.orderBy(desc(order))
        .limit(limit)
        .withColumn("place", row_number().over(Window.orderBy(order)))
    )
