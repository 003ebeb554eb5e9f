"""Summarize any number of keys as a few range predicates that, unlike a join, can be pushed down to a Parquet scan."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, floor

MAX_RANGES = 128
_NUM_BUCKETS = 2**16


def compute_covering_ranges(keys_df: DataFrame, col_name: str) -> list[tuple[int, int]]:
    """Return up to `MAX_RANGES` inclusive ranges that cover every value of a bigint column and exclude its widest gaps.

    The values are first aggregated to a min and max for each of a fixed number of buckets.
    """
    key_col = col(col_name)
    span = F.max(key_col).cast("double") - F.min(key_col)
    bucket_width = keys_df.agg(floor(span / _NUM_BUCKETS) + 1).scalar()
    buckets = (
        keys_df.filter(key_col.isNotNull())
        .select(key_col, call_function("div", key_col, bucket_width).alias("_cell"))
        .groupBy("_cell")
        .agg(F.min(key_col).alias("low"), F.max(key_col).alias("high"))
        .toArrow()
        .sort_by("low")
    )
    lows = buckets["low"].to_pylist()
    highs = buckets["high"].to_pylist()
    gaps = np.array(lows[1:], float) - np.array(highs[:-1], float)
    starts = [0, *sorted(np.argsort(-gaps)[: MAX_RANGES - 1] + 1)] if lows else []
    return [
        (lows[start], highs[end - 1])
        for start, end in zip(starts, [*starts[1:], len(lows)])
    ]


def in_ranges(col_name: str, ranges: list[tuple[int, int]]) -> Column:
    """Return a predicate matching values in any of the ranges. The ORs form a balanced tree to limit its depth."""

    def build_predicate(subset: list[tuple[int, int]]) -> str:
        if len(subset) > 1:
            return f"({build_predicate(subset[: len(subset) // 2])} or {build_predicate(subset[len(subset) // 2 :])})"
        return (
            f"(`{col_name}` >= {subset[0][0]}L and `{col_name}` <= {subset[0][1]}L)"
            if subset
            else "false"
        )

    return expr(build_predicate(ranges))
