"""Running aggregates and exact medians over a whole table, without a single-partition sort."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, spark_partition_id

from tagtide.operators.joins import skew_safe_join
from tagtide.session import get_shuffle_partitions
from tagtide.workspace import checkpoint, repartition_for_write


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[str],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    about: int | None = None,
) -> DataFrame:
    """Add an inclusive running aggregate for each entry in `values`. `agg_func` is `sum`, `max` or `min`.

    `order` must be unique. The table is range-partitioned into roughly equal parts, and each gets a seed
    row that aggregates all preceding ranges. Sampling the range boundaries scans `df` an extra time.
    The ranges are checkpointed; pass an approximate row count as `about` to write fewer files.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = checkpoint(repartition_for_write(partitioned, about)).withColumns(
        {**values, "_is_data": lit(True)}
    )

    # An unpartitioned window is safe here: there is only one row per range.
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        partitioned.groupBy("_range")
        .agg(*[agg_func(name).alias(name) for name in values])
        .select(
            "_range",
            lit(False).alias("_is_data"),
            *[agg_func(name).over(preceding_window).alias(name) for name in values]
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_is_data", *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        # Hash partitioning would send several ranges to one task and leave other tasks idle.
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter("_is_data")
        .drop("_range", "_is_data")
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of the non-null values per key, averaging the middle two for an even count.

    Values are ranked globally, so the position of each key's median can be calculated regardless of group size.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
    )
    ranked = checkpoint(
        with_running_aggregates(
            counts, [*keys, value_col], F.sum, {"_last": col("_count")}
        )
    )
    first_rank = col("_last") - col("_count") + 1
    last_rank = col("_last")
    midpoints = ranked.groupBy(*keys).agg(
        (F.min(first_rank) + F.max(last_rank)).alias("_twice_middle")
    )
    is_middle = col("_twice_middle").between(2 * first_rank - 1, 2 * last_rank + 1)
    return (
        skew_safe_join(ranked, midpoints, keys)
        .filter(is_middle)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
