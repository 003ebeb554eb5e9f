"""Add an expensive column so that its expression is evaluated only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent pushdown of downstream filters on it.

    The optimizer inlines a regular column's expression into every predicate that references it, which would parse
    a message once per predicate. Generators are not inlined, so the value is wrapped in a single-element `explode`.
    """
    return df.select("*", explode(array(value)).alias(name))
