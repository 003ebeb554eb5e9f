"""Helpers that filter and deduplicate corpus rows by id, avoiding text shuffles and preserving all other columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct, to_json

from tagtide.operators.joins import broadcast_if_small
from tagtide.workspace import write_scratch_with_count


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def semi_join_ids(
    df: DataFrame, id_column: str, ids: DataFrame, max_id_count: int
) -> DataFrame:
    """Return the rows whose id is in `ids`, a single-column DataFrame of at most `max_id_count` rows."""
    return _join_ids(df, id_column, ids, max_id_count, "left_semi")


def anti_join_ids(
    df: DataFrame, id_column: str, ids: DataFrame, max_id_count: int
) -> DataFrame:
    """Return the rows whose id is not in `ids`, a single-column DataFrame of at most `max_id_count` rows."""
    return (
        _join_ids(df, id_column, ids, max_id_count, "left_anti") if max_id_count else df
    )


def _join_ids(
    df: DataFrame, id_column: str, ids: DataFrame, max_id_count: int, how: str
) -> DataFrame:
    join_key = unique_column_name(df, "listed_id")
    return df.join(
        broadcast_if_small(ids.toDF(join_key), max_id_count),
        col(id_column) == col(join_key),
        how,
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and deduplicate the rest by id, keeping the row whose JSON representation sorts first.

    Duplicates are detected from the id column alone, so full rows are not shuffled when there are none.
    """
    non_null_df = df.filter(col(id_column).isNotNull())
    counts = non_null_df.select(col(id_column).alias("id")).groupBy("id").count()
    duplicate_ids, duplicate_id_count = write_scratch_with_count(
        counts.filter(col("count") > 1).select("id")
    )
    if not duplicate_id_count:
        return non_null_df
    deduplicated_df = (
        semi_join_ids(non_null_df, id_column, duplicate_ids, duplicate_id_count)
        .select(col(id_column).alias("id"), struct("*").alias("row"))
        .groupBy("id")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return anti_join_ids(
        non_null_df, id_column, duplicate_ids, duplicate_id_count
    ).union(deduplicated_df)
