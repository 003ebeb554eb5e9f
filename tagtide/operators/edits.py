"""Measure how edits change posts. Streaming jobs mostly use a post's first version, and batch jobs its latest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, col, max_by, min_by, sort_array, struct

from tagtide.functions.statuses import distinct_hashtags
from tagtide.functions.text import join_with_commas
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.sentiment import score_content


def edit_effects(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return posts whose polarity or hashtags differ between their first and last delivery."""
    version = struct("polarity", sort_array(distinct_hashtags()).alias("hashtags"))
    first, last = col("first"), col("last")

    def diff_hashtags(left: Column, right: Column) -> Column:
        return join_with_commas(array_except(left["hashtags"], right["hashtags"]))

    return (
        score_content(statuses, lexicon)
        .select("id", "delivery_id", version.alias("version"))
        .groupBy("id")
        .agg(
            min_by("version", "delivery_id").alias("first"),
            max_by("version", "delivery_id").alias("last"),
        )
        .filter(first != last)
        .select(
            "id",
            first["polarity"].alias("first_polarity"),
            last["polarity"].alias("last_polarity"),
            diff_hashtags(last, first).alias("added_hashtags_csv"),
            diff_hashtags(first, last).alias("removed_hashtags_csv"),
        )
    )
