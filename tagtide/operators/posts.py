"""Deduplication of deliveries into posts. The feed has duplicates and edits, so analyses use the latest version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer

from tagtide.functions.statuses import distinct_hashtags
from tagtide.operators.joins import broadcast_if_small
from tagtide.operators.ranking import keep_last


def get_latest_posts(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `id`, `delivery_id` and `columns` from each post's latest delivery. Only these columns are shuffled."""
    return keep_last(
        deliveries.select("id", "delivery_id", *columns), ["id"], "delivery_id"
    )


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null `created_at`."""
    return posts.filter(col("created_at").isNotNull())


def explode_hashtags(posts: DataFrame, keep_untagged: bool = False) -> DataFrame:
    """Explode `hashtags` into one row per `hashtag`. `keep_untagged` keeps untagged posts, with a null hashtag."""
    explode = explode_outer if keep_untagged else F.explode
    return posts.withColumn("hashtag", explode("hashtags")).drop("hashtags")


def get_post_hashtags(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per distinct hashtag in each post's latest version, with the given columns."""
    return explode_hashtags(get_latest_posts(deliveries, distinct_hashtags(), *columns))


def join_post_details(
    selected: DataFrame, at_most: int, statuses: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join wide columns onto up to `at_most` selected deliveries, so that ranking never shuffles post text."""
    return statuses.select("delivery_id", *columns).join(
        broadcast_if_small(selected, at_most), "delivery_id"
    )
