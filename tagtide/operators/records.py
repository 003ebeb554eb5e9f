"""Record builders for the raw and processed topics. These operators also support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    lit,
    posexplode,
    size,
)

from tagtide.functions.statuses import (
    normalize_hashtag,
    is_reblog,
    is_sensitive,
    language,
    tag_names,
)
from tagtide.functions.text import clean_html, strip_tags
from tagtide.functions.times import format_utc_timestamp
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import get_message_origin
from tagtide.operators.sentiment import with_sentiment_scores


def _envelope_columns() -> list[Column]:
    return [
        col("received_at").alias("msg_time"),
        array("delivery_id").alias("msg_origin"),
    ]


def to_v1(statuses: DataFrame, tracked_hashtag: str) -> DataFrame:
    """Flatten statuses into v1 records, converting HTML content to plain text."""
    return statuses.select(
        *_envelope_columns(),
        col("id").cast("string").alias("id"),
        coalesce(format_utc_timestamp("created_at", " "), lit("None")).alias(
            "created_at"
        ),
        language().alias("lang"),
        col("account.acct").alias("account_acct"),
        col("account.display_name").alias("account_display_name"),
        is_reblog().alias("reblog"),
        is_sensitive().alias("sensitive"),
        tag_names().alias("tags"),
        clean_html(col("content")).alias("content_text"),
        normalize_hashtag(tracked_hashtag).alias("hashtag_tracked"),
    )


def to_v2(statuses: DataFrame) -> DataFrame:
    """Flatten statuses into v2 records, preserving HTML content."""
    return statuses.select(
        *_envelope_columns(),
        col("account.username").alias("user"),
        "content",
        tag_names().alias("hashtags"),
        format_utc_timestamp("created_at", "T").alias("timestamp"),
    )


def explode_record_hashtags(posts: DataFrame) -> DataFrame:
    """Explode the `hashtags` of decoded v2 posts, preserving spelling, duplicates and nulls.

    Each row's `msg_origin` is the post's origin with the hashtag's array index appended.
    """
    return (
        posts.select("*", posexplode("hashtags").alias("_place", "hashtag"))
        .withColumn(
            "msg_origin",
            array_append(get_message_origin(posts), col("_place").cast("long")),
        )
        .drop("_place")
    )


def score_and_explode_hashtags(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `sentiment_polarity`, then apply `explode_record_hashtags`, so that each post is scored only once."""
    tagged = posts.filter(size("hashtags") > 0)
    scored = with_sentiment_scores(tagged, strip_tags("content"), lexicon)
    return explode_record_hashtags(
        scored.select(*posts.columns, col("polarity").alias("sentiment_polarity"))
    )
