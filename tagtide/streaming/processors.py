"""Stateless consumers of the raw topic. Messages that cannot be parsed are skipped."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lower
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import encode, get_envelope_columns, with_parsed_record
from tagtide.operators.records import (
    explode_record_hashtags,
    score_and_explode_hashtags,
)
from tagtide.operators.sentiment import sentiment_report
from tagtide.sources.sinks import Sink
from tagtide.sources.topics import Topic
from tagtide.streaming.runner import Job, StreamSettings, append_to, append_transformed

# Fields of the two processed message schemas, in serialization order.
PLAIN_FIELDS = ["user", "content", "hashtags", "timestamp", "hashtag"]
SCORED_FIELDS = ["user", "content", "timestamp", "hashtag", "sentiment_polarity"]


def explode_hashtags(
    raw_messages: DataFrame, topic: Topic, settings: StreamSettings
) -> Job:
    """Publish one processed message for each hashtag of each v2 post."""
    records = explode_record_hashtags(_decode_posts(raw_messages, schemas.V2_RECORD))
    return append_to(topic, encode(records, PLAIN_FIELDS), settings)


def score_hashtags(
    raw_messages: DataFrame, lexicon: Lexicon, topic: Topic, settings: StreamSettings
) -> Job:
    """Publish one processed message with the post's polarity for each hashtag of each v2 post."""

    def score_and_encode(posts: DataFrame) -> DataFrame:
        return encode(score_and_explode_hashtags(posts, lexicon), SCORED_FIELDS)

    return append_transformed(
        topic,
        _decode_posts(raw_messages, schemas.V2_RECORD),
        score_and_encode,
        settings,
    )


def lowercase_hashtags(
    raw_messages: DataFrame,
    sink: Sink,
    settings: StreamSettings,
    schema_json: str = schemas.V2_RECORD.json(),
) -> Job:
    """Append one row per post and hashtag, with the hashtag lowercased.

    `schema_json` is a JSON-encoded Spark schema. It must include a `hashtags` array, and all its fields are kept.
    """
    schema = StructType.fromJson(json.loads(schema_json))
    records = explode_record_hashtags(_decode_posts(raw_messages, schema))
    return append_to(
        sink, records.select(*schema.names, lower("hashtag").alias("hashtag")), settings
    )


def report_sentiment(
    raw_messages: DataFrame,
    lexicon: Lexicon,
    sink: Sink,
    settings: StreamSettings,
    scorer: str = "main",
) -> Job:
    """Append the sentiment scores and a report line for each v1 record."""
    return append_transformed(
        sink,
        raw_messages,
        lambda batch_df: sentiment_report(batch_df, lexicon, scorer),
        settings,
    )


def _decode_posts(raw_messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode messages and report per-batch read and unreadable counts in the `messages` observed metrics."""
    metrics = count("*").alias("read"), count_if(col("record").isNull()).alias(
        "unreadable"
    )
    return (
        with_parsed_record(raw_messages, schema)
        .observe("messages", *metrics)
        .select(*get_envelope_columns(raw_messages), "record.*")
    )
