"""Explicit schemas for the input tables and the JSON records on the topics. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()
_BINARY = BinaryType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields. The JSON parser skips undeclared fields without decoding them."""
    return StructType([schema[name] for name in names])


# One delivery of a post on the feed. `delivery_id` is unique and gives the arrival order;
# `id` repeats when a post is redelivered or edited.
STATUS = _struct(
    delivery_id=_LONG,
    received_at=_TIMESTAMP,
    id=_LONG,
    created_at=_TIMESTAMP,
    language=_STRING,
    account_id=_LONG,
    account=_struct(username=_STRING, acct=_STRING, display_name=_STRING),
    reblog=_struct(id=_LONG, acct=_STRING),
    sensitive=_BOOLEAN,
    tags=ArrayType(_struct(name=_STRING)),
    content=_STRING,
)

DELETE_NOTICE = _struct(status_id=_LONG, deleted_at=_TIMESTAMP)

# One raw feed line in the landing files, before parsing.
FEED_LINE = _struct(
    line_id=_LONG, received_at=_TIMESTAMP, event_name=_STRING, payload=_STRING
)

# The payload of an `update` line. Tags are read as raw JSON strings so that a malformed tag cannot null the array.
STATUS_PAYLOAD = _struct(
    id=_STRING,
    created_at=_STRING,
    language=_STRING,
    account=_struct(id=_STRING, username=_STRING, acct=_STRING, display_name=_STRING),
    reblog=_struct(id=_STRING, acct=_STRING),
    sensitive=_BOOLEAN,
    tags=_STRING_ARRAY,
    content=_STRING,
)

# One message on a Kafka or file-backed topic.
MESSAGE = _struct(
    msg_partition=_LONG,
    msg_offset=_LONG,
    msg_time=_TIMESTAMP,
    msg_key=_BINARY,
    msg_value=_BINARY,
)

# Messages produced by this library also carry lineage: the source delivery or message, then their index within it.
# Unlike the partition and offset, which the topic assigns, this is deterministic across runs.
TOPIC_MESSAGE = StructType([*MESSAGE, StructField("msg_origin", ArrayType(_LONG))])

# The raw topic carries two schema versions: v1 is cleaned and keyed by post id, v2 keeps the HTML.
V1_RECORD = _struct(
    id=_STRING,
    created_at=_STRING,
    lang=_STRING,
    account_acct=_STRING,
    account_display_name=_STRING,
    reblog=_BOOLEAN,
    sensitive=_BOOLEAN,
    tags=_STRING_ARRAY,
    content_text=_STRING,
    hashtag_tracked=_STRING,
)
V2_RECORD = _struct(
    user=_STRING, content=_STRING, hashtags=_STRING_ARRAY, timestamp=_STRING
)

# One record per post and hashtag. It has either the `hashtags` array or a `sentiment_polarity`.
PROCESSED_RECORD = _struct(
    user=_STRING,
    content=_STRING,
    hashtags=_STRING_ARRAY,
    timestamp=_STRING,
    hashtag=_STRING,
    sentiment_polarity=_DOUBLE,
)

# A valid, decoded processed record, keyed by the partition and offset of its message.
ARCHIVED_RECORD = StructType(
    [
        *select_fields(MESSAGE, "msg_partition", "msg_offset", "msg_time"),
        *select_fields(
            PROCESSED_RECORD,
            "user",
            "content",
            "hashtag",
            "timestamp",
            "sentiment_polarity",
        ),
    ]
)

OFFSET_COMMIT = _struct(
    reader_group=_STRING,
    msg_partition=_LONG,
    next_offset=_LONG,
    committed_at=_TIMESTAMP,
)

RATED_POST = _struct(post_id=_LONG, content=_STRING, rating=_STRING, held_out=_BOOLEAN)

# `kind` is 'word', 'intensifier' or 'negation'.
LEXICON_ENTRY = _struct(
    w=_STRING,
    kind=_STRING,
    polarity=_DOUBLE,
    subjectivity=_DOUBLE,
    intensity=_DOUBLE,
    valence=_DOUBLE,
)

WATCHED_HASHTAG = _struct(hashtag=_STRING)

# Input table schemas by table name.
TABLES = {
    "statuses": STATUS,
    "status_deletes": DELETE_NOTICE,
    "feed_lines": FEED_LINE,
    "raw_messages": MESSAGE,
    "processed_messages": MESSAGE,
    "offset_commits": OFFSET_COMMIT,
    "rated_posts": RATED_POST,
    "lexicon": LEXICON_ENTRY,
    "watchlist": WATCHED_HASHTAG,
}
