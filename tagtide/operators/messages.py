"""Decoding and encoding of topic messages. These operators are stateless and also support streaming DataFrames."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    json_object_keys,
    least,
    lit,
    octet_length,
    size,
    struct,
    to_json,
    try_validate_utf8,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tagtide import schemas
from tagtide.functions.times import parse_record_time
from tagtide.operators.columns import with_column_no_pushdown

POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER_COLUMNS = ("msg_time", "msg_partition", "msg_offset")

# Fields that the hashtag dashboard requires in a processed record.
REQUIRED_FIELDS = ("user", "content", "hashtag", "timestamp")

# Maps each v2 field to its v1 equivalent.
_V2_TO_V1_FIELDS = {
    "user": "account_acct",
    "content": "content_text",
    "hashtags": "tags",
    "timestamp": "created_at",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}
# A random field name, so that payloads cannot collide with or spoof it.
_SENTINEL = f"seal{secrets.token_hex(12)}"


def arrival_order() -> Column:
    """Return a sort key for message arrival order: time, then partition, then offset."""
    return array(unix_micros("msg_time"), "msg_partition", "msg_offset")


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(
        (col(data) if isinstance(data, str) else data).cast("string")
    )


def with_parsed_record(
    df: DataFrame, schema: StructType, source: str = "msg_value"
) -> DataFrame:
    """Parse the `source` column into `record`, which is null unless the value is one well-formed UTF-8 JSON object.

    A type mismatch nulls only the affected field. A non-string value in a string field is kept as JSON text.
    """
    # By itself, `from_json` ignores trailing content and returns the same nulls for `{}` as for malformed input.
    # Wrap the payload in an array that ends with a sentinel, which is parsed only if the payload leaves the array open.
    wrapper_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(StructType([*schema]).add(_SENTINEL, "boolean")))
        .add("suspect", "string")
    )
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['),
        decode_utf8(source),
        lit(f',{{"{_SENTINEL}":true}}]}}'),
    )
    parsed = with_column_no_pushdown(
        df, "_frame", from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    values = col("_frame")[_SENTINEL]
    is_single_value = (size(values) == 2) & get(values, 1)[_SENTINEL]
    # The parser skips both syntax errors and type mismatches in a field. Reparse only those rows to tell them apart.
    is_valid_json = (
        col("_frame.suspect").isNull() | json_object_keys("_frame.suspect").isNotNull()
    )
    return parsed.select(
        *df.columns,
        when(
            is_single_value & is_valid_json, get(values, 0).dropFields(_SENTINEL)
        ).alias("record"),
    )


def get_envelope_columns(df: DataFrame) -> list[str]:
    """Return the envelope columns (message time, partition, offset and origin) present in `df`."""
    return [
        name for name in (*ARRIVAL_ORDER_COLUMNS, "msg_origin") if name in df.columns
    ]


def decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode messages into envelope columns and `schema` fields. The fields are all null for a malformed message."""
    return with_parsed_record(messages, schema).select(
        *get_envelope_columns(messages), "record.*"
    )


def get_message_origin(messages: DataFrame) -> Column:
    """Return the `msg_origin` to propagate downstream: the message's existing origin, or else its arrival order."""
    existing_origin = [col("msg_origin")] if "msg_origin" in messages.columns else []
    return coalesce(*existing_origin, arrival_order()).alias("msg_origin")


def encode(
    records: DataFrame,
    fields: list[str],
    key: str | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Encode records as messages whose value is a JSON object of `fields`, preserving their envelope columns."""
    value = to_json(struct(*fields), {"ignoreNullFields": str(not keep_nulls).lower()})
    return records.select(
        *get_envelope_columns(records),
        (col(key) if key else lit(None)).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def with_unified_post(raw_messages: DataFrame) -> DataFrame:
    """Add a common set of post columns for v1 and v2 records, with the parsed event time in `posted_at`.

    `payload` is 'v1', 'v2' or 'bad', and `is_object` indicates whether the value is a JSON object.
    """
    v1_fields = schemas.select_fields(
        schemas.V1_RECORD, "id", *_V2_TO_V1_FIELDS.values()
    )
    record = col("record")
    is_v1 = record["id"].isNotNull()
    is_v2 = coalesce(record["user"], record["content"], record["timestamp"]).isNotNull()
    fields = {
        name: when(is_v1, record[v1_name]).when(is_v2, record[name])
        for name, v1_name in _V2_TO_V1_FIELDS.items()
    }
    return with_parsed_record(
        raw_messages, StructType([*v1_fields, *schemas.V2_RECORD])
    ).select(
        *raw_messages.columns,
        record.isNotNull().alias("is_object"),
        when(is_v1, "v1").when(is_v2, "v2").otherwise("bad").alias("payload"),
        fields["user"].alias("user"),
        fields["content"].alias("content"),
        fields["hashtags"].alias("hashtags"),
        parse_record_time(fields["timestamp"]).alias("posted_at"),
    )


def validate_raw_messages(raw_messages: DataFrame) -> DataFrame:
    """Add each raw message's `payload` type and `reason`, its first validation failure (null if valid)."""
    reason = (
        when(coalesce(octet_length("msg_value"), lit(0)) == 0, "empty")
        .when(decode_utf8("msg_value").isNull(), "not_utf8")
        .when(~col("is_object"), "not_object")
        .when(col("payload") == "bad", "unknown_shape")
        .when(col("user").isNull(), "no_user")
        .when(col("content").isNull(), "no_content")
        .when(col("hashtags").isNull(), "no_hashtag_list")
        .when(col("posted_at").isNull(), "bad_time")
    )
    return with_unified_post(raw_messages).select(
        *raw_messages.columns, "payload", reason.alias("reason")
    )


def payload_mix(raw_messages: DataFrame) -> DataFrame:
    """Count total and invalid messages per partition and payload type."""
    return (
        validate_raw_messages(raw_messages)
        .groupBy("msg_partition", "payload")
        .agg(count("*").alias("messages"), count("reason").alias("faulty"))
    )


def validate_processed_messages(processed_messages: DataFrame) -> DataFrame:
    """Decode both processed message formats and add `is_valid`, which is true if all required fields are non-null."""
    schema = schemas.select_fields(
        schemas.PROCESSED_RECORD, *REQUIRED_FIELDS, "sentiment_polarity"
    )
    is_valid = least(*[col(name).isNotNull() for name in REQUIRED_FIELDS])
    return decode(processed_messages, schema).withColumn("is_valid", is_valid)


def get_valid_processed_records(processed_messages: DataFrame) -> DataFrame:
    """Decode processed messages and keep those that have all required fields."""
    return (
        validate_processed_messages(processed_messages)
        .filter("is_valid")
        .drop("is_valid")
    )
