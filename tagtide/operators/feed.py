"""Parse raw feed lines into statuses and delete events. All functions also support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    get_json_object,
    lit,
    struct,
    transform,
    when,
)

from tagtide import schemas
from tagtide.functions.times import parse_iso_time
from tagtide.operators.messages import with_parsed_record

LANDED = "landed"


def _parse_id(raw_id: Column) -> Column:
    """Parse an id, returning null unless it is all digits and fits in a signed 64-bit integer."""
    return when(raw_id.rlike(r"\A[0-9]+\z"), raw_id.try_cast("long"))


def filter_update_lines(feed_lines: DataFrame) -> DataFrame:
    """Keep status update lines, dropping delete events and heartbeats."""
    return feed_lines.filter(col("event_name") == "update")


def parse_updates(lines: DataFrame) -> DataFrame:
    """Parse update lines into an `outcome` and the `schemas.STATUS` columns, which are valid only for `LANDED` rows."""
    status = col("record")
    account = status["account"]
    reblog = status["reblog"]
    outcome = (
        when(status.isNull(), "unreadable")
        .when(_parse_id(status["id"]).isNull(), "bad_id")
        .otherwise(LANDED)
    )
    return with_parsed_record(lines, schemas.STATUS_PAYLOAD, "payload").select(
        "line_id",
        "payload",
        outcome.alias("outcome"),
        col("line_id").alias("delivery_id"),
        "received_at",
        _parse_id(status["id"]).alias("id"),
        parse_iso_time(status["created_at"]).alias("created_at"),
        status["language"].alias("language"),
        _parse_id(account["id"]).alias("account_id"),
        account.dropFields("id").alias("account"),
        reblog.withField("id", _parse_id(reblog["id"])).alias("reblog"),
        status["sensitive"].alias("sensitive"),
        transform(
            status["tags"],
            lambda tag: struct(get_json_object(tag, "$.name").alias("name")),
        ).alias("tags"),
        status["content"].alias("content"),
    )


def parse_deletes(feed_lines: DataFrame) -> DataFrame:
    """Parse delete events from feed lines, retaining `line_id`. The status id may be quoted or unquoted."""
    status_id = _parse_id(btrim("payload", lit('" \t\r\n')))
    return (
        feed_lines.filter(col("event_name") == "delete")
        .select(
            "line_id",
            status_id.alias("status_id"),
            col("received_at").alias("deleted_at"),
        )
        .filter(col("status_id").isNotNull())
    )
