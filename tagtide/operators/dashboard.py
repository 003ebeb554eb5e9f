"""Hashtag dashboard views over processed records, either newly decoded or read from the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    lit,
    lower,
    min_by,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unhex,
    unix_micros,
)

from tagtide.functions.text import join_with_commas
from tagtide.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    parse_record_time,
    add_micros,
)
from tagtide.operators.joins import broadcast_if_small
from tagtide.operators.messages import (
    ARRIVAL_ORDER_COLUMNS,
    POSITION_COLUMNS,
    REQUIRED_FIELDS,
    arrival_order,
    get_valid_processed_records,
)
from tagtide.operators.ranking import last_n_overall, top_n_overall, top_n_per_group
from tagtide.workspace import checkpoint

TOP_HASHTAGS = 10
LATEST_ROWS = 20


def hashtag_counts(records: DataFrame) -> DataFrame:
    """Return the record `count` and earliest `msg_time` per case-sensitive hashtag."""
    return records.groupBy("hashtag").agg(
        F.count("*").alias("count"), F.min("msg_time").alias("msg_time")
    )


def top_hashtags(records: DataFrame, limit: int = TOP_HASHTAGS) -> DataFrame:
    """Count hashtags in stored records and rank them with `get_top_hashtags`.

    Counts and earliest timestamps need no sort. Remaining ties are broken by partition and offset, which
    are read in a second scan filtered to the top hashtags' earliest timestamps.
    """
    counts = checkpoint(hashtag_counts(records))
    first_seen_times = (
        counts.orderBy(desc("count"), "msg_time")
        .select(unix_micros("msg_time"))
        .take(limit)
    )
    first_arrivals = (
        records.filter(
            col("msg_time").isin(
                [timestamp_micros(lit(micros)) for (micros,) in first_seen_times]
            )
        )
        .groupBy("hashtag", "msg_time")
        .agg(F.min(arrival_order()).alias("first_arrival"))
    )
    return get_top_hashtags(counts.join(first_arrivals, ["hashtag", "msg_time"]), limit)


def running_hashtag_counts(
    records: DataFrame, arrival: Column | None = None
) -> DataFrame:
    """Compute each hashtag's `count` and `first_arrival` in a single aggregation, suitable for stateful streaming."""
    first_arrival = F.min(arrival_order() if arrival is None else arrival).alias(
        "first_arrival"
    )
    # The empty `collect_list` makes Spark use object hash aggregation for the arrays instead of sorting the rows.
    count = F.count("*") + size(collect_list(lit(None).cast("int")))
    return records.groupBy("hashtag").agg(count.alias("count"), first_arrival)


def get_top_hashtags(counts: DataFrame, limit: int = TOP_HASHTAGS) -> DataFrame:
    """Return the hashtags with the highest `count`, breaking ties by earliest `first_arrival`."""
    return top_n_overall(counts, [desc("count"), "first_arrival"], limit)


def select_display_fields(
    records: DataFrame, arrival: Column | None = None
) -> DataFrame:
    """Select the columns displayed in the latest rows table, plus the `arrival` sort key."""
    sort_key = arrival_order() if arrival is None else arrival
    return records.select(
        *REQUIRED_FIELDS, "sentiment_polarity", sort_key.alias("arrival")
    )


def latest_rows(display_df: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    """Return the latest `select_display_fields` rows by arrival. A post occupies one row per hashtag."""
    return last_n_overall(display_df, "arrival", limit)


def latest_posts(processed_messages: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    """Return the latest posts by first record arrival, aggregating each post's records into one row.

    Posts are keyed by a SHA-256 digest to avoid shuffling text, which is re-read only for the selected posts.
    """
    key_columns = ("user", "content", "timestamp")
    lengths = [octet_length(name) for name in key_columns]
    digest = unhex(sha2(concat_ws(":", *lengths, *key_columns), 256))
    post_hashtags = checkpoint(
        get_valid_processed_records(processed_messages)
        .groupBy(digest.alias("post"), "hashtag")
        .agg(
            F.count("*").alias("records"),
            F.min(struct(*ARRIVAL_ORDER_COLUMNS)).alias("first"),
        )
    )
    latest = last_n_overall(
        post_hashtags.groupBy("post").agg(F.min("first").alias("arrival")),
        "arrival",
        limit,
    )
    hashtags_csv = join_with_commas(sort_array(collect_list("hashtag")))
    summaries = checkpoint(
        post_hashtags.join(
            broadcast_if_small(latest.select("post", "place", "arrival.*"), limit),
            "post",
        )
        .groupBy("place", *POSITION_COLUMNS)
        .agg(hashtags_csv.alias("hashtags_csv"), F.sum("records").alias("records"))
    )
    positions = broadcast_if_small(summaries.select(*POSITION_COLUMNS), limit)
    first_records = get_valid_processed_records(
        processed_messages.join(positions, list(POSITION_COLUMNS), "semi")
    )
    return first_records.join(summaries, list(POSITION_COLUMNS)).select(
        "place", *key_columns, "hashtags_csv", "records"
    )


def case_insensitive_hashtag_counts(records: DataFrame) -> DataFrame:
    """Count records per case-insensitive hashtag, with the most frequent spelling as `display`."""
    spelling_counts = records.groupBy(col("hashtag").alias("spelling")).agg(
        F.count("*").alias("records")
    )
    return spelling_counts.groupBy(lower("spelling").alias("hashtag")).agg(
        F.sum("records").alias("count"),
        F.count("*").alias("spellings"),
        min_by("spelling", struct(-col("records"), "spelling")).alias("display"),
        F.max("records").alias("display_count"),
    )


def window_counts(
    records: DataFrame, duration: int = HOUR, slide: int = 15 * MINUTE
) -> DataFrame:
    """Count records per lowercased hashtag in sliding event-time windows of `duration` that start every `slide`.

    Records are pre-aggregated per slide interval, and only those counts are exploded into the overlapping windows.
    """
    if duration % slide:
        raise ValueError("A window's length must be a whole number of steps.")
    slide_start = floor_time(parse_record_time(col("timestamp")), slide)
    slide_counts = records.groupBy(
        slide_start.alias("step_start"), lower("hashtag").alias("hashtag")
    ).count()
    window_starts = array_compact(
        array(
            *[add_micros("step_start", -offset) for offset in range(0, duration, slide)]
        )
    )
    return (
        slide_counts.withColumn("window_start", explode(window_starts))
        .groupBy("window_start", "hashtag")
        .agg(F.sum("count").alias("count"))
    )


def leading_per_window(counts: DataFrame, limit: int = TOP_HASHTAGS) -> DataFrame:
    """Return the most frequent hashtags per window of `window_counts`, breaking ties by code point order."""
    ranked = top_n_per_group(
        counts, ["window_start"], [desc("count"), "hashtag"], limit
    )
    return ranked.select("window_start", "rank", "hashtag", "count")
