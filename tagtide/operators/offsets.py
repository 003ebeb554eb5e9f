"""Delivery audits: offset gaps, consumer positions and lag, and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
)

from tagtide.functions.times import SECOND, micros_between, utc_day
from tagtide.operators.joins import skew_safe_join
from tagtide.operators.running import with_running_aggregates
from tagtide.workspace import checkpoint_with_count

READER_KEYS = ["reader_group", "msg_partition"]
_READERS_PER_BLOCK = 1_000

# Candidate watermark delays: 1 minute, 10 minutes, 1 hour, 6 hours and 1 day.
WAIT_SECONDS = (60, 600, 3_600, 21_600, 86_400)


def find_offset_gaps(messages: DataFrame, block_bits: int = 16) -> DataFrame:
    """Find offset gaps in each partition, with the message timestamps before and after each gap.

    Topics have few partitions, so each is split into blocks of `2 ** block_bits` offsets for parallelism.
    Gaps are detected within each block, and between blocks using their first and last messages.
    """
    offset = col("msg_offset")
    time = col("msg_time")
    with_block = messages.withColumn("block", shiftright(offset, block_bits))
    message_ranges = with_block.withColumns(
        {"low": offset, "low_time": time, "high": offset, "high_time": time}
    )
    block_ranges = with_block.groupBy("msg_partition", "block").agg(
        F.min(offset).alias("low"),
        min_by(time, offset).alias("low_time"),
        F.max(offset).alias("high"),
        max_by(time, offset).alias("high_time"),
    )
    return _find_gaps(message_ranges, ["msg_partition", "block"]).unionByName(
        _find_gaps(block_ranges, ["msg_partition"])
    )


def _find_gaps(offset_ranges: DataFrame, partition_keys: list[str]) -> DataFrame:
    offset_window = Window.partitionBy(*partition_keys).orderBy("low")
    prev_offset = F.lag("high").over(offset_window)
    return offset_ranges.select(
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (col("low") - 1).alias("last_missing"),
        (col("low") - prev_offset - 1).alias("missing"),
        F.lag("high_time").over(offset_window).alias("time_before"),
        col("low_time").alias("time_after"),
    ).filter(col("missing") > 0)


def get_start_offsets(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the start offset per consumer group and partition: the latest commit, or else the earliest offset."""
    latest_commits = commits.groupBy(*READER_KEYS).agg(
        F.max(struct("committed_at", "next_offset")).alias("commit")
    )
    consumer_groups, group_count = checkpoint_with_count(
        commits.select("reader_group").distinct()
    )
    # Cross join consumer groups with partitions in blocks, so that no task has to hold all groups.
    num_blocks = 1 + group_count // _READERS_PER_BLOCK
    return (
        messages.groupBy("msg_partition")
        .agg(F.min("msg_offset").alias("oldest"))
        .withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .join(
            consumer_groups.withColumn(
                "block", pmod(F.hash("reader_group"), lit(num_blocks))
            ),
            "block",
        )
        .join(latest_commits, READER_KEYS, "left")
        .select(
            *READER_KEYS, coalesce("commit.next_offset", "oldest").alias("start_offset")
        )
    )


def get_pending_messages(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Return each message once for every `reader_group` that has not consumed it yet."""
    return (
        skew_safe_join(messages, start_offsets, ["msg_partition"])
        .filter(col("msg_offset") >= col("start_offset"))
        .drop("start_offset")
    )


def catch_up_report(start_offsets: DataFrame, pending: DataFrame) -> DataFrame:
    """Report the pending message count, end offset and lost offset count per consumer group and partition."""
    pending_stats = pending.groupBy(*READER_KEYS).agg(
        count("*").alias("found"), (F.max("msg_offset") + 1).alias("after_last")
    )
    end_offset = coalesce("after_last", "start_offset")
    message_count = coalesce("found", lit(0))
    return start_offsets.join(pending_stats, READER_KEYS, "left").select(
        *READER_KEYS,
        "start_offset",
        end_offset.alias("end_offset"),
        message_count.alias("messages"),
        (end_offset - col("start_offset") - message_count).alias("lost"),
    )


def daily_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the mean and maximum offset lag at commit time per consumer group, partition and UTC day.

    A join would pair each commit with every earlier message. Instead, commits and messages are unioned
    and sorted by time, and a running maximum gives the partition's latest offset at each commit.
    """
    events = messages.select(
        "msg_partition", col("msg_time").alias("time"), "msg_offset"
    ).unionByName(
        commits.distinct().withColumnRenamed("committed_at", "time"),
        allowMissingColumns=True,
    )
    with_max_offset = with_running_aggregates(
        events.withColumn("is_commit", col("msg_offset").isNull()),
        [
            "msg_partition",
            "time",
            "is_commit",
            "msg_offset",
            "reader_group",
            "next_offset",
        ],
        F.max,
        {"newest": struct("msg_partition", "msg_offset")},
    )
    lag = greatest(col("newest.msg_offset") + 1 - col("next_offset"), lit(0))
    return (
        with_max_offset.filter("is_commit")
        .groupBy(*READER_KEYS, utc_day("time").alias("day"))
        .agg(
            count("*").alias("commits"),
            avg(lag).alias("mean_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def count_late_deliveries(
    statuses: DataFrame, watermark_delays: Sequence[int] = WAIT_SECONDS
) -> DataFrame:
    """For each delay in seconds, count deliveries that trail the running maximum event time by more than that."""
    deliveries = statuses.select("delivery_id", "created_at").filter(
        col("created_at").isNotNull()
    )
    with_max_event_time = with_running_aggregates(
        deliveries, ["delivery_id"], F.max, {"newest": col("created_at")}
    )
    lag = micros_between("created_at", "newest")
    delay_stats = [
        struct(
            lit(delay).alias("wait_seconds"),
            count("*").alias("deliveries"),
            count_if(lag > delay * SECOND).alias("late"),
        )
        for delay in watermark_delays
    ]
    return (
        with_max_event_time.agg(array(*delay_stats).alias("audits"))
        .select(inline("audits"))
        .withColumn("late_share", try_divide("late", "deliveries"))
    )
