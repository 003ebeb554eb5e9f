"""Test that streaming jobs match their single-batch output when run in several micro-batches with a crash and restart."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtide import schemas
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import POSITION_COLUMNS
from tagtide.operators.offsets import find_offset_gaps
from tagtide.operators.watchlist import Watchlist
from tagtide.plans import sql
from tagtide.plans.catalog import QUERIES
from tagtide.session import session_defaults
from tagtide.sources import tables
from tagtide.sources.batch_tables import AppendTable, RetentionCleaner, MergedTable
from tagtide.sources.sinks import FileSink
from tagtide.sources.tables import DataFolder, stream_table
from tagtide.sources.topics import FileTopic
from tagtide.streaming import processors, publishers
from tagtide.streaming.alerts import NegativeSurges
from tagtide.streaming.dashboards import LatestRows, SentimentChart, TopHashtags
from tagtide.streaming.deletes import LiveHashtagCounts, QuickDeletes
from tagtide.streaming.end_to_end import HashtagPath, SentimentPath
from tagtide.streaming.intake import (
    DeleteLanding,
    FirstDeliveries,
    RawQuarantine,
    RecordArchive,
    StatusLanding,
)
from tagtide.streaming.runner import StreamSettings
from tagtide.streaming.serving import HashtagSentiment, KeyedRecords
from tagtide.streaming.trends import ClosedHours, HashtagHeat, HourlyTrend, SlidingTrend
from tagtide.streaming.waves import HashtagWaves
from tests.comparing import assert_same_result, sorted_rows, run_sql
from tests.rows import add_file, write_tables

NUM_PARTS = 3


@pytest.fixture
def check_restart(spark, odd_tables, odd_dir, tmp_path, monkeypatch):
    """Return a check that `run(source, work_dir)` gives the same results in one batch as incrementally with a restart."""
    monkeypatch.setattr(MergedTable, "FAN_IN", 2)
    monkeypatch.setattr(RetentionCleaner, "RETENTION_SECONDS", 0)
    full_dataset = DataFolder(spark, odd_dir)
    static_sources = {
        "lexicon": lambda: Lexicon(full_dataset.read("lexicon")),
        "watchlist": lambda: Watchlist(full_dataset.read("watchlist")),
    }

    def make_source(data_dir):
        def source(name):
            if name in static_sources:
                return static_sources[name]()
            return stream_table(
                spark, f"{data_dir}/{name}.parquet", schemas.TABLES[name], batch_limit=1
            )

        return source

    def write_input_part(part, in_order):
        for name, rows in odd_tables.items():
            if not (in_order and name == "statuses"):
                rows = random.Random(1).sample(rows, len(rows))
            part_rows = rows[
                len(rows) * part // NUM_PARTS : len(rows) * (part + 1) // NUM_PARTS
            ]
            table_path = add_file(tmp_path / "parts", name, part_rows)
            os.utime(f"{table_path}/part-{part}.parquet", (1e9 + part, 1e9 + part))

    def check(run, in_order=False):
        expected_dfs = run(make_source(odd_dir), str(tmp_path / "once"))
        for part in range(NUM_PARTS - 1):
            write_input_part(part, in_order)
        run(make_source(tmp_path / "parts"), str(tmp_path / "restarted"))
        remove_last_commit(tmp_path / "restarted")
        write_input_part(NUM_PARTS - 1, in_order)
        for actual_df, expected_df in zip(
            run(make_source(tmp_path / "parts"), str(tmp_path / "restarted")),
            expected_dfs,
        ):
            assert not expected_df.isEmpty()
            assert_same_result(actual_df, expected_df)

    return check


def remove_last_commit(work_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(work_dir.rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(file.name) for file in commit_dir.iterdir() if file.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_drain_settings(work_dir: str) -> StreamSettings:
    return StreamSettings(f"{work_dir}/progress", drain=True)


def read_contiguous_messages(spark, topic: FileTopic):
    """Assert that the topic has no missing or duplicate offsets, and return its messages without the position columns."""
    messages_df = topic.read(spark)
    assert (
        find_offset_gaps(messages_df).isEmpty()
        and messages_df.select(*POSITION_COLUMNS).distinct().count()
        == messages_df.count()
    )
    return messages_df.drop(*POSITION_COLUMNS)


def run_table_job(spark, job_class, inputs, outputs):
    def run(source, work_dir):
        job = job_class(spark, work_dir)
        job.start(*map(source, inputs), make_drain_settings(work_dir)).wait()
        side_tables: list[AppendTable] = [getattr(job, name) for name in outputs]
        return [job.current(), *(table.read() for table in side_tables)]

    return run


@pytest.mark.parametrize(
    ("job_class", "inputs", "outputs"),
    [
        (StatusLanding, ["feed_lines"], ["quarantine"]),
        (DeleteLanding, ["feed_lines"], []),
        (RawQuarantine, ["raw_messages"], ["clean", "quarantine"]),
        (RecordArchive, ["processed_messages"], ["rejected"]),
        (KeyedRecords, ["raw_messages"], []),
        (TopHashtags, ["processed_messages"], []),
        (LatestRows, ["processed_messages"], []),
        (SentimentChart, ["raw_messages", "lexicon"], []),
        (HashtagSentiment, ["processed_messages"], []),
        (SlidingTrend, ["processed_messages"], []),
        (LiveHashtagCounts, ["statuses", "status_deletes"], []),
        (QuickDeletes, ["statuses", "status_deletes"], []),
    ],
)
def test_table_job_restart_with_out_of_order_input(
    spark, check_restart, job_class, inputs, outputs
):
    check_restart(run_table_job(spark, job_class, inputs, outputs))


@pytest.mark.parametrize(
    ("job_class", "inputs", "outputs"),
    [
        (FirstDeliveries, ["statuses"], []),
        (HourlyTrend, ["statuses"], ["side_output"]),
        (HashtagHeat, ["statuses"], []),
        (HashtagWaves, ["statuses"], []),
        (NegativeSurges, ["statuses", "lexicon", "watchlist"], []),
    ],
)
def test_table_job_restart_with_ordered_input(
    spark, check_restart, job_class, inputs, outputs
):
    check_restart(run_table_job(spark, job_class, inputs, outputs), in_order=True)


@pytest.mark.parametrize(
    ("start", "inputs", "kind"),
    [
        (processors.explode_hashtags, ["raw_messages"], FileTopic),
        (processors.score_hashtags, ["raw_messages", "lexicon"], FileTopic),
        (processors.lowercase_hashtags, ["raw_messages"], FileSink),
        (processors.report_sentiment, ["raw_messages", "lexicon"], FileSink),
    ],
)
def test_processor_restart(spark, check_restart, start, inputs, kind):
    def run(source, work_dir):
        start(
            *map(source, inputs), kind(f"{work_dir}/out"), make_drain_settings(work_dir)
        ).wait()
        if kind is FileTopic:
            return [read_contiguous_messages(spark, FileTopic(f"{work_dir}/out"))]
        return [spark.read.parquet(f"{work_dir}/out").drop("batch")]

    check_restart(run)


def test_scoring_restart_with_lexicon_too_large_to_broadcast(
    spark, no_broadcast, check_restart
):
    def run(source, work_dir):
        topic = FileTopic(f"{work_dir}/out")
        processors.score_hashtags(
            source("raw_messages"),
            source("lexicon"),
            topic,
            make_drain_settings(work_dir),
        ).wait()
        return [read_contiguous_messages(spark, topic)]

    check_restart(run)


def test_publisher_progress_matches_written_message_count(spark, check_restart):
    def run(source, work_dir):
        topic = FileTopic(f"{work_dir}/raw")
        progress = publishers.PublisherProgress(spark, f"{work_dir}/report")
        publishers.publish_tagged(
            source("statuses"),
            topic,
            FileSink(f"{work_dir}/bad"),
            make_drain_settings(work_dir),
            progress,
        ).wait()
        assert sorted_rows(progress.current().agg(F.sum("published"))) == [
            (topic.read(spark).count(),)
        ]
        return [progress.current()]

    check_restart(run)


def test_hourly_totals_including_late_posts_are_independent_of_batching(
    spark, check_restart
):
    def run(source, work_dir):
        job = ClosedHours(spark, work_dir)
        job.start(source("statuses"), make_drain_settings(work_dir)).wait()
        assert sorted_rows(job.current().agg(F.sum("late_posts"))) == [
            (job.late.read().count(),)
        ]
        return [
            job.current()
            .withColumn("posts", col("posts") + col("late_posts"))
            .drop("late_posts")
        ]

    check_restart(run)


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_posts_stream",
        "hashtag_trend_stream",
        "hashtag_heat_stream",
        "hashtag_waves_stream",
        "negative_surge_alerts_stream",
    ],
)
def test_out_of_order_backlog_is_processed_in_ordered_batches(
    spark, odd_tables, tmp_path, monkeypatch, name
):
    shuffled_statuses = random.Random(2).sample(
        odd_tables["statuses"], len(odd_tables["statuses"])
    )
    data_dir = write_tables(
        tmp_path, **odd_tables | {"statuses": shuffled_statuses[::2]}
    )
    add_file(tmp_path, "statuses", shuffled_statuses[1::2])
    monkeypatch.setattr(tables, "_BACKLOG_BATCH_BYTES", 1)
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = QUERIES[name](spark, data_dir)
    assert any("batch=3" in file for file in result_df.inputFiles())
    assert_same_result(result_df, run_sql(sql.build_statement(name), data_dir))


def test_hashtag_pipeline_restart(spark, check_restart):
    def run(source, work_dir):
        pipeline = HashtagPath(spark, work_dir)
        pipeline.start(source("statuses"), drain=True).wait()
        rejected_df = spark.read.parquet(pipeline.set_aside.path).drop("batch")
        sink_dfs = [
            read_contiguous_messages(spark, pipeline.raw),
            read_contiguous_messages(spark, pipeline.processed),
            rejected_df,
        ]
        return [
            *sink_dfs,
            pipeline.top_hashtags.current(),
            pipeline.latest_rows.current(),
        ]

    check_restart(run)


def test_sentiment_pipeline_restart(spark, check_restart):
    def run(source, work_dir):
        pipeline = SentimentPath(spark, work_dir)
        pipeline.start(source("statuses"), source("lexicon"), drain=True).wait()
        report_df = spark.read.parquet(pipeline.report.path).join(
            pipeline.raw.read(spark), list(POSITION_COLUMNS), "full"
        )
        return [
            read_contiguous_messages(spark, pipeline.raw),
            report_df.drop("batch", *POSITION_COLUMNS),
            pipeline.current(),
        ]

    check_restart(run)
