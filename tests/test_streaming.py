"""Tests for the intermediate output and lifecycle of streaming jobs. All input is synthetic."""

import json
import os
import time
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.functions.times import HOUR
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.sentiment import with_sentiment_scores
from tagtide.operators.watchlist import Watchlist
from tagtide.plans import dashboards, publishing
from tagtide.sources import tables
from tagtide.sources.sinks import ConsoleSink, FileSink
from tagtide.sources.tables import stream_table
from tagtide.sources.topics import FileTopic, Subscription, from_kafka, to_kafka
from tagtide.streaming import processors, publishers
from tagtide.streaming.alerts import NegativeSurges
from tagtide.streaming.dashboards import TopHashtags
from tagtide.streaming.deletes import LiveHashtagCounts
from tagtide.streaming.end_to_end import HashtagPath
from tagtide.streaming.intake import (
    FirstDeliveries,
    OrderedFeed,
    RawQuarantine,
    RecordArchive,
    StatusLanding,
)
from tagtide.streaming.runner import StreamSettings, append_to, for_each_batch
from tagtide.streaming.trends import ClosedHours, HourlyTrend
from tagtide.streaming.waves import HashtagWaves
from tests import plain
from tests.comparing import sorted_rows
from tests.rows import (
    LEXICON,
    add_file,
    time_at,
    make_input_df,
    make_message,
    make_status,
    write_tables,
)


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "progress"), drain=True)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to an input table and returns the table as a stream."""
    return lambda table_name, rows: stream_table(
        spark, add_file(tmp_path / "in", table_name, rows), schemas.TABLES[table_name]
    )


def make_processed_record(hashtag):
    return {"user": "ann", "content": "", "hashtag": hashtag, "timestamp": ""}


def test_tracked_posts_are_keyed_gzipped_and_unescaped(spark, arrive, settings, out):
    rows = [
        make_status(
            1,
            ["ÉTÉ", None],
            id=2**62 + 1,
            content="<p>été 🙂</p>",
            created_at=None,
            account=None,
            language="FR",
        ),
        make_status(2, ["ete"]),
        make_status(3, ["été"], id=None),
    ]
    topic = FileTopic(f"{out}/raw")
    rejected_sink = FileSink(f"{out}/aside")
    publishers.publish_tracked(
        arrive("statuses", rows), topic, rejected_sink, settings, "Été"
    ).wait()

    [(key, value)] = sorted_rows(topic.read(spark).select("msg_key", "msg_value"))
    assert key == b"4611686018427387905"
    assert "été 🙂".encode() in value
    assert json.loads(value) == {
        "id": "4611686018427387905",
        "created_at": "None",
        "lang": "fr",
        "account_acct": None,
        "account_display_name": None,
        "reblog": False,
        "sensitive": False,
        "tags": ["ÉTÉ", None],
        "content_text": "été 🙂",
        "hashtag_tracked": "été",
    }
    [parquet_file] = Path(topic.path).glob("batch=0/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "GZIP"
    assert sorted_rows(
        rejected_sink.read(spark, "delivery_id bigint, reason string")
    ) == [(3, "no_id")]


def test_tracked_records_match_source_statuses(spark, odd_tables, odd_dir):
    expected = [
        (
            row["delivery_id"],
            str(row["id"]),
            str(row["created_at"]),
            (row["language"] or "").lower(),
            row["account"] and row["account"]["acct"],
            row["account"] and row["account"]["display_name"],
            row["reblog"] is not None,
            row["sensitive"] is True,
            ",".join(tag and tag["name"] or "" for tag in row["tags"]),
            plain.clean_html(row["content"]),
            "science",
        )
        for row in odd_tables["statuses"]
        if "science" in plain.extract_hashtags(row)
    ]
    assert sorted_rows(publishing.publish_tracked_hashtag(spark, odd_dir)) == expected


def test_both_sentiment_consumers_score_cleaned_text(spark, odd_tables, odd_dir):
    texts = [
        plain.clean_html(row["content"])
        for row in odd_tables["statuses"]
        if "science" in plain.extract_hashtags(row)
    ]
    lexicon = Lexicon(make_input_df(spark, "lexicon", LEXICON))
    scored_df = with_sentiment_scores(
        spark.createDataFrame(pa.table({"text": texts})), col("text"), lexicon
    )
    label_counts, sign_counts = map(
        Counter, zip(*sorted_rows(scored_df.select("label", "sign_label")))
    )
    expected = [
        (label, label_counts[label], sign_counts[label])
        for label in ("negative", "neutral", "positive")
    ]
    assert (
        sorted_rows(dashboards.sentiment_dashboard_end_to_end(spark, odd_dir))
        == expected
    )


def test_tagged_posts_without_account_or_timestamp_are_rejected(
    spark, arrive, settings, out
):
    rows = [
        make_status(1, [None]),
        make_status(2, ["a"], account=None),
        make_status(3, ["a"], created_at=None),
        make_status(4, [], account=None),
    ]
    topic = FileTopic(f"{out}/raw")
    rejected_sink = FileSink(f"{out}/aside")
    job = publishers.publish_tagged(
        arrive("statuses", rows), topic, rejected_sink, settings
    )
    job.wait()
    counts = job.queries[0].lastProgress.observedMetrics["deliveries"].asDict()
    assert counts == {"received": 4, "published": 1, "passed_over": 1, "set_aside": 2}
    assert sorted_rows(
        topic.read(spark).select("msg_origin", "msg_offset", "msg_key")
    ) == [([1], 0, None)]
    assert sorted_rows(rejected_sink.read(spark, "id bigint, reason string")) == [
        (2, "no_account"),
        (3, "no_created_at"),
    ]


def test_publishers_report_hourly_counts_and_last_published_post(spark, tmp_path):
    rows = [
        make_status(1, ["science"]),
        make_status(2, ["Science"], account=None, content=f"<p>{'é' * 90}</p>"),
        make_status(3, []),
        make_status(3_600, ["art"], content=None),
    ]
    assert sorted_rows(
        publishing.publisher_progress_stream(
            spark, write_tables(tmp_path, statuses=rows)
        )
    ) == [
        ("tagged", time_at(), 3, 1, 1, 1, 1, "ann", "<p>good</p>"),
        ("tagged", time_at(hours=1), 1, 1, 0, 0, 3_600, "ann", None),
        ("tracked", time_at(), 3, 2, 1, 0, 2, None, "é" * 80 + "..."),
        ("tracked", time_at(hours=1), 1, 0, 1, 0, None, None, None),
    ]


def test_ties_break_by_feed_order_when_broker_reorders_messages(
    spark, arrive, settings, out
):
    pipeline = HashtagPath(spark, f"{out}/path")
    pipeline.start(
        arrive("statuses", [make_status(1, ["c", "a"]), make_status(2, ["b"])]),
        drain=True,
    ).wait()
    reversed_df = to_kafka(
        pipeline.processed.read(spark).orderBy(desc("msg_origin")).coalesce(1)
    )
    metadata_columns = {
        "partition": lit(0),
        "offset": monotonically_increasing_id(),
        "timestamp": lit(time_at()),
    }
    kafka_df = reversed_df.withColumns(metadata_columns)
    kafka_df.write.parquet(f"{out}/broker")
    top_hashtags = TopHashtags(spark, f"{out}/board")
    kafka_stream = stream_table(spark, f"{out}/broker", kafka_df.schema)
    top_hashtags.start(from_kafka(kafka_stream), settings, col("msg_origin")).wait()
    assert (
        sorted_rows(top_hashtags.current())
        == sorted_rows(pipeline.current())
        == [(1, "c", 1), (2, "a", 1), (3, "b", 1)]
    )


def test_processed_messages_omit_null_fields(spark, arrive, settings, out):
    raw_stream = arrive(
        "raw_messages", [make_message(0, {"user": "ann", "hashtags": ["A", None]})]
    )
    processors.explode_hashtags(raw_stream, FileTopic(out), settings).wait()
    assert sorted_rows(FileTopic(out).read(spark).select("msg_value")) == [
        (b'{"user":"ann","hashtags":["A",null],"hashtag":"A"}',),
        (b'{"user":"ann","hashtags":["A",null]}',),
    ]


def test_malformed_messages_are_counted_in_observed_metrics(arrive, settings, out):
    messages = [
        make_message(0, {"hashtags": ["a", "b"]}),
        make_message(1, {}),
        make_message(2, b"{"),
        make_message(3, None),
    ]
    job = processors.explode_hashtags(
        arrive("raw_messages", messages), FileTopic(out), settings
    )
    job.wait()
    [query] = job.queries
    assert query.lastProgress.observedMetrics["messages"].asDict() == {
        "read": 4,
        "unreadable": 2,
    }


def test_lowercase_hashtags_supports_custom_schema_and_sink(
    spark, arrive, settings, out
):
    raw_stream = arrive(
        "raw_messages", [make_message(0, {"likes": 3, "hashtags": ["É", "é"]})]
    )
    schema_json = StructType.fromDDL("likes int, hashtags array<string>").json()
    processors.lowercase_hashtags(
        raw_stream, FileSink(out), settings, schema_json
    ).wait()
    assert sorted_rows(spark.read.parquet(out)) == [(3, ["É", "é"], "é")] * 2

    console_job = processors.lowercase_hashtags(
        raw_stream, ConsoleSink(), settings.stage("console")
    )
    console_job.wait()
    assert console_job.queries[0].lastProgress.sink.numOutputRows == 2


def test_every_raw_message_is_forwarded_or_quarantined(
    spark, arrive, odd_tables, settings, out
):
    validator = RawQuarantine(spark, out)
    validator.start(arrive("raw_messages", odd_tables["raw_messages"]), settings).wait()
    combined_df = (
        FileTopic(validator.clean.path)
        .read(spark)
        .drop("msg_origin")
        .union(validator.quarantine.read().drop("reason"))
    )
    assert sorted_rows(combined_df) == sorted_rows(
        make_input_df(spark, "raw_messages", odd_tables["raw_messages"])
    )
    assert dict(sorted_rows(validator.current())) == Counter(
        row[-1] for row in sorted_rows(validator.quarantine.read())
    )


def test_every_processed_message_is_archived_or_counted_as_rejected(
    spark, arrive, odd_tables, settings, out
):
    archive = RecordArchive(spark, out)
    archive.start(
        arrive("processed_messages", odd_tables["processed_messages"]), settings
    ).wait()
    rejected_count = sum(count for _, count in sorted_rows(archive.rejected.read()))
    assert archive.current().count() + rejected_count == len(
        odd_tables["processed_messages"]
    )


def test_ingested_statuses_can_feed_downstream_job(spark, arrive, settings, out):
    payload = {
        "id": "7",
        "created_at": "2025-03-03T00:00:01.000Z",
        "account": {
            "id": "1",
            "username": "ann",
            "acct": "ann@one.example",
            "display_name": "Ann",
        },
        "reblog": {"id": "5", "acct": "bob"},
        "tags": [{"name": "Art", "url": "ignored"}],
        "content": "<p>good</p>",
    }
    line = {
        "line_id": 1,
        "received_at": time_at(seconds=1),
        "event_name": "update",
        "payload": json.dumps(payload),
    }
    ingestion = StatusLanding(spark, f"{out}/landing")
    ingestion.start(
        arrive("feed_lines", [line, line, line | {"line_id": 2, "payload": "{"}]),
        settings,
    ).wait()
    expected = make_status(1, ["Art"], id=7, reblog={"id": 5, "acct": "bob"})
    assert sorted_rows(ingestion.current()) == sorted_rows(
        make_input_df(spark, "statuses", [expected])
    )
    assert sorted_rows(ingestion.quarantine.read()) == [
        (2, time_at(seconds=1), "{", "unreadable")
    ]

    pipeline = HashtagPath(spark, f"{out}/path")
    pipeline.start(
        stream_table(spark, ingestion.statuses.path, schemas.STATUS), drain=True
    ).wait()
    assert sorted_rows(pipeline.top_hashtags.current()) == [(1, "Art", 1)]


def test_hashtag_outside_top_n_retains_its_count(spark, arrive, settings, out):
    top_hashtags = TopHashtags(spark, out, limit=1)
    assert sorted_rows(top_hashtags.current()) == []
    top_hashtags.start(
        arrive(
            "processed_messages",
            [
                make_message(offset, make_processed_record(tag))
                for offset, tag in enumerate("baa")
            ],
        ),
        settings,
    ).wait()
    assert sorted_rows(top_hashtags.current()) == [(1, "a", 2)]
    top_hashtags.start(
        arrive("processed_messages", [make_message(3, make_processed_record("b"))]),
        settings,
    ).wait()
    assert sorted_rows(top_hashtags.current()) == [(1, "b", 2)]


def test_post_is_late_only_after_one_hour_grace_period(spark, arrive, settings, out):
    rows = [
        make_status(1, ["a"], received_at=time_at(hours=2)),
        make_status(2, ["a"], received_at=time_at(hours=2, microseconds=1)),
        make_status(3, ["a"], created_at=None),
        make_status(4, ["b"], id=1),
    ]
    trend = HourlyTrend(spark, out)
    trend.start(arrive("statuses", rows), settings).wait()
    assert sorted_rows(trend.current()) == [(time_at(), "a", 1, 1)]
    assert sorted_rows(trend.side_output.read().select("id", "reason")) == [
        (2, "late"),
        (3, "undated"),
    ]


@pytest.fixture
def closed_after(spark, arrive, settings, out):
    """Return a function that processes statuses and returns the windows finalized so far by a one-hour watermark."""

    def process_statuses(*rows):
        hourly_counts = ClosedHours(spark, out, wait=HOUR)
        hourly_counts.start(arrive("statuses", list(rows)), settings).wait()
        return sorted_rows(
            hourly_counts.current()
            .filter(~col("is_open"))
            .select("window_start", "hashtag", "posts")
        )

    return process_statuses


def make_untagged_status(delivery_id, **time_offset):
    return make_status(
        delivery_id,
        [],
        created_at=time_at(**time_offset),
        received_at=time_at(**time_offset),
    )


def test_window_finalized_by_watermark_is_not_reopened(spark, out, closed_after):
    assert (
        closed_after(make_status(1, ["a"]), make_untagged_status(2, minutes=119)) == []
    )
    assert closed_after(
        make_status(3, ["a"]),
        make_status(4, ["a"], id=1),
        make_untagged_status(5, hours=3),
    ) == [(time_at(), "a", 2)]
    assert closed_after(make_status(6, ["a"]), make_untagged_status(7, hours=9)) == [
        (time_at(), "a", 2)
    ]
    assert sorted_rows(ClosedHours(spark, out).late.read()) == [(time_at(), "a", 6)]


def test_future_dated_post_does_not_finalize_windows(closed_after):
    assert (
        closed_after(
            make_status(1, ["a"]), make_status(2, ["a"], created_at=time_at(days=9_000))
        )
        == []
    )
    assert closed_after(make_status(3, ["a"]), make_untagged_status(4, hours=3)) == [
        (time_at(), "a", 3)
    ]


def test_late_post_merges_two_sessions(spark, arrive, settings, out):
    def make_post(delivery_id, minutes, account_id):
        return make_status(
            delivery_id,
            ["a"],
            created_at=time_at(minutes=minutes),
            account_id=account_id,
        )

    sessions = HashtagWaves(spark, out)
    sessions.start(
        arrive(
            "statuses",
            [
                make_post(1, 0, 1),
                make_post(2, 20, 2),
                make_post(3, 80, 1),
                make_post(4, 111, 1),
            ],
        ),
        settings,
    ).wait()
    assert len(sorted_rows(sessions.current())) == 3
    sessions.start(arrive("statuses", [make_post(5, 50, None)]), settings).wait()
    assert sorted_rows(sessions.current()) == [
        ("a", time_at(), time_at(minutes=80), 4, 2),
        ("a", time_at(minutes=111), time_at(minutes=111), 1, 1),
    ]


def test_alert_fires_once_on_third_negative_post(spark, arrive, settings, out):
    alerts = NegativeSurges(spark, out)
    lexicon = Lexicon(make_input_df(spark, "lexicon", LEXICON))
    watchlist = Watchlist(make_input_df(spark, "watchlist", [{"hashtag": "A"}]))

    def process_negative_posts(*delivery_ids, **overrides):
        rows = [
            make_status(delivery_id, ["a", "b"], content="bad", **overrides)
            for delivery_id in delivery_ids
        ]
        alerts.start(arrive("statuses", rows), lexicon, watchlist, settings).wait()
        return sorted_rows(alerts.current())

    assert process_negative_posts(1, 2) == process_negative_posts(3, id=2) == []
    assert (
        process_negative_posts(5, 4)
        == process_negative_posts(6, 7, 8)
        == [("a", time_at(), 4, time_at(seconds=4))]
    )


def test_live_counts_apply_edits_and_out_of_order_deletes(spark, arrive, settings, out):
    counts = LiveHashtagCounts(spark, out)

    def process_changes(statuses, deleted_ids):
        delete_events = [
            {"status_id": status_id, "deleted_at": time_at()}
            for status_id in deleted_ids
        ]
        counts.start(
            arrive("statuses", statuses),
            arrive("status_deletes", delete_events),
            settings,
        ).wait()
        return sorted_rows(counts.current())

    assert process_changes([make_status(1, ["old"])], [3]) == [("old", 1, 0)]
    assert process_changes(
        [make_status(2, ["new"], id=1), make_status(3, ["new"])], []
    ) == [("new", 1, 1)]


def test_running_pipeline_processes_new_input_and_fresh_start_ignores_prior_state(
    spark, arrive, out
):
    def wait_for(expected):
        deadline = time.monotonic() + 120
        while sorted_rows(pipeline.top_hashtags.current()) != expected:
            assert time.monotonic() < deadline and all(
                query.isActive for query in job.queries
            )
            time.sleep(0.2)

    pipeline = HashtagPath(spark, out)
    job = pipeline.start(
        arrive("statuses", [make_status(1, ["a"])]), interval="200 milliseconds"
    )
    try:
        wait_for([(1, "a", 1)])
        arrive("statuses", [make_status(2, ["b", "b"])])
        wait_for([(1, "b", 2), (2, "a", 1)])
    finally:
        job.stop()

    assert HashtagPath(spark, out).folder == pipeline.folder
    assert sorted_rows(HashtagPath(spark, out, fresh=True).top_hashtags.current()) == []
    assert len(sorted_rows(pipeline.top_hashtags.current())) == 2


def test_output_cannot_be_reused_with_different_checkpoint(arrive, settings, out):
    status_stream = arrive("statuses", [make_status(1)])
    append_to(FileSink(out), status_stream, settings).wait()
    with pytest.raises(ValueError, match="another checkpoint"):
        append_to(FileSink(out), status_stream, settings.stage("other"))


def test_query_failure_stops_all_queries_in_job(arrive, tmp_path, out):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("out of luck")

    status_stream = arrive("statuses", [make_status(1)])
    long_running_settings = StreamSettings(str(tmp_path / "progress"))
    job = append_to(
        FileSink(out), status_stream, long_running_settings.stage("sound")
    ) + for_each_batch(
        status_stream, fail_batch, [], long_running_settings.stage("bad")
    )
    with pytest.raises(StreamingQueryException, match="out of luck"):
        job.wait()
    assert not any(query.isActive for query in job.queries)


def test_latest_starting_offset_skips_only_messages_before_first_run(
    spark, tmp_path, settings, out
):
    def publish_and_consume(*messages):
        topic = FileTopic(add_file(tmp_path, "raw_messages", list(messages)))
        append_to(
            FileSink(out),
            topic.stream(spark, Subscription(settings.checkpoint, "latest")),
            settings,
        ).wait()
        return sorted_rows(
            FileSink(out).read(spark, "msg_partition bigint, msg_offset bigint")
        )

    assert publish_and_consume(make_message(5, b"old")) == []
    assert publish_and_consume(
        make_message(6, b"new"), make_message(0, b"new", partition=1)
    ) == [(0, 6), (1, 0)]


def test_consumer_resumes_after_unprocessed_messages_expire(
    spark, tmp_path, settings, out
):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("out of luck")

    topic = FileTopic(add_file(tmp_path, "raw_messages", [make_message(0, b"expired")]))
    with pytest.raises(StreamingQueryException):
        for_each_batch(
            topic.stream(spark, Subscription(settings.checkpoint)),
            fail_batch,
            [],
            settings,
        ).wait()
    add_file(tmp_path, "raw_messages", [make_message(1, b"kept")])
    Path(topic.path, "part-0.parquet").unlink()
    append_to(
        FileSink(out), topic.stream(spark, Subscription(settings.checkpoint)), settings
    ).wait()
    assert sorted_rows(FileSink(out).read(spark, "msg_offset bigint")) == [(1,)]


def test_backlog_is_split_into_size_limited_batches(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(tables, "_BACKLOG_BATCH_BYTES", 1)
    for offset in range(3):
        add_file(tmp_path, "raw_messages", [make_message(offset, b"")])
    batch_sizes = []
    message_stream = tables.DataFolder(spark, str(tmp_path)).stream("raw_messages")
    for_each_batch(
        message_stream,
        lambda batch_df, batch_id: batch_sizes.append(batch_df.count()),
        [],
        settings,
    ).wait()
    assert batch_sizes == [1, 1, 1]


def test_file_with_old_modification_time_is_still_read(
    spark, tmp_path, arrive, settings, out
):
    archive = RecordArchive(spark, out)
    archive.start(
        arrive("processed_messages", [make_message(0, make_processed_record("a"))]),
        settings,
    ).wait()
    message_stream = arrive(
        "processed_messages", [make_message(1, make_processed_record("b"))]
    )
    os.utime(tmp_path / "in/processed_messages.parquet/part-1.parquet", (1e9, 1e9))
    archive.start(message_stream, settings).wait()
    assert sorted_rows(archive.current().select("hashtag")) == [("a",), ("b",)]


def test_out_of_order_first_delivery_fails_deduplication_unless_feed_is_ordered(
    spark, arrive, settings, out
):
    deduplicator = FirstDeliveries(spark, f"{out}/direct")
    for _ in range(2):
        deduplicator.start(arrive("statuses", [make_status(5, id=1)]), settings).wait()
    status_stream = arrive("statuses", [make_status(4, id=1)])
    with pytest.raises(StreamingQueryException, match="order-feed"):
        deduplicator.start(status_stream, settings).wait()

    ordered_feed = OrderedFeed(spark, f"{out}/ordered")
    deduplicator = FirstDeliveries(spark, f"{out}/firsts")
    ordered_feed.start(status_stream, settings.stage("order")).wait()
    deduplicator.start(
        stream_table(spark, ordered_feed.statuses.path, schemas.STATUS, 1),
        settings.stage("firsts"),
    ).wait()
    assert sorted_rows(deduplicator.current().select("delivery_id")) == [(4,)]


def test_default_trigger_interval_is_two_seconds(arrive, tmp_path, out):
    job = append_to(
        FileSink(out),
        arrive("statuses", []),
        StreamSettings(str(tmp_path / "progress")),
    )
    try:
        assert job.queries[0]._jsq.streamingQuery().trigger().intervalMs() == 2_000
    finally:
        job.stop()
