"""Test that batch loads are idempotent, order-independent and resumable."""

import pytest

from tagtide.loads.backfill import SentimentBackfill
from tagtide.loads.catch_up import CatchUp
from tagtide.loads.post_store import PostStore
from tagtide.operators.lexicon import Lexicon
from tagtide.sources.batch_tables import RetentionCleaner, MergedTable
from tagtide.sources.files import Location
from tagtide.streaming.intake import RecordArchive
from tests.comparing import assert_same_result, sorted_rows
from tests.rows import (
    LEXICON,
    time_at,
    make_lexicon_entry,
    make_input_df,
    make_message,
    make_status,
)


def test_post_store_is_idempotent_and_independent_of_batching_and_order(
    spark, odd_tables, tmp_path, monkeypatch
):
    def load_slice(store, row_slice):
        store.load(
            *[
                make_input_df(spark, name, odd_tables[name][row_slice])
                for name in ("statuses", "status_deletes")
            ]
        )

    monkeypatch.setattr(MergedTable, "FAN_IN", 2)
    full_store = PostStore(spark, str(tmp_path / "once"))
    incremental_store = PostStore(spark, str(tmp_path / "parts"))
    load_slice(full_store, slice(None))
    for start in (2, 0, 0, 1, 2):
        load_slice(incremental_store, slice(start, None, 3))
    assert_same_result(incremental_store.current(), full_store.current())


def test_deduplicates_deliveries_across_loads(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    for delivery_ids in ([1], [1, 2], [2, 3]):
        statuses_df = make_input_df(
            spark,
            "statuses",
            [make_status(delivery_id, id=9) for delivery_id in delivery_ids],
        )
        store.load(statuses_df, make_input_df(spark, "status_deletes", []))
    assert sorted_rows(store.current().select("id", "delivery_id", "deliveries")) == [
        (9, 3, 3)
    ]


def load_days(spark, archive, batch_id, *days):
    record = {
        "user": "ann",
        "content": "é",
        "hashtag": "aA"[batch_id % 2],
        "timestamp": "",
    }
    messages = [
        make_message(10 * batch_id + day, record, msg_time=time_at(days=day))
        for day in days
    ]
    archive.load(
        make_input_df(
            spark, "processed_messages", [*messages, make_message(-1 - batch_id, b"")]
        ),
        batch_id,
    )


def test_compaction_writes_one_file_per_day_and_skips_unchanged_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(RetentionCleaner, "RETENTION_SECONDS", 0)
    archive = RecordArchive(spark, str(tmp_path), compact_every=2)
    load_days(spark, archive, 0, 0, 1)
    load_days(spark, archive, 1, 0, 1)
    [first_day_file] = archive.records.read(time_at().date()).inputFiles()
    load_days(spark, archive, 2, 1)
    archive.compact()
    load_days(spark, RecordArchive(spark, str(tmp_path)), 0, 0, 1)

    assert archive.records.read(time_at().date()).inputFiles() == [first_day_file]
    assert (
        len(list((tmp_path / "records").rglob("*.parquet"))) == 2
        and archive.records.superseded() == []
    )
    assert sorted_rows(archive.rejected.read()) == [(0, 3)]
    assert sorted_rows(archive.inventory()) == [
        (time_at().date(), 0, 2, 0, 10, 2, 0, 4),
        (time_at(days=1).date(), 0, 3, 1, 21, 2, 0, 6),
    ]


def test_failed_compaction_loses_no_data_and_retry_reports_superseded_paths(
    spark, tmp_path, monkeypatch
):
    def fail_rename(source, target):
        raise OSError("stopped")

    load_days(spark, RecordArchive(spark, str(tmp_path)), 0, 0, 1)
    reopened_archive = RecordArchive(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "rename_to", fail_rename)
        reopened_archive.compact()
    assert reopened_archive.current().count() == 2
    reopened_archive.compact()
    assert (
        reopened_archive.current().count() == 2
        and reopened_archive.records.superseded()
        == [f"{tmp_path}/records/loads/batch=0"]
    )


def test_backfill_scores_each_record_once(spark, tmp_path):
    record = {"user": "ann", "content": "<p>good</p>", "hashtag": "a", "timestamp": ""}
    messages = [
        make_message(0, record),
        make_message(1, record | {"sentiment_polarity": 0}),
        make_message(2, record),
    ]
    backfill = SentimentBackfill(spark, str(tmp_path))

    def run_backfill(message_count, entries):
        backfill.run(
            make_input_df(spark, "processed_messages", messages[:message_count]),
            Lexicon(make_input_df(spark, "lexicon", entries)),
        )
        return sorted_rows(
            backfill.current().select("msg_offset", "sentiment_polarity", "backfilled")
        )

    assert (
        run_backfill(2, LEXICON)
        == run_backfill(2, LEXICON)
        == [(0, 0.7, True), (1, 0.0, False)]
    )
    assert run_backfill(3, [make_lexicon_entry("good", polarity=0.5)]) == [
        (0, 0.7, True),
        (1, 0.0, False),
        (2, 0.5, True),
    ]


def commit(reader_group, next_offset, days):
    return {
        "reader_group": reader_group,
        "msg_partition": 0,
        "next_offset": next_offset,
        "committed_at": time_at(days=days),
    }


def test_catch_up_rerun_reads_only_new_messages(spark, tmp_path):
    commit_rows = [
        commit("rewound", 12, 1),
        commit("rewound", 3, 2),
        commit("ahead", 11, 90_000),
    ]
    commits_df = make_input_df(spark, "offset_commits", commit_rows)
    catch_up = CatchUp(spark, str(tmp_path))

    def run_catch_up(*offsets):
        messages_df = make_input_df(
            spark, "raw_messages", [make_message(offset, None) for offset in offsets]
        )
        return sorted_rows(catch_up.run(messages_df, commits_df))

    assert run_catch_up(10, 12) == [
        ("ahead", 0, 11, 13, 1, 1),
        ("rewound", 0, 3, 13, 2, 8),
    ]
    assert run_catch_up(10, 12) == [
        ("ahead", 0, 13, 13, 0, 0),
        ("rewound", 0, 13, 13, 0, 0),
    ]
    assert run_catch_up(10, 12, 13) == [
        ("ahead", 0, 13, 14, 1, 0),
        ("rewound", 0, 13, 14, 1, 0),
    ]
    delivered = sorted_rows(
        catch_up.outputs.read().select("reader_group", "msg_offset")
    )
    assert delivered == [
        ("ahead", 12),
        ("ahead", 13),
        ("rewound", 10),
        ("rewound", 12),
        ("rewound", 13),
    ]


def test_catch_up_delivers_exactly_once_after_failed_commit(
    spark, tmp_path, monkeypatch
):
    def fail_commit(df, batch):
        raise RuntimeError("stopped")

    def run_catch_up(catch_up, *offsets):
        messages_df = make_input_df(
            spark, "raw_messages", [make_message(offset, None) for offset in offsets]
        )
        catch_up.run(
            messages_df,
            make_input_df(spark, "offset_commits", [commit("report", 0, 1)]),
        )

    failing_job = CatchUp(spark, str(tmp_path))
    resumed_job = CatchUp(spark, str(tmp_path))
    monkeypatch.setattr(failing_job.runs, "commit", fail_commit)
    with pytest.raises(RuntimeError):
        run_catch_up(failing_job, 0)
    run_catch_up(resumed_job, 0, 1)
    run_catch_up(resumed_job, 0, 1)
    assert sorted_rows(resumed_job.outputs.read().select("msg_offset")) == [(0,), (1,)]
