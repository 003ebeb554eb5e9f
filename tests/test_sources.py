"""Tests for topics, incrementally updated batch tables, and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tagtide import workspace
from tagtide.session import session_defaults
from tagtide.sources.batch_tables import (
    AppendTable,
    RetentionCleaner,
    MergedTable,
    SnapshotTable,
    merge_by_sum,
)
from tagtide.sources.key_ranges import MAX_RANGES, compute_covering_ranges, in_ranges
from tagtide.sources.tables import DataFolder
from tagtide.sources.topics import (
    FileTopic,
    KafkaTopic,
    Subscription,
    from_kafka,
    open_topic,
    to_kafka,
)
from tests.comparing import assert_same_result, sorted_rows
from tests.rows import START, add_file, make_input_df, make_message, make_status

COUNTS_SCHEMA = "key bigint, count bigint"


def make_unit_counts(spark, *keys):
    return spark.createDataFrame(pa.table({"key": keys, "count": [1] * len(keys)}))


def list_stored_batches(table_dir: Path) -> set[int]:
    return {int(path.name.partition("=")[2]) for path in table_dir.glob("batch=*")}


def test_batch_commit_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    assert sorted_rows(table.read()) == []
    assert table.commit(make_unit_counts(spark, 1), 0)
    assert not table.commit(make_unit_counts(spark, 1), 0)
    assert sorted_rows(table.read()) == [(1, 1)]


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.commit(make_unit_counts(spark, 1), 0)
    failing_df = spark.range(0, 9, 1, 3).select(
        col("id").alias("key"), expr("1 div (8 - id)").alias("count")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.commit(failing_df, 1)
    assert (sorted_rows(table.read()), table.next_batch()) == ([(1, 1)], 1)


def test_merged_table_compacts_batches_and_preserves_totals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MergedTable, "FAN_IN", 3)
    monkeypatch.setattr(RetentionCleaner, "RETENTION_SECONDS", 0)
    table = MergedTable(spark, str(tmp_path), COUNTS_SCHEMA, merge_by_sum("key"))
    for batch_id in range(11):
        table.commit(make_unit_counts(spark, -1, batch_id), batch_id)
        assert sorted_rows(table.read()) == [
            (-1, batch_id + 1),
            *[(key, 1) for key in range(batch_id + 1)],
        ]
    assert list_stored_batches(tmp_path) == {8, 9, 10}
    assert sorted_rows(
        table.lookup(make_unit_counts(spark, -1, 4, 10).select("key"), through=9)
    ) == [(-1, 10), (4, 1)]


def test_cleanup_removes_only_batches_written_in_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(RetentionCleaner, "RETENTION_SECONDS", 0)
    SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA, merge_by_sum("key")).commit(
        make_unit_counts(spark, 1), 0
    )
    restarted_table = SnapshotTable(
        spark, str(tmp_path), COUNTS_SCHEMA, merge_by_sum("key")
    )
    for batch_id in range(5):
        restarted_table.commit(make_unit_counts(spark, 1), batch_id)
    assert list_stored_batches(tmp_path) == {0, 3, 4}
    assert sorted_rows(restarted_table.read()) == [(1, 5)]
    assert restarted_table.superseded() == [f"{tmp_path}/batch=0"]


def test_covering_ranges_are_capped_and_exclude_largest_gaps(spark):
    assert compute_covering_ranges(
        make_unit_counts(spark, 7, None, 10**9, 10**9 + 1), "key"
    ) == [(7, 7), (10**9, 10**9 + 1)]
    sparse_df = make_unit_counts(
        spark, -(2**63), 2**63 - 1, *[n**7 for n in range(-500, 500)]
    )
    ranges = compute_covering_ranges(sparse_df, "key")
    assert (
        len(ranges) == MAX_RANGES
        and sparse_df.filter(in_ranges("key", ranges)).count() == 1_002
    )
    assert sparse_df.filter(
        in_ranges("key", compute_covering_ranges(sparse_df.limit(0), "key"))
    ).isEmpty()


def test_read_repartitions_only_tables_with_few_files(spark, tmp_path):
    def is_shuffled():
        df = DataFolder(spark, str(tmp_path)).read("statuses", spread=True)
        return not df.sameSemantics(DataFolder(spark, str(tmp_path)).read("statuses"))

    add_file(tmp_path, "statuses", [make_status(0)])
    assert is_shuffled()
    for delivery_id in range(1, spark.sparkContext.defaultParallelism):
        add_file(tmp_path, "statuses", [make_status(delivery_id)])
    assert not is_shuffled()


def test_topic_uri_parsing_and_subscription_validation():
    assert open_topic("hdfs://lake/raw") == FileTopic("hdfs://lake/raw")
    assert open_topic("kafka://a:9092,b:9092/raw?minPartitions=64") == KafkaTopic(
        "a:9092,b:9092", "raw", options={"minPartitions": "64"}
    )
    with pytest.raises(ValueError, match="kafka://"):
        open_topic("kafka://a:9092")
    with pytest.raises(ValueError, match="start"):
        Subscription("progress", "yesterday")


def test_kafka_readers_tolerate_data_loss_and_writers_require_all_acks():
    topic = KafkaTopic("broker:9092", "raw", "gzip", {"kafka.client.id": "trial"})
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.client.id": "trial",
    }
    assert topic.read_options("latest", 500) == common_options | {
        "subscribe": "raw",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "includeHeaders": "true",
        "maxRecordsPerPartition": "250000",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.write_options() == common_options | {
        "topic": "raw",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.compression.type": "gzip",
    }


def test_kafka_message_conversion_round_trips(spark):
    kafka_df = spark.createDataFrame(
        [(b"k", b"v", "raw", 2, 7, START, 0, [("tagtide-origin", b"[41,1]")])],
        """key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int,
           headers array<struct<key: string, value: binary>>""",
    )
    expected_df = make_input_df(
        spark, "raw_messages", [make_message(7, b"v", 2, msg_key=b"k")]
    )
    assert_same_result(from_kafka(kafka_df).drop("msg_origin"), expected_df)
    assert sorted_rows(from_kafka(kafka_df).select("msg_origin")) == [([41, 1],)]
    assert sorted_rows(to_kafka(from_kafka(kafka_df))) == sorted_rows(
        kafka_df.select("key", "value", "headers")
    )
    assert (
        to_kafka(from_kafka(kafka_df)).dtypes
        == kafka_df.select("key", "value", "headers").dtypes
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert workspace.new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs://lake/x/"}), "a"
    ).startswith("hdfs://lake/x/a-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(make_cluster_session({}), "a")


def test_session_defaults_are_temporary_and_preserve_existing_settings(spark):
    with session_defaults(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.tagtide.trial": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
        assert spark.conf.get("spark.tagtide.trial") == "on"
    assert spark.conf.get("spark.tagtide.trial", None) is None
