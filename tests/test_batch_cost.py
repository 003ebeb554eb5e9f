"""Test that the stored rows scanned per micro-batch do not grow with history size. All posts are synthetic."""

import pytest
from pyspark.sql.functions import array, col, lit, struct, timestamp_seconds

from tagtide import schemas
from tagtide.sources.batch_tables import MergedTable
from tagtide.sources.tables import stream_table
from tagtide.streaming.deletes import LiveHashtagCounts, QuickDeletes
from tagtide.streaming.runner import StreamSettings
from tagtide.streaming.waves import HashtagWaves
from tests.rows import START, add_file, time_at


def count_scanned_rows(df) -> int:
    """Return the number of rows decoded by the Parquet scan. The plan must not contain a shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize("job_class", [LiveHashtagCounts, QuickDeletes, HashtagWaves])
def test_scan_is_bounded_with_old_post_delete_and_always_active_hashtag(
    spark, tmp_path, monkeypatch, job_class
):
    scan_counts = []
    original_pruned = MergedTable.pruned

    def spy_pruned(table, df, keys):
        result = original_pruned(table, df, keys)
        scan_counts.append(count_scanned_rows(result))
        return result

    def run_job(base_dir, start_id, end_id, deleted_ids):
        created_at = timestamp_seconds(int(START.timestamp()) + 60 * col("id"))
        columns = {
            "delivery_id": col("id"),
            "account_id": col("id"),
            "created_at": created_at,
            "received_at": created_at,
        }
        posts_df = spark.range(start_id, end_id, numPartitions=1).withColumns(columns)
        posts_df = posts_df.withColumn("tags", array(struct(lit("busy").alias("name"))))
        posts_df.write.parquet(f"{base_dir}/statuses", mode="append")
        deletes_path = add_file(
            base_dir,
            "status_deletes",
            [
                {"status_id": post_id, "deleted_at": time_at()}
                for post_id in deleted_ids
            ],
        )
        inputs = [stream_table(spark, f"{base_dir}/statuses", schemas.STATUS)]
        if job_class is not HashtagWaves:
            inputs.append(stream_table(spark, deletes_path, schemas.DELETE_NOTICE))
        job_class(spark, f"{base_dir}/out").start(
            *inputs, StreamSettings(f"{base_dir}/progress", drain=True)
        ).wait()

    def measure_incremental_scan(history_size):
        run_job(
            tmp_path / str(history_size), 0, history_size, range(1, history_size, 10)
        )
        scan_counts.clear()
        run_job(
            tmp_path / str(history_size),
            history_size - 5,
            history_size + 20,
            [0, history_size - 1],
        )
        return sum(scan_counts)

    monkeypatch.setattr(MergedTable, "PAGE_ROWS", 100)
    monkeypatch.setattr(MergedTable, "pruned", spy_pruned)
    assert (
        0
        < measure_incremental_scan(20_000)
        <= 1.5 * measure_incremental_scan(2_000)
        < 3_000
    )
