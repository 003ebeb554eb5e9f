"""Test the query plan properties that determine whether jobs scale to a large cluster."""

import re
from itertools import accumulate, groupby
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    least,
    lit,
    log2,
    spark_partition_id,
    when,
)

from tagtide.operators.dashboard import hashtag_counts, running_hashtag_counts
from tagtide.operators.joins import BROADCAST_ROWS_SETTING, skew_safe_join
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import get_valid_processed_records
from tagtide.operators.offsets import find_offset_gaps
from tagtide.operators.running import exact_medians, with_running_aggregates
from tagtide.operators.sentiment import chart_labels
from tagtide.operators.timelines import find_latest_deliveries_with_hashtag
from tagtide.plans.catalog import QUERIES
from tagtide.session import session_defaults, get_shuffle_partitions
from tagtide.sources.tables import DataFolder
from tagtide.streaming.dashboards import aggregate_label_counts
from tagtide.workspace import repartition_for_write, write_scratch_with_count
from tests.comparing import assert_same_result, sorted_rows
from tests.rows import add_file, write_tables


@pytest.fixture
def small_partitions(spark):
    """Disable AQE partition coalescing so that small inputs stay in multiple partitions."""
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory, odd_tables):
    """Write tables with enough files to trigger the read path used for large tables."""
    data_dir = tmp_path_factory.mktemp("many")
    for name in odd_tables:
        for _ in range(spark.sparkContext.defaultParallelism):
            add_file(data_dir, name, [])
    return write_tables(data_dir, **odd_tables)


@pytest.fixture
def plan_of(spark, many_files, capsys):
    def explain_query(name):
        QUERIES[name](spark, many_files).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def shuffled_columns(plan: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+)#\d+",
            " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)),
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "sentiment_score",
        "sentiment_compound",
        "clean_html",
        "parse_posts",
        "unify_payloads",
    ],
)
def test_row_level_transforms_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "top_hashtags",
        "payload_mix",
        "tracked_hashtag_daily_report",
        "approx_dashboard_delay",
    ],
)
def test_messages_are_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "label_rule_agreement",
        "hashtag_sentiment_profile",
        "extreme_posts_per_hashtag",
        "account_profiles",
    ],
)
def test_posts_are_scored_once(plan_of, name):
    assert plan_of(name).count("look_up_words(") == 1


@pytest.mark.parametrize(
    "name",
    ["watchlist_timelines", "extreme_posts_per_hashtag", "sentiment_trend_hourly"],
)
def test_post_text_is_not_shuffled(plan_of, name):
    plan = plan_of(name)
    assert "id" in shuffled_columns(plan) and "content" not in shuffled_columns(plan)
    assert not re.search(r"partial_max_by\(.*content", plan)


def test_recent_posts_query_prunes_content_avoids_sort_and_pushes_down_ids(
    spark, many_files, plan_of, capsys
):
    fetch_plan = plan_of("recent_by_hashtag")
    assert (
        "Exchange" not in fetch_plan and "PushedFilters: [In(delivery_id" in fetch_plan
    )
    find_latest_deliveries_with_hashtag(
        DataFolder(spark, many_files).read("statuses"), "science"
    ).limit(40).explain("formatted")
    selection_plan = capsys.readouterr().out
    assert (
        "id" in shuffled_columns(selection_plan)
        and "content" not in selection_plan
        and "Sort" not in selection_plan
    )


def test_dashboards_use_partial_aggregation_without_sorting(spark, many_files, capsys):
    data = DataFolder(spark, many_files)
    records_df = get_valid_processed_records(data.read("processed_messages"))
    labelled_df = chart_labels(data.read("raw_messages"), Lexicon(data.read("lexicon")))
    for totals_df in (
        hashtag_counts(records_df),
        running_hashtag_counts(records_df),
        aggregate_label_counts(labelled_df),
    ):
        totals_df.explain()
        pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
        assert "partial_" in pre_shuffle_plan and "Sort [" not in pre_shuffle_plan


def test_top_hashtags_tie_break_pushes_down_time_filter(plan_of):
    assert re.search(r"PushedFilters: .*In\(msg_time", plan_of("top_hashtags"))


def test_account_profiles_use_single_scan_without_joins(plan_of):
    plan = plan_of("account_profiles")
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


def test_scan_prunes_unused_columns(plan_of):
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan_of("hashtag_lifecycle"))
    assert re.findall(r"(\w+):", read_schema) == [
        "delivery_id",
        "id",
        "created_at",
        "tags",
        "name",
    ]


@pytest.mark.parametrize(
    "name", ["watchlist_timelines", "top_accounts_per_hashtag", "most_reblogged_posts"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of(name))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_join_spreads_hot_key_across_tasks_without_changing_result(
    spark, no_broadcast, small_partitions, how
):
    skewed_df = spark.range(4_000).withColumn(
        "key", when(col("id") > 0, least("id", lit(400)))
    )
    lookup_df = spark.range(100, 500).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = skew_safe_join(skewed_df, lookup_df, ["key"], how)
    assert_same_result(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        max(
            count
            for _, count in sorted_rows(joined_df.groupBy(spark_partition_id()).count())
        )
        < 2_000
    )


@pytest.mark.parametrize(
    "value, is_broadcast",
    [
        ("'short'", True),
        ("repeat('x', 1000)", False),
        ("array_repeat(key, 1000)", False),
    ],
)
def test_small_table_is_broadcast_only_if_rows_are_narrow(
    spark, capsys, value, is_broadcast
):
    keys_df = spark.range(10).toDF("key")
    with session_defaults(spark, {BROADCAST_ROWS_SETTING: "100"}):
        joined_df = skew_safe_join(
            keys_df, keys_df.withColumn("value", expr(value)), ["key"]
        )
    joined_df.explain()
    assert (
        "SortMergeJoin" not in capsys.readouterr().out
    ) == is_broadcast and joined_df.count() == 10


def test_running_aggregates_accumulate_across_range_partitions(spark, small_partitions):
    df = spark.range(500).select(
        (col("id") > 400).alias("tied"), "id", (col("id") * 37 % 101).alias("value")
    )
    values = [value for *_, value in sorted_rows(df)]
    for agg_func, expected in (
        (F.sum, accumulate(values)),
        (F.max, accumulate(values, max)),
    ):
        running_df = with_running_aggregates(
            df.repartition(3), ["tied", "id"], agg_func, {"so_far": col("value")}
        )
        assert [running_value for *_, running_value in sorted_rows(running_df)] == list(
            expected
        )


def test_running_aggregates_use_balanced_partitions(spark, small_partitions):
    running_df = with_running_aggregates(
        spark.range(4_000), ["id"], F.sum, {"so_far": col("id")}
    )
    partition_sizes = [
        size
        for _, size in sorted_rows(
            running_df.groupBy(spark_partition_id()).agg(F.count("so_far"))
        )
    ]
    assert len(partition_sizes) == get_shuffle_partitions(spark) and max(
        partition_sizes
    ) < 2 * min(partition_sizes)


@pytest.mark.parametrize(
    ("about", "files"), [(0, 1), (5_000, 1), (400_000, 2), (10**9, 40), (None, 40)]
)
def test_repartition_for_write_limits_file_count_without_reducing_parallelism(
    spark, many_partitions, about, files
):
    counts_df = spark.range(5_000).groupBy((col("id") * 7).alias("key")).count()
    written_df, row_count = write_scratch_with_count(
        repartition_for_write(counts_df.withColumn("task", spark_partition_id()), about)
    )
    assert (
        len(written_df.inputFiles()),
        row_count,
        written_df.select("task").distinct().count(),
    ) == (files, 5_000, 40)


def test_range_partitions_sharing_a_file_run_in_separate_tasks(spark, many_partitions):
    running_df = with_running_aggregates(
        spark.range(4_000).repartition(3),
        ["id"],
        F.sum,
        {"so_far": col("id")},
        about=4_000,
    )
    rows = sorted_rows(running_df.withColumn("task", spark_partition_id()))
    assert [running_total for _, running_total, _ in rows] == list(
        accumulate(range(4_000))
    )
    assert len({task for *_, task in rows}) == 40


def test_exact_medians_for_groups_spanning_partitions(spark, small_partitions):
    df = spark.range(1, 1_001).select(
        floor(log2("id")).alias("key"), (col("id") * 37 % 101).alias("value")
    )
    groups = groupby(sorted_rows(df), lambda row: row[0])
    expected = [(key, median(value for _, value in group)) for key, group in groups]
    assert sorted_rows(exact_medians(df, ["key"], "value")) == expected


@pytest.mark.parametrize("block_bits", [0, 2, 62])
def test_offset_gaps_are_independent_of_block_size(spark, odd_dir, block_bits):
    messages_df = DataFolder(spark, odd_dir).read("raw_messages")
    assert_same_result(
        find_offset_gaps(messages_df, block_bits), find_offset_gaps(messages_df)
    )
