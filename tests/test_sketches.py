"""Test sketch-based estimates against exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    sqrt,
    struct,
    timestamp_seconds,
    when,
)

from tagtide.functions.times import parse_record_time
from tagtide.operators import sketches
from tagtide.operators.messages import get_valid_processed_records
from tagtide.operators.watchlist import Watchlist
from tagtide.plans import estimates
from tagtide.sources.tables import DataFolder
from tests import plain
from tests.comparing import sorted_rows
from tests.rows import START, time_at, make_input_df, read_rows


@pytest.fixture(params=["typical_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def records(spark, data_dir, *columns):
    return sorted_rows(
        get_valid_processed_records(
            DataFolder(spark, data_dir).read("processed_messages")
        ).select(*columns)
    )


def approx_count(values):
    return pytest.approx(len(values), rel=0.05, abs=2 if values else 0)


def is_quantile(estimate, values, probability):
    num_below = sum(value < estimate for value in values)
    num_at_or_below = sum(value <= estimate for value in values)
    return (
        num_below < num_at_or_below
        and num_below <= (probability + 0.01) * len(values) + 1
        and num_at_or_below >= (probability - 0.01) * len(values) - 1
    )


def assert_top_hashtag_estimates(rows, exact_counts):
    total = exact_counts.total()
    reported_tags = {hashtag for hashtag, *_ in rows}
    assert {
        tag for tag in exact_counts if exact_counts[tag] > 0.005 * total
    } <= reported_tags
    assert reported_tags <= {
        tag for tag in exact_counts if exact_counts[tag] >= 0.003 * total
    }
    for tag, estimate, reported_total in rows:
        assert (
            abs(estimate - exact_counts[tag]) <= math.ceil(0.001 * total)
            and reported_total == total
        )


def test_approx_top_hashtags(spark, data_dir):
    exact_counts = Counter(
        hashtag for (hashtag,) in records(spark, data_dir, "hashtag")
    )
    assert_top_hashtag_estimates(
        sorted_rows(estimates.approx_top_hashtags(spark, data_dir)), exact_counts
    )


def test_frequent_hashtags_when_cardinality_exceeds_sketch_capacity(spark):
    hashtag_col = when(col("id") % 2 == 0, floor(sqrt(col("id") / 15))).otherwise(
        -col("id")
    )
    hashtags_df = spark.range(300_000).select(
        hashtag_col.cast("string").alias("hashtag")
    )
    top_hashtags = sorted_rows(sketches.frequent_hashtags(hashtags_df))
    assert top_hashtags
    assert_top_hashtag_estimates(
        top_hashtags, Counter(hashtag for (hashtag,) in sorted_rows(hashtags_df))
    )


def test_approx_hashtag_reach(spark, data_dir):
    authors = defaultdict(set)
    posts = defaultdict(set)
    for row in read_rows(data_dir, "statuses"):
        for hashtag in plain.extract_hashtags(row):
            authors[hashtag].add(row["account_id"])
            posts[hashtag].add(row["id"])
    expected = [
        (hashtag, approx_count(authors[hashtag] - {None}), approx_count(posts[hashtag]))
        for hashtag in sorted(posts)
    ]
    assert sorted_rows(estimates.approx_hashtag_reach(spark, data_dir)) == expected


def test_approx_rolling_reach(spark, data_dir):
    watched_tags = {row["hashtag"].lower() for row in read_rows(data_dir, "watchlist")}
    authors = {}
    for row in read_rows(data_dir, "statuses"):
        if row["created_at"] is not None and row["account_id"] is not None:
            for hashtag in plain.extract_hashtags(row) & watched_tags:
                authors.setdefault((hashtag, row["created_at"].date()), set()).add(
                    row["account_id"]
                )

    def get_trailing_week_authors(hashtag, day):
        return set().union(
            *[
                authors.get((hashtag, day - timedelta(days_back)), ())
                for days_back in range(7)
            ]
        )

    expected = [
        (
            *key,
            approx_count(authors[key]),
            approx_count(get_trailing_week_authors(*key)),
        )
        for key in sorted(authors)
    ]
    assert sorted_rows(estimates.approx_rolling_reach(spark, data_dir)) == expected


def test_daily_sketches_have_bounded_size_and_merge_over_date_range(spark):
    day = floor(col("id") / 100_000)
    index_in_day = col("id") % 100_000
    statuses_df = spark.range(300_000).select(
        (index_in_day + day * 50_000).alias("account_id"),
        timestamp_seconds(START.timestamp() + day * 86_400).alias("created_at"),
        array(struct(lit("a").alias("name"))).alias("tags"),
    )
    sketches_df = sketches.build_daily_author_sketches(
        statuses_df, Watchlist(make_input_df(spark, "watchlist", [{"hashtag": "a"}]))
    )
    assert all(len(sketch) < 17_000 for *_, sketch in sorted_rows(sketches_df))
    assert sorted_rows(
        sketches.reach_between(sketches_df, time_at().date(), time_at(days=1).date())
    ) == [("a", approx_count(range(150_000)))]


def test_approx_polarity_quantiles(spark, data_dir):
    polarities = defaultdict(list)
    for hashtag, polarity in records(spark, data_dir, "hashtag", "sentiment_polarity"):
        if polarity is not None:
            polarities[hashtag.lower()].append(polarity)
    rows = sorted_rows(estimates.approx_polarity_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (hashtag, len(polarities[hashtag])) for hashtag in sorted(polarities)
    ]
    for hashtag, _, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        assert all(
            is_quantile(estimate, polarities[hashtag], probability)
            for estimate, probability in zip(quantiles, (0.1, 0.5, 0.9))
        )


def test_approx_dashboard_delay(spark, data_dir):
    delays = defaultdict(list)
    for arrival_time, event_time in records(
        spark, data_dir, "msg_time", parse_record_time(col("timestamp"))
    ):
        if event_time is not None:
            delays[arrival_time.date()].append(
                (arrival_time - event_time) // timedelta(milliseconds=1)
            )
    rows = sorted_rows(estimates.approx_dashboard_delay(spark, data_dir))
    assert [row[0] for row in rows] == sorted(delays)
    for day, count, median, p95, max_delay in rows:
        assert (count, max_delay) == (len(delays[day]), max(delays[day]))
        assert (
            median <= p95
            and is_quantile(median, delays[day], 0.5)
            and is_quantile(p95, delays[day], 0.95)
        )
