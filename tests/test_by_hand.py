"""Boundary tests for the batch queries, using small synthetic inputs and hand-computed expected results.

Polarities in the test lexicon: good 0.7, bad -0.6, awful -1, okay 0.1 and meh -0.1.
"""

import math
from itertools import count

import pytest

from tagtide.plans.catalog import QUERIES
from tests.comparing import sorted_rows
from tests.rows import time_at, make_message, make_status, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables and returns its sorted rows."""
    return lambda query_name, **tables: sorted_rows(
        QUERIES[query_name](spark, write_tables(tmp_path / query_name, **tables))
    )


def date_at(day_offset):
    return time_at(days=day_offset).date()


def make_daily_statuses(**daily_counts_by_hashtag):
    """Build statuses from a `{day_offset: post_count}` mapping for each hashtag."""
    delivery_ids = count()
    return [
        make_status(next(delivery_ids), [hashtag], created_at=time_at(days=day_offset))
        for hashtag, daily_counts in daily_counts_by_hashtag.items()
        for day_offset, post_count in daily_counts.items()
        for _ in range(post_count)
    ]


def make_statuses_with_content(*contents, **overrides):
    return [
        make_status(delivery_id, ["a"], content=content, **overrides)
        for delivery_id, content in enumerate(contents)
    ]


def make_rated_posts(*posts):
    return [
        dict(zip(("post_id", "content", "rating", "held_out"), (n, *post)))
        for n, post in enumerate(posts)
    ]


def test_hourly_window_includes_start_and_excludes_end(run):
    statuses = [
        make_status(1, ["A", "a"], created_at=time_at()),
        make_status(
            2, ["a"], created_at=time_at(hours=1, microseconds=-1), account_id=None
        ),
        make_status(3, ["edited"]),
        make_status(4, ["a"], id=3, created_at=time_at(hours=1)),
        make_status(5, ["a"], created_at=None),
    ]
    assert run("hashtag_trend_hourly", statuses=statuses) == [
        (time_at(), "a", 2, 1),
        (time_at(hours=1), "a", 1, 1),
    ]


def test_previous_day_rank_can_be_outside_top_ten(run):
    rows = run(
        "top_hashtags_per_day",
        statuses=make_daily_statuses(
            **dict.fromkeys("abcdefghij", {0: 1}), k={0: 1, 1: 2, 3: 1}
        ),
    )
    assert rows[9:] == [
        (date_at(0), 10, "j", 1, None, 0),
        (date_at(1), 1, "k", 2, 11, 1),
        (date_at(3), 1, "k", 1, None, 0),
    ]


def test_trending_requires_five_posts_and_three_times_baseline(run):
    statuses = make_daily_statuses(
        exact={0: 14, 7: 6},
        under={0: 15, 7: 6},
        new={7: 5},
        few={7: 4},
        early={6: 9},
        back={0: 1, 8: 5},
    )
    assert run("trending_hashtags", statuses=statuses) == [
        (date_at(7), "exact", 6, 2.0, pytest.approx(4 / math.sqrt(3)), False),
        (date_at(7), "new", 5, 0.0, 5.0, True),
        (date_at(8), "back", 5, 0.0, 5.0, False),
    ]


def test_forecast_is_linear_and_clamped_at_zero(run):
    statuses = make_daily_statuses(
        up={n: n for n in range(14)},
        down={n: 13 - n for n in range(14)},
        old={-1: 9, 0: 4},
    )
    expected = [
        ("down", 91, -1.0, date_at(14), 0.0),
        ("up", 91, 1.0, date_at(14), 14.0),
    ]
    assert run("hashtag_trend_forecast", statuses=statuses) == expected


def test_lifecycle_reports_earliest_peak_and_longest_streak(run):
    rows = run(
        "hashtag_lifecycle",
        statuses=make_daily_statuses(a={0: 2, 1: 3, 3: 1, 4: 3, 5: 1}),
    )
    assert rows == [("a", 10, time_at(), time_at(days=5), 0, 5, date_at(1), 3, 3)]


def test_retention_counts_only_authors_from_previous_week(run):
    author_days = [(1, 6), (2, 6), (1, 7), (3, 13), (2, 14), (None, 21)]
    statuses = [
        make_status(n, ["a"], account_id=author, created_at=time_at(days=days))
        for n, (author, days) in enumerate(author_days)
    ]
    expected = [
        ("a", date_at(0), 2, 2, 0, 2),
        ("a", date_at(7), 2, 1, 1, 3),
        ("a", date_at(14), 1, 0, 0, 3),
    ]
    assert run("hashtag_audience_growth", statuses=statuses) == expected


def test_24_hour_moving_average_includes_empty_hours(run):
    statuses = [
        make_status(1, [None]),
        make_status(2, [], reblog={}),
        make_status(3, created_at=time_at(hours=24)),
    ]
    rows = run("post_volume_trend", statuses=statuses)
    assert rows[:2] == [(time_at(), 2, 1, 1, 2.0), (time_at(hours=1), 0, 0, 0, 1.0)]
    assert rows[23:] == [
        (time_at(hours=23), 0, 0, 0, 2 / 24),
        (time_at(hours=24), 1, 0, 0, 1 / 24),
    ]


def test_profile_uses_names_from_latest_delivery_even_if_null(run):
    statuses = [
        make_status(1, ["b"]),
        make_status(2, ["A"], account=None, created_at=None, reblog={}, content="bad"),
    ]
    assert run("account_profiles", statuses=statuses) == [
        (1, None, None, 2, 1, 1, 2, "a", 0.05)
    ]


def test_author_share_denominator_includes_unranked_but_not_null_authors(run):
    statuses = [
        make_status(n, ["a"], account_id=author)
        for n, author in enumerate([9, 9, 3, 2, 1, None])
    ]
    expected = [("a", 1, 9, 2, 0.4), ("a", 2, 1, 1, 0.2), ("a", 3, 2, 1, 0.2)]
    assert run("top_accounts_per_hashtag", statuses=statuses) == expected


def test_null_content_and_threshold_polarity_are_neutral(run):
    statuses = make_statuses_with_content("good", "okay", None, "awful")
    assert run("sentiment_trend_hourly", statuses=statuses) == [
        (time_at(), 4, 1, 2, 1, -0.05)
    ]
    assert run("hashtag_sentiment_profile", statuses=statuses) == [
        ("a", 4, 1, 2, 1, -0.05, 0.05, 0.45)
    ]


def test_breakdown_distinguishes_language_named_all_from_total(run):
    rows = run(
        "sentiment_breakdown",
        statuses=[
            make_status(1, language="ALL"),
            make_status(2, content="bad", sensitive=True),
        ],
    )
    assert len(rows) == 14 and rows[4] == ("ALL", "ALL", "ALL", 2, 1, 0, 1, 0.05)
    assert {
        ("all", "false", "false", 1, 1, 0, 0, 0.7),
        ("", "ALL", "true", 1, 0, 0, 1, -0.6),
    } <= set(rows)


def test_coverage_includes_zero_polarity_words_and_excludes_intensifiers(run):
    statuses = [
        *make_statuses_with_content(
            "very good good", "plain", "oak", "42", language="EN"
        ),
        make_status(9, content=None),
    ]
    assert run("lexicon_coverage", statuses=statuses) == [
        ("", 1, 1, 0, 0, 0, 0, None),
        ("en", 4, 1, 1, 1, 5, 3, 0.6),
    ]


def test_label_rules_disagree_at_neutral_threshold(run):
    assert run(
        "label_rule_agreement",
        statuses=make_statuses_with_content("okay", "okay", "bad", None),
    ) == [
        ("negative", "negative", "negative", 1, 0.25),
        ("neutral", "neutral", "neutral", 1, 0.25),
        ("neutral", "positive", "neutral", 2, 0.5),
    ]


def test_running_counts_are_ordered_by_time_partition_offset(run):
    late_message = make_message(0, {"content": "good"}, msg_time=time_at(seconds=1))
    rows = run(
        "running_label_counts",
        raw_messages=[
            late_message,
            make_message(0, {"content": "meh"}, 1),
            make_message(7, {}),
        ],
    )
    assert rows == [
        (0, 0, "positive", 1, 1, 1),
        (0, 7, "neutral", 0, 1, 0),
        (1, 0, "negative", 0, 1, 1),
    ]


def test_top_hashtags_break_ties_by_time_partition_offset(run):
    sort_keys = {
        "d": (0, 0, 2**63 - 2),
        "c": (0, 0, 2**63 - 1),
        "b": (0, 1, -(2**63)),
        "a": (1, 0, 0),
    }
    messages = [
        make_message(
            offset,
            dict.fromkeys(["user", "content", "timestamp"], "") | {"hashtag": hashtag},
            partition,
        )
        | {"msg_time": time_at(microseconds=time)}
        for hashtag, (time, partition, offset) in sort_keys.items()
    ]
    for query_name in ("top_hashtags", "dashboard_top_hashtags"):
        assert [
            hashtag for _, hashtag, _ in run(query_name, processed_messages=messages)
        ] == list("dcba")


def test_sentiment_shift_uses_inclusive_threshold_and_seven_day_baseline(run):
    posts = [
        (days, content)
        for days, content in [(0, "okay"), (7, "meh"), (15, "good")]
        for _ in range(3)
    ]
    statuses = [
        make_status(n, ["a"], created_at=time_at(days=days), content=content)
        for n, (days, content) in enumerate(posts)
    ]
    assert run("hashtag_sentiment_shifts", statuses=statuses) == [
        (date_at(7), "a", 3, -0.1, 3, 0.1, -0.2)
    ]


def test_ranks_extreme_posts_and_sentiment_words_for_watchlist_hashtag(run):
    statuses = [
        *make_statuses_with_content("bad", "awful", "bad", "okay not okay not okay"),
        make_status(9, ["a"], reblog={}),
    ]
    tables = {"statuses": statuses, "watchlist": [{"hashtag": "A"}]}
    expected_posts = [(1, 1, -1.0, "awful"), (2, 2, -0.6, "bad"), (3, 0, -0.6, "bad")]
    assert run("extreme_posts_per_hashtag", **tables) == [
        ("a", "negative", *post) for post in expected_posts
    ]
    expected_words = [(1, "bad", 2, -1.2), (2, "awful", 1, -1.0), (3, "good", 1, 0.7)]
    assert run("leading_sentiment_words", **tables) == [
        ("a", *word) for word in expected_words
    ]


def test_daily_report_uses_latest_record_per_post(run):
    record = {
        "hashtag_tracked": "a",
        "created_at": "2025-03-03 23:30:00-01:00",
        "content_text": "<bad>",
    }
    values = [
        record | {"id": "1"},
        record | {"id": "1", "created_at": "None"},
        record | {"id": "2"},
    ]
    rows = run(
        "tracked_hashtag_daily_report",
        raw_messages=[
            make_message(*offset_and_value) for offset_and_value in enumerate(values)
        ],
    )
    assert rows == [("a", date_at(1), 1, 0, 0, 0, 1, -0.6)]


def test_drift_compares_only_records_with_published_score(run):
    record = {"user": "", "content": "good", "hashtag": "a", "timestamp": ""}
    messages = [
        make_message(n, record | {"sentiment_polarity": score})
        for n, score in enumerate([0.9, 0.1, None])
    ]
    assert run("published_score_drift", processed_messages=messages) == [
        (date_at(0), 2, 0.5, 0.7, 0.4, 0.5)
    ]


def test_edit_effects_ignore_reverted_edits_and_reordered_tags(run):
    reverted = [
        make_status(1, ["a", "b"]),
        make_status(2, ["c"], id=1),
        make_status(3, ["B", "A"], id=1),
    ]
    edited = [
        make_status(4, ["a", "b"]),
        make_status(5, ["b", "d", "c"], id=4, content="bad"),
    ]
    assert run("post_edit_effects", statuses=reverted + edited) == [
        (4, 0.7, -0.6, "c,d", "a")
    ]


def test_consumer_lag_counts_only_messages_available_at_commit_time(run):
    messages = [
        make_message(offset, None, msg_time=time_at(hours=hours))
        for offset, hours in [(4, 1), (9, 2), (99, 9)]
    ]
    commits = [
        {
            "reader_group": "r",
            "msg_partition": 0,
            "next_offset": offset,
            "committed_at": time_at(hours=hours),
        }
        for offset, hours in [(2, 1), (2, 1), (4, 3), (50, 4)]
    ]
    assert run("reader_lag", raw_messages=messages, offset_commits=commits) == [
        ("r", 0, date_at(0), 3, 3.0, 6)
    ]


def test_delivery_is_late_only_beyond_watermark_delay(run):
    event_times = [
        time_at(hours=1),
        time_at(minutes=59),
        time_at(),
        time_at(microseconds=-1),
        None,
    ]
    rows = run(
        "late_arrival_audit",
        statuses=[
            make_status(n, created_at=time) for n, time in enumerate(event_times)
        ],
    )
    assert rows == [
        (60, 4, 2, 0.5),
        (600, 4, 2, 0.5),
        (3_600, 4, 1, 0.25),
        (21_600, 4, 0, 0.0),
        (86_400, 4, 0, 0.0),
    ]


def test_scorer_evaluation_deduplicates_posts_and_skips_ambiguous_ratings(run):
    posts = make_rated_posts(
        ("good", "positive", False),
        ("okay", "positive", True),
        ("bad", "unsure", False),
    )
    assert run("scorer_evaluation", rated_posts=posts * 2)[:3] == [
        ("band", "negative", 0, 0, 0, None, None, None),
        ("band", "neutral", 0, 1, 0, 0.0, None, 0.0),
        ("band", "positive", 2, 1, 1, 1.0, 0.5, pytest.approx(2 / 3)),
    ]


def test_tuning_selects_narrowest_optimal_band_on_training_set_only(run):
    posts = make_rated_posts(
        ("okay", "neutral", False),
        ("good", "positive", False),
        *[("okay", "positive", True)] * 3,
    )
    rows = run("tune_label_band", rated_posts=posts)
    assert rows[9:12] == [
        (9, 0.5, 1.0, False),
        (10, 1.0, 0.0, True),
        (11, 1.0, 0.0, False),
    ]


def test_reblogs_are_attributed_only_to_original_posts(run):
    def make_reblog(delivery_id, reblogged_id, **overrides):
        return make_status(
            delivery_id,
            ["own"],
            reblog={"id": reblogged_id},
            content="bad",
            **overrides,
        )

    originals = [
        make_status(10, ["a"]),
        make_status(11, ["a"]),
        make_status(12, ["b"], content=None),
    ]
    reblogs = [
        make_reblog(9, 10),
        make_reblog(14, 10, account_id=None),
        make_reblog(15, 10, created_at=None),
        make_reblog(16, 9),
        make_reblog(17, 99),
    ]
    expected = [("a", "positive", 2, 1, 3, 1, 1.5), ("b", "neutral", 1, 0, 0, 0, None)]
    assert run("sentiment_amplification", statuses=originals + reblogs) == expected
