"""Test the sentiment scoring rules against hand-calculated values."""

import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tagtide.operators.lexicon import Lexicon
from tagtide.operators.sentiment import (
    chart_labels,
    sentiment_report,
    with_fallback_scores,
    with_sentiment_scores,
)
from tagtide.plans.catalog import QUERIES
from tagtide.sources.starter_lexicon import starter_lexicon
from tests.comparing import assert_same_result, sorted_rows
from tests.rows import LEXICON, make_lexicon_entry, make_input_df, make_message


@pytest.fixture(params=["looked up", "joined"])
def score(spark, request):
    """Return a text scoring function, parametrized over both lexicon matching strategies: broadcast lookup and join."""
    if request.param == "joined":
        request.getfixturevalue("no_broadcast")

    def score_texts(texts, *columns, entries=LEXICON):
        texts_df = spark.createDataFrame(pa.table({"text": list(texts)})).coalesce(1)
        scored_df = with_fallback_scores(
            with_sentiment_scores(
                texts_df, col("text"), Lexicon(make_input_df(spark, "lexicon", entries))
            )
        )
        return {
            text: tuple(values)
            for text, *values in sorted_rows(scored_df.select("text", *columns))
        }

    return score_texts


def test_computes_polarity_label_and_sign_label(score):
    cases = {
        "Good!": (0.7, "positive", "positive"),
        "good and bad": (0.05, "neutral", "positive"),
        "good plain": (0.35, "positive", "positive"),
        "very bad": (-0.9, "negative", "negative"),
        "very good": (1.0, "positive", "positive"),
        "very, very good": (1.0, "positive", "positive"),
        "not. good": (-0.35, "negative", "negative"),
        "isn’t very good": (-0.5, "negative", "negative"),
        "not a good": (-0.35, "negative", "negative"),
        "not я good": (-0.35, "negative", "negative"),
        "not that good": (0.7, "positive", "positive"),
        "not a very good": (1.0, "positive", "positive"),
        "okay": (0.1, "neutral", "positive"),
        "meh": (-0.1, "neutral", "negative"),
        "okay meh": (0.0, "neutral", "neutral"),
        "": (0.0, "neutral", "neutral"),
        None: (0.0, "neutral", "neutral"),
    }
    assert score(cases, "polarity", "label", "sign_label") == cases


def test_modifiers_do_not_leak_across_rows(score):
    cases = {
        "not": (0.0,),
        "good": (0.7,),
        "is not": (0.0,),
        "a bad very": (-0.6,),
        "": (0.0,),
        "okay": (0.1,),
    }
    assert score(cases, "polarity") == cases


def test_polarity_rounds_half_away_from_zero(score):
    entries = [
        make_lexicon_entry("up", polarity=0.123),
        make_lexicon_entry("down", polarity=-0.123),
        make_lexicon_entry("flat"),
    ]
    cases = {"up" + " flat" * 15: (0.007688,), "down" + " flat" * 15: (-0.007688,)}
    assert score(cases, "polarity", entries=entries) == cases


def test_long_text_is_scored_without_truncation(score):
    long_text = "filler " * 50_000 + "not bad"
    assert score([long_text], "polarity", "subjectivity") == {long_text: (0.3, 0.6)}


def test_fallback_scorer(score):
    def normalize(total):
        return round(total / math.sqrt(total**2 + 15), 4)

    cases = {
        "good day": (normalize(2.1), pytest.approx(1 / 4.1)),
        "quite good": (normalize(2.393), pytest.approx(1 / 4.393)),
        "barely bad": (normalize(-1.507), pytest.approx(1 / 3.507)),
        "not very bad": (
            normalize(2.093 * 0.74),
            pytest.approx(2 / (3 + 2.093 * 0.74)),
        ),
        "very plain": (0.0, 1.0),
        "!": (0.0, 0.0),
    }
    assert score(cases, "compound", "neutral_share") == cases


def test_report_has_one_line_per_v1_record(spark):
    # The truncated message is synthetic.
    payloads = [
        {"account_acct": "ann", "content_text": "so\ngood"},
        {"content_text": ""},
        {"content": "good"},
        b"{",
    ]
    messages_df = make_input_df(
        spark,
        "raw_messages",
        [
            make_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
    )
    lexicon = Lexicon(make_input_df(spark, "lexicon", LEXICON))
    assert sorted_rows(sentiment_report(messages_df, lexicon).select("line")) == [
        ("ann | so good... | positive (0.70)",),
        ("unknown | ... | neutral (0.00)",),
    ]
    with pytest.raises(ValueError, match="scorer"):
        sentiment_report(messages_df, lexicon, "other")


def test_report_rounds_half_to_even_at_two_decimals(spark):
    messages_df = make_input_df(
        spark,
        "raw_messages",
        [make_message(0, {"account_acct": "ann", "content_text": "eh"})],
    )
    lexicon = Lexicon(
        make_input_df(spark, "lexicon", [make_lexicon_entry("eh", polarity=-0.125)])
    )
    assert sorted_rows(sentiment_report(messages_df, lexicon).select("line")) == [
        ("ann | eh... | negative (-0.12)",)
    ]


def test_chart_v1_text_is_opt_in_and_read_verbatim(spark):
    messages_df = make_input_df(
        spark, "raw_messages", [make_message(0, {"content_text": "<bad>"})]
    )
    lexicon = Lexicon(make_input_df(spark, "lexicon", LEXICON))
    assert sorted_rows(
        chart_labels(messages_df, lexicon).select("label", "preview")
    ) == [("neutral", "[No text]...")]
    assert sorted_rows(
        chart_labels(messages_df, lexicon, True).select("label", "preview")
    ) == [("negative", "<bad>...")]


@pytest.mark.parametrize(
    "name",
    [
        "score_hashtags_stream",
        "sentiment_report_stream",
        "fallback_report_stream",
        "sentiment_distribution_stream",
        "sentiment_dashboard_end_to_end",
    ],
)
def test_stream_scores_match_with_and_without_lexicon_broadcast(
    spark, request, odd_dir, name
):
    expected = QUERIES[name](spark, odd_dir).toArrow()
    request.getfixturevalue("no_broadcast")
    assert_same_result(QUERIES[name](spark, odd_dir), expected)


def test_starter_lexicon_labels_basic_english(spark):
    entries_df = starter_lexicon(spark)
    assert entries_df.count() == entries_df.select("w").distinct().count()
    texts_df = spark.createDataFrame(
        pa.table(
            {"text": ["A really lovely result", "It isn't good", "The table is oak"]}
        )
    )
    labels_df = with_sentiment_scores(
        texts_df, col("text"), Lexicon(entries_df)
    ).select("text", "label")
    assert [label for _, label in sorted_rows(labels_df)] == [
        "positive",
        "negative",
        "neutral",
    ]
