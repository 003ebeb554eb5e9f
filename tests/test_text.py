"""Edge-case tests for the text and time functions. The malformed markup is synthetic."""

import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tagtide.functions import text, times
from tagtide.plans import texts
from tests import plain
from tests.comparing import sorted_rows
from tests.rows import read_rows


def apply(spark, column_fn, values):
    """Apply a column function to the values and return a mapping from each input to its result."""
    inputs = list(values)
    df = spark.createDataFrame(pa.table({"place": range(len(inputs)), "value": inputs}))
    return {
        inputs[index]: result
        for index, result in sorted_rows(df.select("place", column_fn(col("value"))))
    }


def test_strip_tags_only_removes_tags(spark):
    cases = {
        "<p>one<br>two</p>": "onetwo",
        "a < b and c > d": "a  d",
        "1<2>3": "13",
        "<>x>": "",
        "<a\nhref>x": "x",
        " &amp; <script>x</script> <b": " &amp; x <b",
        "": "",
        None: None,
    }
    assert apply(spark, text.strip_tags, cases) == cases


def test_clean_html_extracts_plain_text(spark):
    cases = {
        "<p>a &amp; b<br>#<span>c</span></p>": "a & b # c",
        "<P>a</P><SCRIPT type=x>if (a<b) '</p>'</Script >b<style>p{}</style><template><i>c</i></template>": "a b",
        "a<!-- <b>\n --->b<!-- open": "a b<!-- open",
        "<scripted>a</scripted><script>b": "a b",
        "1 < 2 <3 <b": "1 < 2 <3 <b",
        "&lt;b&gt;x&lt;/b&gt; &amp;amp; &zzq; &eacute;&#233;&#xE9; &copy &#150;": "<b>x</b> &amp; &zzq; ééé © –",
        "&am<b>p;": "&am p;",
        "<p>&nbsp;a \n b　</p><p>\t</p>": "a \n b",
        f"&#{'9' * 5_000};&#{'0' * 5_000}65;&#0;&#xD800;": "�A��",
        "a&#1;b&#x7f;c&#xFFFF;d&#38;#1;": "a\x01b\x7fc￿d&#1;",
        "<template>a<template>b</template>c</template>d": "d",
        "a</template>b<TEMPLATE x>c<template>d<!--</template>-->e</Template >f": "a b c f",
        "<p></p>": "",
        None: "",
    }
    assert apply(spark, text.clean_html, cases) == cases


def test_clean_html_handles_batch_with_no_text(spark):
    assert apply(spark, text.clean_html, ["", "<p></p>", None]) == {
        "": "",
        "<p></p>": "",
        None: "",
    }


@pytest.mark.parametrize("opening", ["", f"<p{' ' * 5_000}>"], ids=["short", "long"])
def test_clean_html_matches_reference_on_random_markup(spark, opening):
    markup = [
        "<b>",
        "<script>",
        "</script>",
        "<STYLE x>",
        "</style>",
        "<template>",
        "</template>",
        "<!--",
        "-->",
    ]
    fragments = ["<", ">", "/", "p", *markup, "&", "amp;", " ", "é"]
    rng = random.Random(3)
    contents = {
        opening + "".join(rng.choices(fragments, k=rng.randrange(14)))
        for _ in range(3_000)
    }
    assert apply(spark, text.clean_html, contents) == {
        content: plain.clean_html(content) for content in contents
    }


def test_clean_html_handles_large_inputs_with_unclosed_markup(spark):
    tags, comments = "<a" * 500_000, "<!--x" * 200_000
    cases = {
        f"<p>{tags}": tags,
        f"<!---->{comments}<p>": comments,
        "</style>" + "<STYLE>x" * 100_000: " ".join("x" * 100_000),
    }
    cleaned = apply(spark, text.clean_html, cases)
    assert [cleaned[content] == expected for content, expected in cases.items()] == [
        True
    ] * 3


def test_clean_html_matches_reference_on_feed_data(spark, typical_dir):
    expected = [
        (row["delivery_id"], plain.clean_html(row["content"]))
        for row in read_rows(typical_dir, "statuses")
    ]
    assert sorted_rows(texts.clean_html(spark, typical_dir)) == sorted(expected)


def test_preview_counts_code_points_and_checks_for_empty_content_before_stripping(
    spark,
):
    cases = {
        None: "[No...",
        "": "[No...",
        "<p></p>": "...",
        "ab": "ab...",
        "<i>🙂🙂🙂🙂": "🙂🙂🙂...",
    }
    assert (
        apply(spark, lambda content: text.preview(text.display_text(content), 3), cases)
        == cases
    )


def test_tokens_are_lowercase_letters_with_at_most_one_apostrophe(spark):
    cases = {
        "Isn’t it ÜBER-good2go?": ["isn't", "it", "über", "good", "go"],
        "'a'b'c'": ["a'b", "c"],
        None: [],
    }
    assert apply(spark, text.tokens, cases) == cases


def test_parse_record_time_requires_exact_format(spark):
    base_time = datetime(2025, 3, 4, 10, tzinfo=UTC)
    valid = {
        "2025-03-04T10:00:00Z": base_time,
        "2025-03-04 02:00:00-08:00": base_time,
        "2025-03-04T15:45:00.5+05:45": base_time.replace(microsecond=500_000),
    }
    invalid = [
        "2025-03-04T10:00:00",
        "2025-03-04T10:00Z",
        "2025-03-04T10:00:00.1234567Z",
        "2025-03-04T10:00:00+0000",
        "2025-03-04T10:00:00Z\n",
        " 2025-03-04T10:00:00Z",
        "2025-02-29T10:00:00Z",
        "2025-03-04T24:00:00Z",
        "2025-03-04T10:00:60Z",
        "2025-03-04T10:00:00+25:00",
        "0000-03-04T10:00:00Z",
        "None",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert apply(spark, times.parse_record_time, cases) == cases


def test_parse_iso_time_accepts_reduced_precision_basic_format_and_long_fractions(
    spark,
):
    base_time = datetime(2025, 3, 4, 10, tzinfo=UTC)
    cases = {
        "2025-03-04T11:00:00+01": base_time,
        "2025-03-04T11:30:00+0130": base_time,
        "2025-03-04T10:00:00.000001999Z": base_time.replace(microsecond=1),
        "2025-03-04T10:00:00": None,
        "2025-03-04T10:06Z": base_time.replace(minute=6),
        "2025-03-04T11+01:00": base_time,
        "20250304T100607Z": base_time.replace(minute=6, second=7),
        "2025-03-04T10:06:07,5Z": base_time.replace(
            minute=6, second=7, microsecond=500_000
        ),
        "2025-0304T10:06Z": None,
        "20250230T10Z": None,
    }
    assert apply(spark, times.parse_iso_time, cases) == cases


def test_parse_iso_time_accepts_week_and_ordinal_dates(spark):
    cases = {
        "2025-W10-2T10:00:00Z": datetime(2025, 3, 4, 10, tzinfo=UTC),
        "2025W102T1130+0130": datetime(2025, 3, 4, 10, tzinfo=UTC),
        "2025-W01-1T00Z": datetime(2024, 12, 30, tzinfo=UTC),
        "2020-W53-7T00Z": datetime(2021, 1, 3, tzinfo=UTC),
        "2025-063T10:00Z": datetime(2025, 3, 4, 10, tzinfo=UTC),
        "2024366T00Z": datetime(2024, 12, 31, tzinfo=UTC),
        **dict.fromkeys(
            [
                "2025-W53-1T00Z",
                "2025-W00-7T00Z",
                "2025-W10-8T00Z",
                "2025-W102T00Z",
                "2025-W10-2T00",
            ]
        ),
        **dict.fromkeys(
            ["2025-366T00Z", "2025-000T00Z", "0000-001T00Z", "2025-063T25Z", "2025-063"]
        ),
    }
    assert apply(spark, times.parse_iso_time, cases) == cases


def test_timestamps_are_formatted_and_truncated_in_utc(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        datetime(2025, 11, 2, 4, 5, 6, 89_000, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert apply(spark, lambda ts: times.format_utc_timestamp(ts, "T"), timestamps) == {
        ts: ts.isoformat() for ts in timestamps
    }
    assert apply(spark, times.utc_day, timestamps) == {
        ts: ts.date() for ts in timestamps
    }
    expected_hours = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert apply(spark, times.utc_hour, timestamps) == expected_hours
