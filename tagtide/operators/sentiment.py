"""Lexicon-based sentiment scoring, including the variants used by the raw topic's report and chart consumers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tagtide import schemas
from tagtide.functions import scores
from tagtide.functions.text import (
    DASHBOARD_PREVIEW_LENGTH,
    REPORT_PREVIEW_LENGTH,
    display_text,
    preview,
    strip_tags,
)
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import (
    ARRIVAL_ORDER_COLUMNS,
    POSITION_COLUMNS,
    decode,
    with_parsed_record,
)

SCORERS = ("main", "fallback")


def with_sentiment_scores(df: DataFrame, text: Column, lexicon: Lexicon) -> DataFrame:
    """Score `text`, adding `reading`, `polarity`, `subjectivity`, the report's `label` and the chart's `sign_label`."""
    reading = col("reading")
    polarity = col("polarity")
    return (
        lexicon.read(df, text)
        .withColumns(
            {
                "polarity": scores.polarity(reading),
                "subjectivity": scores.subjectivity(reading),
            }
        )
        .withColumns(
            {
                "label": scores.band_label(polarity),
                "sign_label": scores.sign_label(polarity),
            }
        )
    )


def with_fallback_scores(df: DataFrame) -> DataFrame:
    """Add `compound`, `neutral_share` and `compound_label` to a DataFrame that has a `reading` column."""
    reading = col("reading")
    scored = df.withColumns(
        {
            "compound": scores.compound(reading),
            "neutral_share": scores.neutral_share(reading),
        }
    )
    return scored.withColumn("compound_label", scores.band_label(col("compound")))


def score_content(
    df: DataFrame, lexicon: Lexicon, wanted: Column | None = None
) -> DataFrame:
    """Apply `with_sentiment_scores` to HTML-stripped `content`. Rows not matching `wanted` are scored as empty text."""
    text = strip_tags("content")
    return with_sentiment_scores(
        df, text if wanted is None else when(wanted, text), lexicon
    )


def sentiment_report(
    raw_messages: DataFrame, lexicon: Lexicon, scorer: str = "main"
) -> DataFrame:
    """Return the author, preview, sentiment and a printable `line` for each v1 record.

    With the 'fallback' scorer, `polarity` is the compound score and `subjectivity` is the neutral share.
    """
    if scorer not in SCORERS:
        raise ValueError(f"scorer must be one of {SCORERS}, not {scorer!r}")
    records = decode(
        raw_messages,
        schemas.select_fields(schemas.V1_RECORD, "account_acct", "content_text"),
    )
    scored = with_sentiment_scores(
        records.filter(col("content_text").isNotNull()), col("content_text"), lexicon
    )
    if scorer == "fallback":
        scored = with_fallback_scores(scored).withColumns(
            {
                "polarity": col("compound"),
                "subjectivity": col("neutral_share"),
                "label": col("compound_label"),
            }
        )
    line = scores.format_report_line(
        col("account_acct"), col("preview"), col("label"), col("polarity")
    )
    return scored.withColumn(
        "preview", preview("content_text", REPORT_PREVIEW_LENGTH)
    ).select(
        *POSITION_COLUMNS,
        "account_acct",
        "preview",
        "polarity",
        "subjectivity",
        "label",
        line.alias("line"),
    )


def chart_labels(
    raw_messages: DataFrame, lexicon: Lexicon, read_v1_text: bool = False
) -> DataFrame:
    """Return the chart's `label` and `preview` for each message that is a JSON object.

    The chart reads the v2 field `content`, so v1 records are treated as empty text unless `read_v1_text` is set.
    """
    schema = schemas.select_fields(schemas.V2_RECORD, "content")
    text = display_text(col("record.content"))
    if read_v1_text:
        schema = schema.add(schemas.V1_RECORD["content_text"])
        text = coalesce("record.content_text", text)
    texts = (
        with_parsed_record(raw_messages, schema)
        .filter(col("record").isNotNull())
        .select(*ARRIVAL_ORDER_COLUMNS, text.alias("text"))
    )
    return with_sentiment_scores(texts, col("text"), lexicon).select(
        *ARRIVAL_ORDER_COLUMNS,
        col("sign_label").alias("label"),
        preview("text", DASHBOARD_PREVIEW_LENGTH).alias("preview"),
    )
