"""Text cleaning and sentiment scoring queries for individual posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.functions import text
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.sentiment import score_content, with_fallback_scores
from tagtide.operators.timelines import build_previews
from tagtide.sources.tables import DataFolder


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags from each delivery's content with the fast method that the sentiment scorers use."""
    return (
        DataFolder(spark, data_dir)
        .read("statuses")
        .select("delivery_id", text.strip_tags("content").alias("text"))
    )


def clean_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delivery's HTML content to the plain text used in v1 records."""
    statuses_df = DataFolder(spark, data_dir).read("statuses", spread=True)
    return statuses_df.select(
        "delivery_id", text.clean_html(col("content")).alias("text")
    )


def post_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short dashboard preview of each post."""
    return build_previews(DataFolder(spark, data_dir).read("statuses", spread=True))


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivery's polarity and subjectivity, and apply both the report and chart labelling rules."""
    data = DataFolder(spark, data_dir)
    scored_df = score_content(
        data.read("statuses", spread=True), Lexicon(data.read("lexicon"))
    )
    return scored_df.select(
        "delivery_id", "polarity", "subjectivity", "label", "sign_label"
    )


def sentiment_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's compound score and neutral share with the fallback scorer."""
    data = DataFolder(spark, data_dir)
    annotated_df = Lexicon(data.read("lexicon")).read(
        data.read("statuses", spread=True), text.strip_tags("content")
    )
    return with_fallback_scores(annotated_df).select(
        "delivery_id", "compound", "neutral_share", col("compound_label").alias("label")
    )
