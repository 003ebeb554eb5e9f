"""Model training and evaluation queries."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.models import classifier, discussions, ratings, suggestions
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.watchlist import Watchlist
from tagtide.sources.tables import DataFolder
from tagtide.workspace import new_scratch_path, write_table


def scorer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three labelling rules against human ratings, per class."""
    data = DataFolder(spark, data_dir)
    return ratings.evaluate_rules(
        data.read("rated_posts", spread=True), Lexicon(data.read("lexicon"))
    )


def tune_label_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the width of the neutral band against human ratings."""
    data = DataFolder(spark, data_dir)
    return ratings.tune_neutral_band(
        data.read("rated_posts", spread=True), Lexicon(data.read("lexicon"))
    )


def learn_lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn polarities for out-of-vocabulary words, write them as entries that can extend the lexicon, and return them."""
    data = DataFolder(spark, data_dir)
    entries = ratings.learn_lexicon_entries(
        data.read("rated_posts", spread=True), data.read("lexicon")
    )
    stored_entries = write_table(entries, new_scratch_path(spark, "learned-words"))
    return stored_entries.select("w", "positive_posts", "negative_posts", "polarity")


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a classifier on the training split, then use it to label the held-out posts."""
    data = DataFolder(spark, data_dir)
    model_path = new_scratch_path(spark, "sentiment-model")
    rated_posts = data.read("rated_posts", spread=True)
    lexicon = Lexicon(data.read("lexicon"))
    held_out = rated_posts.filter("held_out").select("post_id", "content").distinct()
    try:
        classifier.train_classifier(rated_posts, lexicon, model_path)
    except classifier.NoTrainingDataError:
        return classifier.classify_without_model(held_out, lexicon).drop("content")
    return classifier.classify(held_out, lexicon, model_path).drop("content")


def suggest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three watchlist hashtags for each post in the last week, using a model trained on earlier posts."""
    data = DataFolder(spark, data_dir)
    return suggestions.suggest_for_last_days(
        data.read("statuses", spread=True), Watchlist(data.read("watchlist"))
    )


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract discussion topics from post text and return daily volume and sentiment per topic."""
    data = DataFolder(spark, data_dir)
    return discussions.topic_trends(
        data.read("statuses", spread=True), Lexicon(data.read("lexicon"))
    )
