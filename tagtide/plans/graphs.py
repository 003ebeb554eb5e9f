"""Queries over the hashtag co-occurrence graph and the reblog graph."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.statuses import DEFAULT_HASHTAG
from tagtide.graphs import (
    clusters,
    communities,
    cooccurrence,
    hops,
    influence,
    itemsets,
    propagation,
)
from tagtide.operators.lexicon import Lexicon
from tagtide.sources.tables import DataFolder


def _build_hashtag_graph(
    spark: SparkSession, data_dir: str
) -> cooccurrence.Cooccurrence:
    return cooccurrence.Cooccurrence(DataFolder(spark, data_dir).read("statuses"))


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-occurring hashtags for each hashtag."""
    return cooccurrence.related_hashtags(_build_hashtag_graph(spark, data_dir))


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four hashtags."""
    return itemsets.find_frequent_itemsets(_build_hashtag_graph(spark, data_dir))


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into connected components over strong co-occurrence edges."""
    return clusters.hashtag_clusters(_build_hashtag_graph(spark, data_dir))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hashtag communities, even when popular hashtags connect the entire graph."""
    return communities.hashtag_communities(_build_hashtag_graph(spark, data_dir))


def hashtag_hops_from_tracked(
    spark: SparkSession, data_dir: str, hashtag: str = DEFAULT_HASHTAG
) -> DataFrame:
    """Compute each hashtag's hop distance from the tracked hashtag in the co-occurrence graph."""
    return hops.compute_hop_distances(_build_hashtag_graph(spark, data_dir), hashtag)


def hashtag_sentiment_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's mean polarity, smoothed over its neighbors in the co-occurrence graph."""
    data = DataFolder(spark, data_dir)
    return propagation.smoothed_polarity(
        data.read("statuses", spread=True), Lexicon(data.read("lexicon"))
    )


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by influence, giving more weight to reblogs from influential accounts."""
    return influence.account_influence(DataFolder(spark, data_dir).read("statuses"))
