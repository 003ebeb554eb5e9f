"""Cluster hashtags into connected components of strong co-occurrence edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, when

from tagtide.graphs.cooccurrence import Cooccurrence
from tagtide.operators.joins import max_size_in_narrow_rows, skew_safe_join
from tagtide.workspace import (
    IterationTables,
    checkpoint_with_metric,
    repartition_for_write,
)


def hashtag_clusters(graph: Cooccurrence, inverse_min_jaccard: int = 10) -> DataFrame:
    """Return each hashtag with its `cluster`, named after the lexicographically smallest member, and the cluster size.

    Two hashtags share an edge if they co-occur in at least 2 posts with Jaccard similarity >= 1 / `inverse_min_jaccard`.
    """
    union_size = col("a_posts") + col("b_posts") - col("together")
    representatives = graph.stand_ins()
    edges = graph.with_posts_of(
        graph.pairs(stand_ins=representatives), "a", "b"
    ).filter(col("together") * inverse_min_jaccard >= union_size)
    roots = find_connected_components(
        edges.select("b", "a").union(representatives).toDF("high", "low")
    )
    with_roots = graph.hashtags.join(roots.toDF("hashtag", "root"), "hashtag", "left")
    members = with_roots.select("hashtag", coalesce("root", "hashtag").alias("cluster"))
    sizes = members.groupBy("cluster").agg(count("*").alias("cluster_size"))
    with_sizes = skew_safe_join(members, sizes, ["cluster"], at_most=graph.size_bound)
    return with_sizes.select("hashtag", "cluster", "cluster_size")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges with `high` > `low` to one edge from each non-root node to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). These never increase the edge count
    and converge in a polylogarithmic number of iterations, even on long chains.
    """
    edges, size_bound = checkpoint_with_metric(edges, max_size_in_narrow_rows(edges))
    changed_count = size_bound
    iteration_tables = IterationTables()
    while changed_count:
        updated_edges = _small_star(_large_star(edges, size_bound), size_bound)
        edges, changed_count = checkpoint_with_metric(
            repartition_for_write(updated_edges, size_bound),
            count_if("changed"),
            keep=iteration_tables,
        )
    return edges.select("high", "low")


def _large_star(edges: DataFrame, size_bound: int) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_safe_join(edges, min_neighbours, ["low"], "left", size_bound).select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("changed"),
    )


def _small_star(edges: DataFrame, size_bound: int) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    should_reconnect = col("low") != col("least")
    return (
        skew_safe_join(edges, _min_neighbours(edges), ["high"], at_most=size_bound)
        .groupBy(when(should_reconnect, col("low")).otherwise(col("high")), "least")
        .agg(bool_or(col("changed") | should_reconnect))
        .toDF("high", "low", "changed")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
