"""Shortest-path distances from a tracked hashtag in the co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit

from tagtide.functions.statuses import DEFAULT_HASHTAG, normalize_hashtag
from tagtide.graphs.cooccurrence import Cooccurrence, to_bidirectional_edges
from tagtide.operators.joins import SkewedRows, broadcast_if_small, checkpoint_with_size
from tagtide.workspace import checkpoint, new_scratch_path, write_table


def compute_hop_distances(
    graph: Cooccurrence, hashtag: str = DEFAULT_HASHTAG
) -> DataFrame:
    """Run a breadth-first search over the hashtag pairs that co-occur in at least 2 posts.

    Return each reachable hashtag with its distance (`hops`) and smallest predecessor on a shortest path (`via`).
    Each frontier is written as one partition of the result, so the query plan does not grow with the distance.
    """
    spark = graph.sets.sparkSession
    scratch_path = new_scratch_path(spark, "hops")

    def write_frontier(frontier: DataFrame, hops: int) -> tuple[DataFrame, int]:
        return checkpoint_with_size(
            frontier, keep=lambda df: write_table(df, f"{scratch_path}/hops={hops}")
        )

    representatives = graph.stand_ins(apart=normalize_hashtag(hashtag))
    edges = SkewedRows(
        checkpoint(
            to_bidirectional_edges(graph.pairs(stand_ins=representatives)).toDF(
                "via", "hashtag"
            )
        ),
        ["via"],
    )
    matching_sets = graph.sets.filter(
        array_contains("hashtags", normalize_hashtag(hashtag))
    )
    start = matching_sets.select(
        normalize_hashtag(hashtag).alias("hashtag"),
        lit(None).cast("string").alias("via"),
    ).distinct()
    frontier, frontier_size = write_frontier(start, 0)
    prev_frontier, prev_size, hops = frontier, frontier_size, 0
    while frontier_size:
        # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
        visited = broadcast_if_small(
            frontier.union(prev_frontier).select("hashtag"), frontier_size + prev_size
        )
        next_frontier = (
            edges.join(frontier.select(col("hashtag").alias("via")), frontier_size)
            .groupBy("hashtag")
            .agg(F.min("via").alias("via"))
            .join(visited, "hashtag", "anti")
        )
        prev_frontier, prev_size, hops = frontier, frontier_size, hops + 1
        frontier, frontier_size = write_frontier(next_frontier, hops)
    distances = spark.read.schema("hashtag string, via string, hops int").parquet(
        scratch_path
    )
    return graph.with_twins(distances, representatives).select("hashtag", "hops", "via")
