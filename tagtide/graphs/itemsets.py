"""Level-wise (Apriori-style) frequent itemset mining over hashtags.

Spark's FP-growth has no limit on itemset size, so three posts with the same forty hashtags would
produce 2 ** 40 itemsets. Extending itemsets one hashtag at a time allows stopping at any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
)

from tagtide.functions.text import join_with_commas
from tagtide.graphs.cooccurrence import Cooccurrence
from tagtide.operators.joins import checkpoint_with_size, skew_safe_join


def find_frequent_itemsets(
    graph: Cooccurrence,
    max_size: int = 4,
    min_posts: int = 3,
    support_divisor: int = 2_000,
) -> DataFrame:
    """Return the frequent itemsets of 2 to `max_size` hashtags.

    An itemset must appear in at least `min_posts` posts and in at least `1 / support_divisor` of all tagged posts.
    """
    min_count = max(min_posts, -(-graph.tagged_posts // support_divisor))
    pairs = graph.pairs(min_count).select(array("a"), "b", "together")
    level, level_size = checkpoint_with_size(pairs.toDF("stem", "last", "posts"))
    itemsets = level
    occurrences = _extend_prefixes(_prune_infrequent_hashtags(graph, min_count))
    for _ in range(2, max_size):
        if level_size == 0:
            break
        # Apriori pruning: prefix + [a, b] can be frequent only if both prefix + [a] and prefix + [b] are.
        extensions = level.groupBy("stem").agg(
            sort_array(collect_list("last")).alias("followers")
        )
        candidates = skew_safe_join(
            occurrences, extensions, ["stem"], at_most=level_size
        )
        occurrences = _extend_prefixes(
            candidates.withColumn("rest", array_intersect("followers", "rest"))
        )
        level, level_size = checkpoint_with_size(
            occurrences.select("stem", explode("rest").alias("last"), "posts")
            .groupBy("stem", "last")
            .agg(F.sum("posts").alias("posts"))
            .filter(col("posts") >= min_count)
        )
        itemsets = itemsets.unionByName(level)
    return itemsets.select(
        join_with_commas(array_append("stem", col("last"))).alias("hashtags_csv"),
        (size("stem") + 1).alias("set_size"),
        "posts",
        (col("posts") / graph.tagged_posts).alias("support"),
    )


def _prune_infrequent_hashtags(graph: Cooccurrence, min_count: int) -> DataFrame:
    """Drop hashtags found in fewer than `min_count` posts, and keep the sets with at least three hashtags left."""
    members = graph.sets.filter(size("hashtags") > 2).select(
        "set_id", "posts", explode("hashtags").alias("hashtag")
    )
    return (
        graph.with_posts_of(members, "hashtag")
        .filter(col("hashtag_posts") >= min_count)
        .groupBy("set_id", "posts")
        .agg(sort_array(collect_list("hashtag")).alias("rest"))
        .filter(size("rest") > 2)
        .select(array().cast("array<string>").alias("stem"), "rest", "posts")
    )


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Emit a row for each hashtag in `rest` but the last, appending it to `stem` and keeping the suffix as `rest`."""
    return (
        occurrences.select("*", posexplode("rest").alias("place", "next"))
        .filter(col("place") + 1 < size("rest"))
        .select(
            array_append("stem", col("next")).alias("stem"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            "posts",
        )
    )
