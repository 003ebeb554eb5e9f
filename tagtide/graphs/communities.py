"""Detect communities of hashtags that co-occur more often than expected from their individual frequencies."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from tagtide.graphs.cooccurrence import Cooccurrence, to_bidirectional_edges
from tagtide.operators.joins import SkewedRows, skew_safe_join
from tagtide.operators.posts import explode_hashtags
from tagtide.operators.ranking import keep_first
from tagtide.workspace import IterationTables, checkpoint, checkpoint_with_metric

# Updates are synchronous, so two hashtags could swap communities indefinitely. To avoid this, only the last
# sweep of each cycle is unrestricted; the others only allow moves to a higher-volume community.
_SWEEPS_PER_CYCLE = 3


def hashtag_communities(graph: Cooccurrence) -> DataFrame:
    """Return each hashtag with its `posts`, its `community` (named after the most used member) and the community size.

    Edges are weighted by observed minus expected co-occurrences, so a popular hashtag cannot merge all communities.
    Connected hashtags are grouped by optimizing modularity until it stops improving, as in the Louvain local moving
    phase (Blondel et al., 2008). The remaining hashtags, mostly rare ones, are assigned by plurality vote of their posts.
    """
    representatives = graph.stand_ins()
    assignments = _group_by_modularity(
        graph, _get_excess_cooccurrences(graph, representatives)
    )
    all_assignments = checkpoint(
        _assign_ungrouped_hashtags(
            graph, graph.with_twins(assignments, representatives)
        )
    )
    communities = all_assignments.groupBy("label").agg(
        min_by("hashtag", struct(-col("posts"), "hashtag")).alias("community"),
        F.count("*").alias("community_size"),
    )
    with_communities = skew_safe_join(
        all_assignments, communities, ["label"], at_most=graph.size_bound
    )
    return with_communities.select("hashtag", "posts", "community", "community_size")


def _get_excess_cooccurrences(
    graph: Cooccurrence, representatives: DataFrame
) -> DataFrame:
    expected_count = col("a_posts") * (col("b_posts") / graph.tagged_posts)
    excess = F.round(col("together") - expected_count).cast("long")
    pairs = graph.with_posts_of(graph.pairs(stand_ins=representatives), "a", "b")
    return pairs.withColumn("together", excess).filter(col("together") > 0)


def _group_by_modularity(graph: Cooccurrence, pairs: DataFrame) -> DataFrame:
    """Iterate until labels converge or a full cycle fails to improve modularity, then return the best assignment."""
    edges, total_weight = checkpoint_with_metric(
        to_bidirectional_edges(pairs, "together"), F.sum("together")
    )
    out_edges = SkewedRows(edges, ["hashtag"])
    members = (
        edges.groupBy("hashtag")
        .agg(F.sum("together").alias("degree"))
        .withColumn("label", col("hashtag"))
    )
    # Summing each hashtag's gain in its current community gives the modularity before the sweep, up to constants.
    modularity = F.sum(col("home_gain").cast("decimal(28, 6)")).cast("double")
    best_members = members
    best_modularity = None
    best_sweep = 0
    iteration_tables = IterationTables(kept=_SWEEPS_PER_CYCLE + 1)
    for sweep in count(1):
        is_unrestricted = sweep % _SWEEPS_PER_CYCLE == 0
        reassigned = _reassign_communities(
            members, out_edges, graph.size_bound, total_weight, is_unrestricted
        )
        members, (move_count, current_modularity) = checkpoint_with_metric(
            reassigned, array(count_if("moved"), modularity), keep=iteration_tables
        )
        if best_modularity is None or current_modularity > best_modularity:
            best_members = members
            best_modularity = current_modularity
            best_sweep = sweep
        if (
            is_unrestricted
            and move_count == 0
            or sweep - best_sweep >= _SWEEPS_PER_CYCLE
        ):
            return best_members.select("hashtag", col("home").alias("label"))


def _reassign_communities(
    members: DataFrame,
    out_edges: SkewedRows,
    size_bound: int,
    total_weight: int | None,
    is_unrestricted: bool,
) -> DataFrame:
    """Assign each hashtag to the community, its own or a neighbour's, with the highest modularity gain."""
    volumes = members.groupBy("label").agg(F.sum("degree").alias("volume"))
    with_volumes = skew_safe_join(
        members.select("label", "hashtag", "degree"),
        volumes,
        ["label"],
        at_most=size_bound,
    )
    candidate_weights = (
        with_volumes.select("hashtag", "label", "volume", lit(0).alias("together"))
        .union(
            out_edges.join(with_volumes, size_bound).select(
                "related", "label", "volume", "together"
            )
        )
        .groupBy("hashtag", "label", "volume")
        .agg(F.sum("together").alias("together"))
    )
    current_assignments = with_volumes.withColumnsRenamed(
        {"label": "home", "volume": "home_volume"}
    )
    candidates = skew_safe_join(
        candidate_weights, current_assignments, ["hashtag"], at_most=size_bound
    )
    is_move = col("label") != col("home")
    if not is_unrestricted:
        volume_delta = col("volume") - col("home_volume")
        candidates = candidates.filter(
            (volume_delta > 0) | ((volume_delta == 0) & (col("label") <= col("home")))
        )
    volume_without_self = col("volume") - when(is_move, 0).otherwise(col("degree"))
    gain = col("together") - col("degree") * (volume_without_self / lit(total_weight))
    scored = candidates.select(
        "hashtag", "degree", "label", "home", is_move.alias("moved"), gain.alias("gain")
    )
    current_gain = F.max(when(~col("moved"), col("gain")))
    return keep_first(
        scored,
        ["hashtag"],
        struct(-col("gain"), "moved", "label"),
        home_gain=current_gain,
    )


def _assign_ungrouped_hashtags(
    graph: Cooccurrence, assignments: DataFrame
) -> DataFrame:
    """Label each unassigned hashtag by plurality vote of its posts; a post votes for its hashtags' most common community.

    A post with no assigned hashtags seeds a new community.
    """
    members = skew_safe_join(
        explode_hashtags(graph.sets), assignments, ["hashtag"], "left", graph.size_bound
    )
    set_votes = members.groupBy(
        "set_id", coalesce("label", "hashtag").alias("leaning")
    ).agg(F.count("label").alias("n"))
    set_labels = keep_first(set_votes, ["set_id"], struct(-col("n"), "leaning")).drop(
        "n"
    )
    hashtag_votes = (
        members.filter(col("label").isNull())
        .join(set_labels, "set_id")
        .groupBy("hashtag", "leaning")
        .agg(F.sum("posts").alias("n"))
    )
    new_assignments = keep_first(
        hashtag_votes, ["hashtag"], struct(-col("n"), "leaning")
    ).select("hashtag", "leaning")
    return assignments.union(new_assignments).join(graph.hashtags, "hashtag")
