"""Author ranking by PageRank on the reblog graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, inline, lit, struct

from tagtide.operators.joins import SkewedRows, checkpoint_with_size, skew_safe_join
from tagtide.operators.posts import get_latest_posts
from tagtide.workspace import checkpoint, checkpoint_with_metric

DAMPING = 0.85
_STEPS_PER_CHECK = 3


def account_influence(statuses: DataFrame, tolerance: float = 0.009) -> DataFrame:
    """Return `reblogs_received` and `influence` for each account that reblogs or is reblogged.

    Influence scores sum to 1, and each is guaranteed to be within the relative `tolerance` of its exact PageRank.
    """
    reblogs = get_latest_posts(
        statuses, col("account.acct").alias("acct"), col("reblog.acct").alias("target")
    )
    edge_weights = checkpoint(
        reblogs.filter(col("acct") != col("target")).groupBy("acct", "target").count()
    )
    endpoints = array(
        struct("acct", col("count").alias("given"), lit(0).alias("got")),
        struct(
            col("target").alias("acct"),
            lit(0).alias("given"),
            col("count").alias("got"),
        ),
    )
    accounts, accounts_size = checkpoint_with_size(
        edge_weights.select(inline(endpoints))
        .groupBy("acct")
        .agg(
            F.sum("given").alias("reblogs_given"),
            F.sum("got").alias("reblogs_received"),
        )
    )
    damped_weight = DAMPING * col("count") / col("reblogs_given")
    edges = checkpoint(
        skew_safe_join(edge_weights, accounts, ["acct"], at_most=accounts_size).select(
            "acct", "target", damped_weight.alias("share")
        )
    )
    ranks = _page_rank(
        accounts.select("acct"), accounts_size, SkewedRows(edges, ["acct"]), tolerance
    )
    influence = col("rank") / ranks.agg(F.sum("rank")).scalar()
    return accounts.join(ranks, "acct").select(
        "acct", "reblogs_received", influence.alias("influence")
    )


def _page_rank(
    accounts: DataFrame, accounts_size: int, edges: SkewedRows, tolerance: float
) -> DataFrame:
    """Compute unnormalized PageRank by power iteration on `rank = base + received`.

    Any rank vector solves this equation exactly for a per-account implied base of `rank - received`.
    The solution is monotonic in each base, so once the bases agree within the tolerance, the ranks have converged.
    Their mean becomes the next base: the uniform contribution from teleportation and dangling nodes.
    """
    implied_base = col("rank") - col("received")
    base_stats = array(
        *[
            coalesce(agg_func(implied_base), lit(1.0))
            for agg_func in (F.min, avg, F.max)
        ]
    )
    state = accounts.withColumn("received", lit(0.0))
    base = 1.0
    zero_contributions = state
    while True:
        for _ in range(_STEPS_PER_CHECK):
            ranks = state.select("acct", (col("received") + base).alias("rank"))
            contributions = edges.join(ranks, accounts_size).select(
                "target", col("rank") * col("share")
            )
            state = (
                zero_contributions.union(contributions)
                .groupBy("acct")
                .agg(F.sum("received").alias("received"))
            )
        state, (min_base, base, max_base) = checkpoint_with_metric(
            state.join(ranks, "acct"), base_stats
        )
        if max_base <= min_base * (1 + tolerance):
            return state.select("acct", "rank")
