"""Hashtag co-occurrence analysis."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    nth_value,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tagtide.functions.statuses import distinct_hashtags
from tagtide.operators.joins import max_size_in_narrow_rows, skew_safe_join
from tagtide.operators.posts import explode_hashtags, get_latest_posts
from tagtide.operators.ranking import keep_last, top_n_per_group
from tagtide.sources.tables import empty_dataframe
from tagtide.workspace import checkpoint, checkpoint_with_metric

# Pairs are enumerated directly only for posts with at most this many hashtags, which bounds the work per post.
MAX_NARROW_POST_HASHTAGS = 64


class Cooccurrence:
    """Hashtag sets of the latest posts, computed once and shared by downstream analyses.

    `sets` has one row per distinct set: a `set_id`, its `hashtags` in code point order, and the
    number of `posts` with exactly that set. Posts with identical hashtags therefore collapse to one row.
    """

    def __init__(self, statuses: DataFrame, narrow: int = MAX_NARROW_POST_HASHTAGS):
        hashtag_sets = (
            get_latest_posts(statuses, distinct_hashtags())
            .filter(size("hashtags") > 0)
            .groupBy(sort_array("hashtags").alias("hashtags"))
            .agg(F.min("id").alias("set_id"), count("*").alias("posts"))
        )
        totals = array(
            coalesce(F.sum("posts"), lit(0)), count_if(size("hashtags") > narrow)
        )
        self.sets, (self.tagged_posts, self._wide_sets) = checkpoint_with_metric(
            hashtag_sets, totals
        )
        self._narrow = narrow

    @cached_property
    def _counted_hashtags(self) -> tuple[DataFrame, int]:
        hashtag_counts = (
            explode_hashtags(self.sets)
            .groupBy("hashtag")
            .agg(F.sum("posts").alias("posts"))
        )
        return checkpoint_with_metric(
            hashtag_counts, max_size_in_narrow_rows(hashtag_counts)
        )

    @property
    def hashtags(self) -> DataFrame:
        """Every `hashtag` with its number of `posts`."""
        return self._counted_hashtags[0]

    @property
    def size_bound(self) -> int:
        """Upper bound on the size of a table with one row per hashtag, measured in narrow rows."""
        return self._counted_hashtags[1]

    def with_posts_of(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a `<name>_posts` post count for each of the given hashtag columns."""
        for name in columns:
            df = skew_safe_join(
                df,
                self.hashtags.toDF(name, f"{name}_posts"),
                [name],
                at_most=self.size_bound,
            )
        return df

    def stand_ins(self, kept: int = 1, apart: Column | None = None) -> DataFrame:
        """Map each hashtag that pair generation can skip to a representative (`stand_in`) from exactly the same posts.

        Such hashtags have identical co-occurrence counts and form an equivalence class. Only the first
        `max(kept, narrow)` of each class in code point order are paired, and the last of these represents the rest.
        `apart` optionally excludes one hashtag from the classes.
        """
        if not self._wide_sets:
            return empty_dataframe(
                self.sets.sparkSession,
                StructType.fromDDL("hashtag string, stand_in string"),
            )
        kept = max(kept, self._narrow)
        fingerprint = array(
            count("*"), *[bit_xor(xxhash64("set_id", lit(salt))) for salt in range(2)]
        )
        # Window partitions are bounded: a class is no larger than a single post's hashtag list.
        class_window = Window.partitionBy("carriers").orderBy("hashtag")
        return checkpoint(
            explode_hashtags(self.sets)
            .filter(~col("hashtag").eqNullSafe(apart))
            .groupBy("hashtag")
            .agg(fingerprint.alias("carriers"), F.sum("posts").alias("posts"))
            .filter(col("posts") >= 2)
            .select(
                "hashtag",
                nth_value("hashtag", kept).over(class_window).alias("stand_in"),
            )
            .filter(col("hashtag") > col("stand_in"))
        )

    def with_twins(self, df: DataFrame, stand_ins: DataFrame) -> DataFrame:
        """Append a copy of each representative's rows for every hashtag it represents."""
        if not self._wide_sets:
            return df
        df = checkpoint(df)
        copies = stand_ins.join(
            df.withColumnRenamed("hashtag", "stand_in"), "stand_in"
        ).drop("stand_in")
        return df.unionByName(copies)

    def pairs(
        self, min_together: int = 2, stand_ins: DataFrame | None = None
    ) -> DataFrame:
        """Return the hashtag pairs `a` < `b` found in at least `min_together` posts, with exact counts in `together`.

        Hashtags mapped in `stand_ins` are excluded. Otherwise, two posts sharing a long hashtag list would
        produce every pair in it.
        """
        if min_together < 2:
            raise ValueError(
                "min_together must be at least 2: single meetings are quadratic in a post's hashtags."
            )
        is_narrow = size("hashtags") <= self._narrow
        cooccurrences = (
            self.sets.filter(is_narrow)
            .select("hashtags", "posts", posexplode("hashtags").alias("place", "a"))
            .select(
                "a",
                explode(F.slice("hashtags", col("place") + 2, self._narrow)).alias("b"),
                "posts",
            )
        )
        if self._wide_sets:
            wide_sets = self._trimmed(
                self.sets.filter(~is_narrow), min_together, stand_ins
            )
            cooccurrences = self._add_wide_sets(cooccurrences, wide_sets)
        pair_counts = cooccurrences.groupBy("a", "b").agg(
            F.sum("posts").alias("together")
        )
        return pair_counts.filter(col("together") >= min_together)

    def _trimmed(
        self, hashtag_sets: DataFrame, min_posts: int, stand_ins: DataFrame | None
    ) -> DataFrame:
        """Prune hashtags that appear in fewer than `min_posts` posts or have a representative."""
        members = self.with_posts_of(explode_hashtags(hashtag_sets), "hashtag").filter(
            col("hashtag_posts") >= min_posts
        )
        if stand_ins is not None:
            members = skew_safe_join(
                members, stand_ins, ["hashtag"], "left", self.size_bound
            )
            members = members.filter(col("stand_in").isNull())
        hashtags = sort_array(collect_list("hashtag")).alias("hashtags")
        return checkpoint(members.groupBy("set_id", "posts").agg(hashtags))

    def _add_wide_sets(
        self, cooccurrences: DataFrame, wide_sets: DataFrame
    ) -> DataFrame:
        """Add co-occurrence counts from wide posts without enumerating all their pairs.

        A pair needs at least two posts, so it must occur in a post other than the widest one containing `a`.
        That post is therefore never exploded for `a`; pairs found elsewhere are looked up in it instead. The
        remaining sets are split into chunks so that the join distributes the work across the cluster.
        """
        members = wide_sets.select(
            "set_id",
            "posts",
            size("hashtags").alias("width"),
            posexplode("hashtags").alias("place", "a"),
        )
        widest = keep_last(
            members.filter(col("posts") == 1), ["a"], struct("width", "set_id")
        ).select("a", "set_id")
        current_chunk = floor(col("place") / self._narrow)
        last_chunk = floor((col("width") - 1) / self._narrow)
        chunks = members.groupBy("set_id", current_chunk.alias("chunk")).agg(
            collect_list("a").alias("partners")
        )
        wide_pairs = (
            members.join(widest.hint("merge"), ["a", "set_id"], "anti")
            .withColumn("chunk", explode(sequence(current_chunk, last_chunk)))
            .join(chunks.hint("merge"), ["set_id", "chunk"])
            .select("a", explode("partners").alias("b"), "posts")
            .filter(col("a") < col("b"))
        )
        candidates = checkpoint(
            cooccurrences.unionByName(wide_pairs)
            .groupBy("a", "b")
            .agg(F.sum("posts").alias("posts"))
        )
        widest_matches = skew_safe_join(
            candidates.select("a", "b"), widest, ["a"]
        ).join(members.select("set_id", col("a").alias("b"), "posts"), ["set_id", "b"])
        return candidates.unionByName(widest_matches.drop("set_id"))


def to_bidirectional_edges(pairs: DataFrame, *columns: Column | str) -> DataFrame:
    """Expand each pair into two directed edges from `hashtag` to `related`."""
    edges = [
        struct(col(src).alias("hashtag"), col(dst).alias("related"))
        for src, dst in ("ab", "ba")
    ]
    return pairs.select(inline(array(*edges)), *columns)


def related_hashtags(graph: Cooccurrence, limit: int = 10) -> DataFrame:
    """Return the top co-occurring hashtags for each hashtag. `lift` is the ratio of observed to expected counts."""
    # Ties are broken by code point, so a ranking needs only the first `limit` of a class besides the hashtag itself.
    representatives = graph.stand_ins(kept=limit + 1)
    edges = to_bidirectional_edges(graph.pairs(stand_ins=representatives), "together")
    top_related = graph.with_twins(
        top_n_per_group(edges, ["hashtag"], [desc("together"), "related"], limit),
        representatives,
    )
    count_product = col("hashtag_posts").cast("double") * col("related_posts")
    lift = col("together") * float(graph.tagged_posts) / count_product
    return graph.with_posts_of(top_related, "hashtag", "related").select(
        "hashtag", "rank", "related", "together", lift.alias("lift")
    )
