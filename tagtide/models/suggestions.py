"""Suggest watchlist hashtags from post text, so that untagged posts can also be tracked."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log1p,
    size,
    unix_date,
)

from tagtide.functions.statuses import distinct_hashtags
from tagtide.functions.text import extract_content_words
from tagtide.functions.times import utc_day
from tagtide.operators.joins import checkpoint_with_size, skew_safe_join
from tagtide.operators.posts import (
    explode_hashtags,
    get_latest_posts,
    filter_dated_posts,
)
from tagtide.operators.ranking import top_n_per_group
from tagtide.operators.watchlist import Watchlist
from tagtide.workspace import checkpoint_with_metric

# Smoothing weight: the fraction of a post's words attributed to its hashtag rather than the background distribution.
_OWN_WORDS = 0.2
# A word is a feature for a hashtag only if its rate under that hashtag is at least this multiple of its overall rate.
_MIN_LIFT = 2.0


@dataclass(frozen=True)
class HashtagModel:
    """Naive Bayes over words with Jelinek-Mercer smoothing, stored as two DataFrames so that it scales to any size.

    `priors` holds a log `prior` for every watchlist hashtag, and `evidence` holds a positive `weight` for each
    word `w` that is predictive of a hashtag. Their sizes are measured in narrow rows.
    """

    priors: DataFrame
    evidence: DataFrame
    priors_size: int
    evidence_size: int

    @classmethod
    def train(cls, posts: DataFrame, watchlist: Watchlist) -> "HashtagModel":
        """Fit on posts with `words` and `hashtags`. A post yields one example for each of its watchlist hashtags."""
        examples = watchlist.keep(explode_hashtags(posts.select("hashtags", "words")))
        hashtag_totals, totals_size = checkpoint_with_size(
            examples.groupBy("hashtag").agg(
                count("*").alias("posts"), F.sum(size("words")).alias("hashtag_words")
            )
        )
        word_counts = (
            examples.select("hashtag", explode("words").alias("w"))
            .groupBy("w", "hashtag")
            .count()
        )
        # Each window partition has at most one row per watchlist hashtag.
        word_stats = word_counts.withColumn(
            "word_uses", F.sum("count").over(Window.partitionBy("w"))
        )
        overall_rate = (
            col("word_uses") / hashtag_totals.agg(F.sum("hashtag_words")).scalar()
        )
        evidence, evidence_size = checkpoint_with_size(
            skew_safe_join(word_stats, hashtag_totals, ["hashtag"], at_most=totals_size)
            .withColumn("lift", col("count") / col("hashtag_words") / overall_rate)
            .filter(col("lift") >= _MIN_LIFT)
            .select(
                "w", "hashtag", log1p(_OWN_WORDS * (col("lift") - 1)).alias("weight")
            )
        )
        log_prior = log1p(coalesce("posts", lit(0)))
        priors = watchlist.hashtags.join(hashtag_totals, "hashtag", "left").select(
            "hashtag", log_prior.alias("prior")
        )
        priors, priors_size = checkpoint_with_size(priors)
        return cls(priors, evidence, priors_size, evidence_size)

    def suggest(self, posts: DataFrame, limit: int = 3) -> DataFrame:
        """Return the `limit` most likely hashtags and their `rank` for each post `id`, given its `words`."""
        words = posts.select("id", explode("words").alias("w"))
        # Weights are always positive, so among hashtags with no matching words, only the highest priors can qualify.
        top_prior_hashtags = (
            self.priors.orderBy(desc("prior"), "hashtag")
            .limit(limit)
            .agg(collect_list("hashtag"))
        )
        fallbacks = posts.withColumn("commonest", top_prior_hashtags.scalar()).select(
            "id", explode("commonest"), lit(0.0)
        )
        candidates = (
            skew_safe_join(words, self.evidence, ["w"], at_most=self.evidence_size)
            .select("id", "hashtag", "weight")
            .union(fallbacks)
            .groupBy("id", "hashtag")
            .agg(F.sum("weight").alias("weight"))
        )
        scored = skew_safe_join(
            candidates, self.priors, ["hashtag"], at_most=self.priors_size
        )
        sort_order = [(col("prior") + col("weight")).desc(), "hashtag"]
        return top_n_per_group(scored, ["id"], sort_order, limit).select(
            "id", "rank", "hashtag"
        )


def suggest_for_last_days(
    statuses: DataFrame, watchlist: Watchlist, days: int = 7
) -> DataFrame:
    """Suggest hashtags for all posts in the feed's last `days` UTC days, using a model trained on earlier posts."""
    day = unix_date(utc_day("created_at"))
    posts, last_day = checkpoint_with_metric(
        filter_dated_posts(
            get_latest_posts(
                statuses,
                "created_at",
                distinct_hashtags(),
                extract_content_words("content").alias("words"),
            )
        ),
        F.max(day),
    )
    is_recent = lit(last_day) - day < days
    return HashtagModel.train(posts.filter(~is_recent), watchlist).suggest(
        posts.filter(is_recent)
    )
