"""Unsupervised topic discovery from post text.

Posts are too short for topic mixtures, and on a multilingual feed LDA mostly clusters by language.
Instead, each post has one topic, defined by a set of keywords: words that are far more frequent in
its posts than in their language overall. Fitting alternates between selecting keywords and assigning posts.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
)

from tagtide.functions.scores import label_counts, mean_score
from tagtide.functions.statuses import language
from tagtide.functions.text import SIMPLE_TAG_PATTERN, tokens
from tagtide.functions.times import utc_day
from tagtide.operators.joins import (
    max_size_in_narrow_rows,
    checkpoint_with_size,
    skew_safe_join,
)
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.posts import get_latest_posts
from tagtide.operators.ranking import keep_last, top_n_per_group
from tagtide.operators.sentiment import score_content
from tagtide.workspace import (
    IterationTables,
    checkpoint,
    checkpoint_with_metric,
    scratch_table,
)

NO_TOPIC = "(none)"

# Matches links (including hashtags and mentions), other HTML tags, entities and plain-text hashtags.
# The lookahead avoids trying all four alternatives on ordinary characters.
_LINK = r"<a\s(?:[^<]++|<(?!/?a\b))*+</a>"
_NON_CONTENT_PATTERN = rf"(?=[<&#])(?:{_LINK}|{SIMPLE_TAG_PATTERN}|&#?\w+;|#[^\s<]+)"

# Keyword thresholds: occurrences within the topic, lift over the expected count, and log-likelihood ratio.
_MIN_OCCURRENCES = 3
_MIN_LIFT = 3
_MIN_LOG_LIKELIHOOD_RATIO = 10
_MIN_KEYWORDS = 2
# Co-occurrence window: each word is paired with this many following words.
_NEIGHBOURS = 3


def topic_trends(
    statuses: DataFrame,
    lexicon: Lexicon,
    num_keywords: int = 8,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return post counts and sentiment per topic and UTC day, along with each topic's top keywords.

    Every post is counted once: under `NO_TOPIC` if it has no keyword, and under a null day if it is undated.
    Fitting converges once the fraction of posts reassigned in an iteration is at most `tolerance`.
    """
    words = array_distinct(tokens(regexp_replace("content", _NON_CONTENT_PATTERN, " ")))
    feature_columns = (
        words.alias("words"),
        language().alias("lang"),
        utc_day("created_at").alias("day"),
    )
    posts = scratch_table(
        get_latest_posts(
            score_content(statuses, lexicon), *feature_columns, "polarity", "label"
        )
    )
    # Exclude sentiment words, which express an opinion about a topic rather than identify it.
    model = TopicModel(posts, ignored=lexicon.entries.select("w"), tolerance=tolerance)

    top_keywords = top_n_per_group(
        model.keywords, ["topic"], [desc("surprise"), "w"], num_keywords
    )
    sorted_keywords = sort_array(collect_list(struct("rank", "w")))["w"]
    descriptions = top_keywords.groupBy("topic").agg(
        array_join(sorted_keywords, " ").alias("keywords")
    )
    daily_stats = (
        posts.join(model.assigned.select("id", "topic"), "id")
        .groupBy(coalesce("topic", lit(NO_TOPIC)).alias("topic"), "day")
        .agg(
            F.count("*").alias("posts"),
            *label_counts(col("label")),
            mean_score(col("polarity")).alias("mean_polarity"),
        )
    )
    return daily_stats.join(descriptions, "topic", "left").select(
        "topic", "keywords", *daily_stats.columns[1:]
    )


class TopicModel:
    """A topic model fitted on posts with `id`, `lang` and distinct `words`.

    Any word that co-occurs significantly with another seeds a topic, however rare it is. Topics without keywords are
    dropped and topics with the same most frequent keyword are merged, so the data determines the number of topics.
    Iteration stops when the fraction of reassigned posts is at most `tolerance` or no longer decreases.
    `keywords` holds each keyword `w` with its `topic`, `weight` and `surprise`; `assigned` holds each post's `topic`.
    """

    def __init__(self, posts: DataFrame, ignored: DataFrame, tolerance: float):
        vocabulary = _vocabulary(posts).join(ignored, "w", "anti")
        self._vocabulary, self._size_bound = checkpoint_with_metric(
            vocabulary, max_size_in_narrow_rows(vocabulary)
        )
        self.assigned = posts.select("id", "words").join(
            self._rarest_seed(posts), "id", "left"
        )
        change_rate_expr = avg((~col("topic").eqNullSafe(col("earlier"))).cast("int"))
        change_rate = math.inf
        iteration_tables = IterationTables(kept=2)
        while change_rate > tolerance:
            keywords = self._find_keywords(
                self.assigned.filter(col("topic").isNotNull())
            )
            self.keywords, self._keywords_size = checkpoint_with_size(
                keywords, keep=iteration_tables
            )
            previous_assignments = self.assigned.select(
                "id", "words", col("topic").alias("earlier")
            )
            reassigned = previous_assignments.join(self.assign(posts), "id", "left")
            self.assigned, new_change_rate = checkpoint_with_metric(
                reassigned, change_rate_expr, keep=iteration_tables
            )
            if new_change_rate is None or new_change_rate >= change_rate:
                break
            change_rate = new_change_rate

    def assign(self, posts: DataFrame) -> DataFrame:
        """Return the `topic` with the highest total keyword weight for each post `id` that contains a keyword."""
        matches = self._uses(posts, self.keywords, self._keywords_size)
        weights = matches.groupBy("id", "topic").agg(F.sum("weight").alias("weight"))
        return weights.groupBy("id").agg(
            F.max(struct("weight", "topic"))["topic"].alias("topic")
        )

    @staticmethod
    def _uses(posts: DataFrame, words: DataFrame, size_bound: int) -> DataFrame:
        return skew_safe_join(
            posts.select("id", explode("words").alias("w")),
            words,
            ["w"],
            at_most=size_bound,
        )

    def _rarest_seed(self, posts: DataFrame) -> DataFrame:
        rarest_word = F.min(struct("uses", "w"))["w"]
        matches = self._uses(posts, self._seeds(posts), self._size_bound)
        return checkpoint(matches.groupBy("id").agg(rarest_word.alias("topic")))

    def _seeds(self, posts: DataFrame) -> DataFrame:
        """Return the words whose co-occurrence with another word meets the keyword thresholds."""
        next_words = F.slice("words", col("place") + 2, _NEIGHBOURS)
        cooccurrences = (
            posts.select("words", posexplode("words").alias("place", "word"))
            .select("word", explode(next_words).alias("next"))
            .groupBy(
                least("word", "next").alias("a"), greatest("word", "next").alias("b")
            )
            .count()
            .filter(col("count") >= _MIN_OCCURRENCES)
        )
        for side in "ab":
            word_stats = self._vocabulary.toDF(side, f"{side}_uses", f"{side}_rate")
            cooccurrences = skew_safe_join(
                cooccurrences, word_stats, [side], at_most=self._size_bound
            )
        expected = (
            2
            * _NEIGHBOURS
            * greatest(col("a_uses") * col("b_rate"), col("b_uses") * col("a_rate"))
        )
        word_pair = array(
            *[
                struct(col(side).alias("w"), col(f"{side}_uses").alias("uses"))
                for side in "ab"
            ]
        )
        return (
            cooccurrences.withColumn("expected", expected)
            .filter(_is_significant())
            .select(inline(word_pair))
            .distinct()
        )

    def _find_keywords(self, assignments: DataFrame) -> DataFrame:
        counts = checkpoint(
            assignments.select("topic", explode("words").alias("w"))
            .groupBy("topic", "w")
            .count()
        )
        topic_totals = counts.groupBy("topic").agg(F.sum("count").alias("topic_words"))
        significant_words = (
            skew_safe_join(
                counts.filter(col("count") >= _MIN_OCCURRENCES),
                topic_totals,
                ["topic"],
                at_most=self._size_bound,
            )
            .join(self._vocabulary, "w")
            .withColumn("expected", col("topic_words") * col("rate"))
            .filter(_is_significant())
        )
        topic_names = (
            significant_words.groupBy("topic")
            .agg(
                F.max(struct("uses", "w"))["w"].alias("name"),
                F.count("*").alias("keywords"),
            )
            .filter(col("keywords") >= _MIN_KEYWORDS)
        )
        # Integer weights sum exactly, so topic assignment does not depend on word order.
        weight = F.round(1_000 * log(col("count") / col("expected"))).cast("long")
        merged = (
            skew_safe_join(
                significant_words, topic_names, ["topic"], at_most=self._size_bound
            )
            .groupBy(col("name").alias("topic"), "w")
            .agg(F.sum("count").alias("count"), F.sum("expected").alias("expected"))
            .select(
                "w",
                "topic",
                weight.alias("weight"),
                F.round(_log_likelihood_ratio(), 6).alias("surprise"),
            )
        )
        return keep_last(merged, ["w"], struct("surprise", "topic"))


def _is_significant() -> Column:
    return (col("count") >= _MIN_LIFT * col("expected")) & (
        _log_likelihood_ratio() >= _MIN_LOG_LIKELIHOOD_RATIO
    )


def _log_likelihood_ratio() -> Column:
    """Return the Poisson log-likelihood ratio of a word's observed `count` against its `expected` count."""
    count = col("count")
    expected = col("expected")
    return count * log(count / expected) - (count - expected)


def _vocabulary(posts: DataFrame) -> DataFrame:
    """Return candidate keywords with their total count (`uses`) and `rate` in the language where they occur most."""
    counts = (
        posts.select("lang", explode("words").alias("w")).groupBy("lang", "w").count()
    )
    language_totals = posts.groupBy("lang").agg(
        F.sum(size("words")).alias("lang_words")
    )
    rate = max_by(col("count") / col("lang_words"), struct("count", "lang"))
    return (
        skew_safe_join(counts, language_totals, ["lang"])
        .groupBy("w")
        .agg(F.sum("count").alias("uses"), rate.alias("rate"))
        .filter(col("uses") >= _MIN_OCCURRENCES)
    )
