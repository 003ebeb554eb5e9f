"""Time series of hashtag usage and overall feed volume.

Window functions run over daily or weekly aggregates rather than posts, so each partition has at most one row per day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from tagtide.functions.scores import MEAN_DECIMALS
from tagtide.functions.statuses import distinct_hashtags, has_tags, is_reblog
from tagtide.functions.times import HOUR, utc_day, utc_hour, utc_week_start
from tagtide.operators.joins import checkpoint_with_size, skew_safe_join
from tagtide.operators.posts import (
    explode_hashtags,
    get_latest_posts,
    filter_dated_posts,
    get_post_hashtags,
)
from tagtide.operators.ranking import top_n_per_group
from tagtide.session import get_shuffle_partitions
from tagtide.workspace import checkpoint, checkpoint_with_metric

_HOURS_PER_CHUNK = 10_000


def preceding_days_window(days: int) -> WindowSpec:
    """Return a per-hashtag window over the previous `days` calendar days, excluding the current `day`."""
    return (
        Window.partitionBy("hashtag").orderBy(unix_date("day")).rangeBetween(-days, -1)
    )


def _count_daily_posts(statuses: DataFrame, keep_untagged: bool = False) -> DataFrame:
    posts = filter_dated_posts(
        get_latest_posts(statuses, distinct_hashtags(), "created_at")
    )
    return (
        explode_hashtags(posts, keep_untagged)
        .groupBy(utc_day("created_at").alias("day"), "hashtag")
        .agg(count("*").alias("posts"))
    )


def hourly_hashtag_counts(statuses: DataFrame) -> DataFrame:
    """Count posts and distinct authors per hashtag and UTC hour of creation."""
    return (
        filter_dated_posts(get_post_hashtags(statuses, "created_at", "account_id"))
        .groupBy(utc_hour("created_at").alias("window_start"), "hashtag")
        .agg(count("*").alias("posts"), count_distinct("account_id").alias("accounts"))
    )


def daily_top_hashtags(statuses: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top hashtags with their previous-day rank and count, even if that rank was outside `limit`.

    To avoid a full sort per day, the previous rank is computed by counting the hashtags ranked at or above each one.
    """
    daily_counts = checkpoint(_count_daily_posts(statuses))
    previous_counts = daily_counts.select(
        date_add("day", 1).alias("day"), "hashtag", col("posts").alias("previous_posts")
    )
    top_hashtags, top_hashtags_size = checkpoint_with_size(
        top_n_per_group(daily_counts, ["day"], [desc("posts"), "hashtag"], limit).join(
            previous_counts, ["day", "hashtag"], "left"
        )
    )
    comparison_counts = previous_counts.toDF("day", "rival", "rival_posts")
    count_diff = col("rival_posts") - col("previous_posts")
    previous_ranks = (
        skew_safe_join(
            comparison_counts, top_hashtags, ["day"], at_most=top_hashtags_size
        )
        .filter(
            (count_diff > 0) | ((count_diff == 0) & (col("rival") <= col("hashtag")))
        )
        .groupBy("day", "rank")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return (
        top_hashtags.join(previous_ranks, ["day", "rank"], "left")
        .fillna({"previous_posts": 0})
        .select("day", "rank", "hashtag", "posts", "previous_rank", "previous_posts")
    )


def find_trending_hashtags(
    statuses: DataFrame, baseline_days: int = 7, min_posts: int = 5, min_ratio: int = 3
) -> DataFrame:
    """Find the days on which a hashtag's post count is at least `min_ratio` times its mean over the preceding days.

    The first `baseline_days` days of the feed are excluded because their baseline is incomplete.
    """
    daily_counts, first_day = checkpoint_with_metric(
        _count_daily_posts(statuses, keep_untagged=True), F.min(unix_date("day"))
    )
    posts = col("posts")
    earlier_posts = col("earlier_posts")
    baseline = earlier_posts / baseline_days
    return (
        daily_counts.filter(col("hashtag").isNotNull())
        .withColumn(
            "earlier_posts",
            coalesce(F.sum(posts).over(preceding_days_window(baseline_days)), lit(0)),
        )
        .withColumn(
            "is_new", col("day") == F.min("day").over(Window.partitionBy("hashtag"))
        )
        .filter(unix_date("day") - lit(first_day) >= baseline_days)
        .filter(
            (posts >= min_posts) & (posts * baseline_days >= earlier_posts * min_ratio)
        )
        .withColumns(
            {"baseline": baseline, "score": (posts - baseline) / sqrt(baseline + 1)}
        )
        .select("day", "hashtag", "posts", "baseline", "score", "is_new")
    )


def forecast_hashtag_counts(
    statuses: DataFrame, days: int = 14, min_posts: int = 5
) -> DataFrame:
    """Forecast each hashtag's next-day post count with a least-squares linear fit to the feed's last `days` days."""
    daily_counts, last_day = checkpoint_with_metric(
        _count_daily_posts(statuses, keep_untagged=True), F.max(unix_date("day"))
    )
    age_days = lit(last_day) - unix_date("day")
    # Center the day index so that days with no posts contribute nothing to either sum and need no gap filling.
    centered_day = (days - 1) / 2 - age_days
    slope = F.sum(centered_day * col("posts")) / (days * (days**2 - 1) / 12)
    forecast = F.sum("posts") / days + slope * ((days + 1) / 2)
    return (
        daily_counts.filter(col("hashtag").isNotNull() & (age_days < days))
        .groupBy("hashtag")
        .agg(
            F.sum("posts").alias("posts"),
            F.round(slope, MEAN_DECIMALS).alias("slope"),
            date_from_unix_date(lit(last_day) + 1).alias("forecast_day"),
            F.round(greatest(forecast, lit(0.0)), MEAN_DECIMALS).alias("forecast"),
        )
        .filter(col("posts") >= min_posts)
    )


def lifecycles(statuses: DataFrame) -> DataFrame:
    """Summarize each hashtag's first use, peak day, last use and longest streak of active days."""
    daily_stats = (
        filter_dated_posts(get_post_hashtags(statuses, "created_at"))
        .groupBy("hashtag", utc_day("created_at").alias("day"))
        .agg(
            count("*").alias("day_posts"),
            F.min(struct("created_at", "id")).alias("first"),
            F.max("created_at").alias("last_at"),
        )
    )
    hashtag_window = Window.partitionBy("hashtag").orderBy("day")
    is_streak_start = ~lag("day").over(hashtag_window).eqNullSafe(date_sub("day", 1))
    streaks = daily_stats.withColumn("run_start", when(is_streak_start, col("day")))
    return (
        streaks.withColumn("run_start", F.max("run_start").over(hashtag_window))
        .groupBy("hashtag")
        .agg(
            F.sum("day_posts").alias("posts"),
            F.min("first")["created_at"].alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min("first")["id"].alias("first_post"),
            count("*").alias("active_days"),
            min_by("day", struct(-col("day_posts"), "day")).alias("peak_day"),
            F.max("day_posts").alias("peak_posts"),
            (F.max(date_diff("day", "run_start")) + 1)
            .cast("long")
            .alias("longest_streak"),
        )
    )


def audience_growth(statuses: DataFrame) -> DataFrame:
    """Count each hashtag's weekly authors: active, new, retained from the previous week and cumulative."""
    author_weeks = (
        get_post_hashtags(statuses, "created_at", "account_id")
        .dropna(subset=["created_at", "account_id"])
        .groupBy("hashtag", "account_id")
        .agg(sort_array(collect_set(utc_week_start("created_at"))).alias("weeks"))
    )
    previous_active_week = get("weeks", col("place") - 1)
    cumulative_window = Window.partitionBy("hashtag").orderBy("week_start")
    return (
        author_weeks.select(
            "hashtag", "weeks", posexplode("weeks").alias("place", "week_start")
        )
        .groupBy("hashtag", "week_start")
        .agg(
            count("*").alias("accounts"),
            count_if(col("place") == 0).alias("new_accounts"),
            count_if(previous_active_week == date_sub("week_start", 7)).alias(
                "retained_accounts"
            ),
        )
        .withColumn("total_accounts", F.sum("new_accounts").over(cumulative_window))
    )


def hourly_volume(statuses: DataFrame) -> DataFrame:
    """Count posts per UTC hour, filling gaps with zero, and add a trailing 24-hour mean.

    Each non-empty hour is exploded into the 24 hours whose mean includes it, which avoids an unpartitioned window.
    """
    posts = filter_dated_posts(
        get_latest_posts(
            statuses,
            "created_at",
            has_tags().alias("is_tagged"),
            is_reblog().alias("is_reblog"),
        )
    )
    count_exprs = {
        "posts": count("*"),
        "tagged": count_if("is_tagged"),
        "reblogs": count_if("is_reblog"),
    }
    hourly_counts = checkpoint(
        posts.groupBy(unix_micros(utc_hour("created_at")).alias("hour")).agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
    )
    shifted_counts = hourly_counts.withColumn(
        "hours_later", explode(sequence(lit(0), lit(23)))
    ).withColumn("hour", col("hour") + col("hours_later") * HOUR)
    is_current_hour = col("hours_later") == 0
    return (
        _generate_hour_range(hourly_counts)
        .unionByName(shifted_counts, allowMissingColumns=True)
        .groupBy(timestamp_micros("hour").alias("window_start"))
        .agg(
            *[
                F.sum(when(is_current_hour, col(name)).otherwise(0)).alias(name)
                for name in count_exprs
            ],
            (coalesce(F.sum("posts"), lit(0)) / F.max("hours_in_mean")).alias(
                "mean_24h"
            ),
        )
        .filter(col("mean_24h").isNotNull())
    )


def _generate_hour_range(hourly_counts: DataFrame) -> DataFrame:
    """Generate every `hour` from the earliest to the latest, in chunks because one outlier can add millions of rows."""
    chunk_micros = _HOURS_PER_CHUNK * HOUR
    chunk_end = least(col("stretch_start") + (chunk_micros - HOUR), "last")
    return (
        hourly_counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .withColumn(
            "stretch_start", explode(sequence("first", "last", lit(chunk_micros)))
        )
        .repartition(
            get_shuffle_partitions(hourly_counts.sparkSession), "stretch_start"
        )
        .withColumn("hour", explode(sequence("stretch_start", chunk_end, lit(HOUR))))
        .select(
            "hour",
            least((col("hour") - col("first")) / HOUR + 1, lit(24)).alias(
                "hours_in_mean"
            ),
        )
    )
