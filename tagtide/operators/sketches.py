"""Approximate aggregations in bounded memory, using sketches built per task and merged by Spark."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    sequence,
    when,
)

from tagtide.functions.statuses import distinct_hashtags
from tagtide.functions.times import (
    MILLISECOND,
    micros_between,
    parse_record_time,
    utc_day,
)
from tagtide.operators.posts import explode_hashtags
from tagtide.operators.watchlist import Watchlist

# 2 ** 14 registers give a 0.8% standard error in at most 16 KiB. Small sets use less memory and are nearly exact.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _HLL_PRECISION)


def frequent_hashtags(records: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return hashtags whose estimated share of all records is at least `min_share`, with the exact `total`.

    The sketch tracks 40 times as many hashtags as can qualify, which keeps the estimation error
    below a tenth of `min_share`. Only sketches are shuffled, not the hashtag rows.
    """
    k = math.ceil(1 / min_share)
    top_k = call_function("approx_top_k", col("hashtag"), lit(k), lit(40 * k))
    return (
        records.agg(top_k.alias("leaders"), count("*").alias("total"))
        .select(inline("leaders").alias("hashtag", "estimate"), "total")
        .filter(col("estimate") >= col("total") * min_share)
    )


def hashtag_reach(statuses: DataFrame) -> DataFrame:
    """Estimate distinct authors and posts per hashtag. HLL sketches ignore duplicates, so no deduplication is needed."""
    return (
        explode_hashtags(statuses.select("id", "account_id", distinct_hashtags()))
        .groupBy("hashtag")
        .agg(
            hll_sketch_estimate(_distinct_sketch("account_id")).alias("accounts"),
            hll_sketch_estimate(_distinct_sketch("id")).alias("posts"),
        )
    )


def build_daily_author_sketches(statuses: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Build an HLL `sketch` of authors per watchlist hashtag and UTC day, to be stored and merged later."""
    deliveries = statuses.dropna(subset=["created_at", "account_id"])
    exploded = explode_hashtags(
        deliveries.select(
            "account_id", utc_day("created_at").alias("day"), distinct_hashtags()
        )
    )
    return (
        watchlist.keep(exploded)
        .groupBy("hashtag", "day")
        .agg(_distinct_sketch("account_id").alias("sketch"))
    )


def rolling_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct authors for each active day from `build_daily_author_sketches` output."""
    daily_estimate = when(col("days_later") == 0, hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy("hashtag", date_add("day", "days_later").alias("day"))
        .agg(
            F.max(daily_estimate).alias("accounts_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts_7d"),
        )
        .filter(col("accounts_day").isNotNull())
    )


def reach_between(
    daily_sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct authors per hashtag over an inclusive date range from `build_daily_author_sketches` output."""
    return (
        daily_sketches.filter(col("day").between(first_day, last_day))
        .groupBy("hashtag")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts"))
    )


def polarity_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of published polarity per lowercased hashtag."""
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "sentiment_polarity", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        records.filter(col("sentiment_polarity").isNotNull())
        .groupBy(lower("hashtag").alias("hashtag"))
        .agg(
            count("*").alias("scored"),
            *[quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)],
        )
    )


def daily_latency(records: DataFrame) -> DataFrame:
    """Summarize the latency from post creation to record arrival per UTC day, in milliseconds."""
    latency_micros = micros_between(parse_record_time(col("timestamp")), "msg_time")
    latencies = records.select(
        utc_day("msg_time").alias("day"),
        floor(latency_micros.cast("decimal(20,0)") / MILLISECOND)
        .cast("long")
        .alias("delay"),
    )
    quantiles = percentile_approx("delay", [0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        latencies.groupBy("day")
        .agg(
            count("delay").alias("records"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            F.max("delay").alias("max_ms"),
        )
        .filter(col("records") > 0)
    )
