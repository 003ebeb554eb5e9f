"""Filtering by a watchlist of user-tracked hashtags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, exists, lower, size

from tagtide.operators.joins import (
    get_broadcast_limit,
    size_in_narrow_rows,
    skew_safe_join,
)

_INLINE_LIMIT = 2_000


class Watchlist:
    """A filter built from the distinct lowercased values of a `hashtag` column.

    A small watchlist is inlined in the query plan as an IN predicate, which filters posts before expensive operations.
    A larger one remains a DataFrame and is applied with a join.
    """

    def __init__(self, entries: DataFrame):
        normalized = entries.select(lower("hashtag").alias("hashtag")).dropna()
        limit = min(_INLINE_LIMIT, get_broadcast_limit(entries.sparkSession))
        head = [row.hashtag for row in normalized.take(limit + 1)]
        self.hashtags = normalized.distinct()
        self._inline = sorted(set(head)) if len(head) <= limit else None
        if self._inline is None:
            self.size, self._narrow_rows = self.hashtags.agg(
                count("*"), size_in_narrow_rows(self.hashtags)
            ).first()
        else:
            self.size = self._narrow_rows = len(self._inline)

    def may_match(self, hashtags: Column) -> Column:
        """Return a prefilter for arrays containing a watchlist hashtag. It allows false positives but no false negatives."""
        if self._inline is None:
            return size(hashtags) > 0
        return exists(hashtags, lambda hashtag: hashtag.isin(self._inline))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `hashtag` is in the watchlist."""
        if self._inline is None:
            return skew_safe_join(
                df, self.hashtags, ["hashtag"], at_most=self._narrow_rows
            )
        return df.filter(col("hashtag").isin(self._inline))
