"""Attributes of a status, read from the columns of `schemas.STATUS`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    exists,
    lit,
    lower,
    size,
    transform,
)

# The hashtag that jobs follow unless they are given another.
DEFAULT_HASHTAG = "Science"


def tag_names() -> Column:
    """All tag names in order and as spelled, with repeats and nulls; empty for a status without tags."""
    return coalesce(col("tags.name"), array())


def distinct_hashtags() -> Column:
    """The `hashtags` that analyses count a post under: its non-null tag names, lower-cased, each once."""
    return array_distinct(
        transform(array_compact(tag_names()), lambda name: lower(name))
    ).alias("hashtags")


def has_tags() -> Column:
    """Whether the status has any tag, even a nameless one. Never null."""
    return size(tag_names()) > 0


def normalize_hashtag(hashtag: str) -> Column:
    """A hashtag given as a setting, lower-cased by the same rules as the data."""
    return lower(lit(hashtag))


def has_hashtag(hashtag: str) -> Column:
    """Whether the status has the hashtag, ignoring case. Never null."""
    return exists(
        tag_names(), lambda name: lower(name).eqNullSafe(normalize_hashtag(hashtag))
    )


def language() -> Column:
    """The language code in lower case; '' if there is none."""
    return lower(coalesce("language", lit("")))


def is_reblog() -> Column:
    """Whether the status shares another post."""
    return col("reblog").isNotNull()


def is_sensitive() -> Column:
    """Whether the status has a content warning. Never null."""
    return coalesce("sensitive", lit(False))
