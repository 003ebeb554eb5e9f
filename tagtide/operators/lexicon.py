"""Sentiment lexicon matching, with intensifier and negation handling."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from tagtide.functions.text import tokens
from tagtide.operators.columns import with_column_no_pushdown
from tagtide.operators.joins import get_broadcast_limit, skew_safe_join
from tagtide.workspace import checkpoint

_WORD_FIELDS = ("w", "polarity", "subjectivity", "valence")
_READING_SCHEMA = """
    tokens int,
    matches array<struct<
        w: string, polarity: double, subjectivity: double, valence: double, intensity: double, negated: boolean>>
"""


class Lexicon:
    """Matches text against a table of `schemas.LEXICON_ENTRY` rows.

    A lexicon within the broadcast limit is looked up locally in each task, avoiding a shuffle. A larger one is
    joined to the tokens, with the same result. Streaming jobs score per micro-batch, so they support any size.
    """

    def __init__(self, entries: DataFrame):
        limit = get_broadcast_limit(entries.sparkSession)
        head = entries.limit(limit + 1).toArrow()
        self.entries = entries
        self._look_up = _build_lookup_udf(head) if head.num_rows <= limit else None

    def read(self, df: DataFrame, text: Column) -> DataFrame:
        """Add a `reading` struct with the token count (`tokens`) and the `matches` of kind 'word', in text order.

        Each match holds the word's lexicon entry, except that `intensity` comes from an immediately preceding
        intensifier and is otherwise null. A match is `negated` if it follows a negation, optionally with one
        intensifier or single letter in between ("not a good").
        """
        if self._look_up is not None:
            return with_column_no_pushdown(df, "reading", self._look_up(tokens(text)))
        return _lookup_by_join(df, text, self.entries)


def _build_lookup_udf(entries: pa.Table) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps token arrays to `reading` structs. The entries are shipped in its closure."""
    columns = {
        name: entries[name].combine_chunks() for name in (*_WORD_FIELDS, "intensity")
    }
    unknown_idx = entries.num_rows
    kinds = np.array([*entries["kind"].to_pylist(), "unknown"])
    is_word = kinds == "word"
    is_intensifier = kinds == "intensifier"
    is_negation = kinds == "negation"

    @arrow_udf(_READING_SCHEMA)
    def look_up_words(token_lists: pa.Array) -> pa.Array:
        words = token_lists.flatten()
        lengths = pc.list_value_length(token_lists).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        entry_idx = (
            pc.index_in(words, value_set=columns["w"]).fill_null(unknown_idx).to_numpy()
        )

        match_idx = np.flatnonzero(is_word[entry_idx])
        position = match_idx - np.repeat(offsets[:-1], lengths)[match_idx]
        lag1_idx = np.maximum(match_idx - 1, 0)
        lag2_idx = np.maximum(match_idx - 2, 0)
        prev_entry_idx = np.where(position >= 1, entry_idx[lag1_idx], unknown_idx)
        is_skippable = is_intensifier[prev_entry_idx] | (
            pc.utf8_length(words.take(lag1_idx)).to_numpy() == 1
        )
        negated = is_negation[prev_entry_idx] | (
            (position >= 2) & is_skippable & is_negation[entry_idx[lag2_idx]]
        )
        intensity = columns["intensity"].take(
            pa.array(prev_entry_idx, mask=~is_intensifier[prev_entry_idx])
        )

        matches = pa.StructArray.from_arrays(
            [
                *(columns[name].take(entry_idx[match_idx]) for name in _WORD_FIELDS),
                intensity,
                pa.array(negated),
            ],
            [*_WORD_FIELDS, "intensity", "negated"],
        )
        match_lists = pa.ListArray.from_arrays(
            np.searchsorted(match_idx, offsets).astype(np.int32), matches
        )
        return pa.StructArray.from_arrays(
            [pa.array(lengths, pa.int32()), match_lists], ["tokens", "matches"]
        )

    return look_up_words


def _lookup_by_join(df: DataFrame, text: Column, entries: DataFrame) -> DataFrame:
    tokenized = checkpoint(
        df.withColumns({"_row": monotonically_increasing_id(), "_tokens": tokens(text)})
    )
    words = tokenized.select("_row", posexplode_outer("_tokens").alias("place", "w"))

    def lag(name: str, offset: int = 1) -> Column:
        return F.lag(name, offset).over(Window.partitionBy("_row").orderBy("place"))

    is_skippable = (lag("kind") == "intensifier") | (length(lag("w")) == 1)
    negated = (lag("kind") == "negation") | (
        is_skippable & (lag("kind", 2) == "negation")
    )
    match = struct(
        *_WORD_FIELDS,
        when(lag("kind") == "intensifier", lag("intensity")).alias("intensity"),
        coalesce(negated, lit(False)).alias("negated"),
    )
    sorted_matches = sort_array(
        collect_list(when(col("kind") == "word", struct("place", "match")))
    )
    lookup_results = (
        skew_safe_join(words, entries, ["w"], "left")
        .withColumn("match", match)
        .groupBy("_row")
        .agg(
            struct(
                count("w").cast("int").alias("tokens"),
                sorted_matches["match"].alias("matches"),
            ).alias("reading")
        )
    )
    return tokenized.join(lookup_results, "_row").drop("_row", "_tokens")
