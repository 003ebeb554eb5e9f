"""Mix sources to target weights by weighted fair queueing, using only DataFrame functions.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time is its source's
cumulative word count through that document, divided by the source's target weight. Sorting by finish time interleaves
the queues so that every segment of the mix has the target proportions. The mix is truncated at the budget.

Only ids and sizes are sorted. Running totals use equal-sized range partitions, so a dominant source spans many tasks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tagtide.llm.rows import deduplicate_by_id, unique_column_name
from tagtide.llm.words import word_count
from tagtide.operators.joins import broadcast_if_small, skew_safe_join
from tagtide.operators.running import with_running_aggregates
from tagtide.workspace import (
    checkpoint,
    checkpoint_with_count,
    repartition_for_write,
    write_scratch_with_count,
)

Weighting = Callable[[DataFrame], DataFrame]
"""A function that adds a `weight` column to a DataFrame with one row per `source` and its `source_size`."""


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up sources by name (None for the null source), falling back to `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        ranked = with_running_aggregates(
            flagged, ["unnamed", "source"], F.sum, {"place": lit(1)}
        )
        weight = lit([float(weight) for weight in cycle])[
            ((col("place") - 1) % len(cycle)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a mix of sources.

    `targets` has each `source` with its `source_size`, `weight` and `target` in words. `schedule` has one row per
    sampled copy of a document: `doc_id`, `source`, `size`, `epoch`, `finish_time` and its 1-based `position`.
    """

    docs: DataFrame
    doc_count: int
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, its source's size and target, and its sampled words (`taken`) and `copies`."""
        copies = coalesce("copies", lit(0))
        return self.sizes.join(self._copies(), "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def documents(self, position_column: str | None = None) -> DataFrame:
        """Return one corpus row per sampled copy. If given, `position_column` holds each row's position in the mix."""
        if position_column is None:
            repeat_column = unique_column_name(self.docs, "repeat")
            return self._exploded(
                self._copies(), repeat_column, lambda copies: sequence(lit(1), copies)
            ).drop(repeat_column)
        positions = self.schedule.groupBy("doc_id").agg(collect_list("position"))
        return self._exploded(positions, position_column, col)

    def _exploded(
        self, sampled: DataFrame, output_column: str, to_array: Callable[[str], Column]
    ) -> DataFrame:
        """Join the corpus to the (id, value) rows of `sampled` and explode `to_array(value)` into `output_column`."""
        id_column = unique_column_name(self.docs, "taken_id")
        value_column = unique_column_name(self.docs, "taken")
        sampled, sampled_count = checkpoint_with_count(
            repartition_for_write(sampled.toDF(id_column, value_column), self.doc_count)
        )
        joined = self.docs.join(
            broadcast_if_small(sampled, sampled_count), col("doc_id") == col(id_column)
        )
        return joined.withColumn(output_column, explode(to_array(value_column))).drop(
            id_column, value_column
        )

    def _copies(self) -> DataFrame:
        return self.schedule.groupBy("doc_id").agg(count("*").alias("copies"))


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> Mix:
    """Plan a mix with a budget of `budget_share` times the word count of the corpus (`doc_id`, `source`, `text`).

    The budget is allocated by weight, with each target capped at `max_epochs` times its source's size and the excess
    redistributed by weight. Documents are never split, and each source comes within one document of its target.
    The mix is deterministic for a given seed regardless of row order, with ties in finish time broken by id.

    Null is a valid source. Null or zero-word texts and zero-weight sources are never sampled. Rows with a null id are
    dropped, the rest are deduplicated by id, and an empty corpus produces an empty mix.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and a source must be allowed some epochs."
        )
    docs = deduplicate_by_id(docs, "doc_id")
    sizes, doc_count = write_scratch_with_count(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sources, source_count = write_scratch_with_count(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets, budget = _compute_targets(
        weighting(sources), source_count, budget_share, max_epochs
    )

    # Wrap the source in a struct for a null-safe join: structs compare equal even when their fields are null.
    join_key = struct("source").alias("key")
    source_stats = targets.select(
        join_key, "source_size", "target", "words_of_earlier_sources"
    )
    sizes = skew_safe_join(sizes.select("*", join_key), source_stats, ["key"]).drop(
        "key"
    )
    schedule = _build_schedule(sizes, doc_count, budget, math.ceil(max_epochs), seed)
    return Mix(
        docs,
        doc_count,
        sizes,
        targets.select("source", "source_size", "weight", "target"),
        schedule,
    )


def _compute_targets(
    sources: DataFrame, source_count: int, budget_share: float, max_epochs: float
) -> tuple[DataFrame, float]:
    """Compute each source's target by water-filling, and return the targets with the budget in words.

    Sources are sorted by how soon they reach their cap. For each one, capping all earlier sources and sharing the
    remaining budget gives a candidate level in words per unit of weight. The water level is the largest candidate.
    """
    weight = col("weight")
    usable_size = when(weight > 0, col("source_size")).otherwise(0)
    sources = checkpoint(repartition_for_write(sources, source_count)).withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    corpus_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = budget_share * (corpus_size or 0)

    sources = sources.withColumn("runs_dry_at", try_divide("source_size", "weight"))
    sources = with_running_aggregates(
        sources,
        ["runs_dry_at", "source"],
        F.sum,
        {"words_so_far": usable_size, "so_far": weight},
    )
    sources = sources.withColumn(
        "words_of_earlier_sources", col("words_so_far") - usable_size
    )
    sources = checkpoint(repartition_for_write(sources, source_count))
    remaining_words = budget - max_epochs * col("words_of_earlier_sources")
    remaining_weight = greatest(lit(total_weight) - col("so_far"), lit(0.0)) + weight
    level = (
        sources.filter(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    return (
        sources.withColumn(
            "target", least(level * weight, float(max_epochs) * col("source_size"))
        ),
        budget,
    )


def _build_schedule(
    sizes: DataFrame, doc_count: int, budget: float, epochs: int, seed: int
) -> DataFrame:
    size = col("size")
    target = col("target")
    max_candidates = epochs * doc_count
    candidates = (
        sizes.filter((size > 0) & (target > 0))
        .withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
        .withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
    )
    # A single running total spans all queues, so subtract the words in earlier queues to get per-source totals.
    queue_order = ["words_of_earlier_sources", "epoch", "draw", "doc_id"]
    queued = with_running_aggregates(
        candidates, queue_order, F.sum, {"queued": size}, max_candidates
    )
    source_words = col("queued") - epochs * col("words_of_earlier_sources")
    finish_time = try_divide(source_words, try_divide(target, lit(budget)))
    selected = queued.filter(source_words - size < target)
    selected = selected.select(
        "doc_id", "source", "size", "epoch", finish_time.alias("finish_time")
    )
    mix_order = ["finish_time", "doc_id", "epoch"]
    merged = with_running_aggregates(
        selected, mix_order, F.sum, {"mixed": size, "position": lit(1)}, max_candidates
    )
    return merged.filter(col("mixed") <= math.ceil(budget)).drop("mixed")
