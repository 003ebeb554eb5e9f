"""Best-fit bin packing of documents into training sequences, with source and duplicate-cluster constraints.

Only documents longer than a sequence are split (Ding et al. 2024). The pieces are hash-partitioned into shards of
bounded size, which spreads a skewed source or cluster across all shards. Each shard is packed by best-fit decreasing.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tagtide.llm.rows import deduplicate_by_id
from tagtide.llm.words import WORD
from tagtide.session import get_shuffle_partitions
from tagtide.workspace import checkpoint_with_metric

_COPY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PackingRules:
    """Per-bin constraints: at most `capacity` tokens, `max_sources` sources and one piece per cluster.

    `apart` lists pairs of sources that must not share a bin. Pairing a source with itself limits it to one piece
    per bin.
    """

    capacity: int = 2048
    max_sources: int = 3
    apart: Collection[tuple[str | None, str | None]] = ()

    def __post_init__(self):
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError(
                "A bin must have room for at least one token and one source."
            )


def pack_best_fit(
    items: DataFrame, rules: PackingRules = PackingRules(), shard_pieces: int = 4096
) -> DataFrame:
    """Pack items (`doc_id`, `size` in tokens, `source`, duplicate `cluster`) into bins and return one row per piece.

    A piece covers `length` tokens of the document beginning at `start`, and is placed at `offset` in bin `bin_id`. Bin
    ids are unique but not consecutive. Every token is placed exactly once. Ties are broken by id, so the result is
    deterministic.

    Duplicate rows are packed separately, with `copy` numbering them from 0. An item with a null or non-positive size
    becomes a zero-length piece. Null ids and sources are treated as ordinary values, but a null cluster never causes a
    conflict. Other columns are ignored, and empty input produces empty output. Each task holds about `shard_pieces`
    pieces in memory at a time.
    """
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    pieces_per_item = greatest(ceil(col("size") / rules.capacity), lit(1))
    sized, piece_count = checkpoint_with_metric(
        items.select("doc_id", "source", "cluster", size), F.sum(pieces_per_item)
    )
    shard_count = max(1, math.ceil((piece_count or 0) / shard_pieces))

    pieces = _pieces(
        sized.groupBy(sized.columns).agg(count("*").alias("copies")), rules.capacity
    )
    schema = StructType(
        [
            StructField("bin_id", LongType()),
            StructField("offset", LongType()),
            *pieces.schema,
        ]
    )
    sort_keys = [
        ("length", "descending"),
        *[(name, "ascending") for name in pieces.columns if name != "length"],
    ]

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.drop_columns("shard").sort_by(sort_keys)
        columns = (shard[name].to_pylist() for name in ("length", "source", "cluster"))
        local_bin_ids, offsets = zip(*_best_fit(zip(*columns), rules))
        bin_ids = pa.array(
            [key[0].as_py() << 32 | local_id for local_id in local_bin_ids], pa.int64()
        )
        return shard.add_column(0, "bin_id", bin_ids).add_column(
            1, "offset", pa.array(offsets, pa.int64())
        )

    return (
        pieces.withColumn("shard", pmod(xxhash64(*pieces.columns), lit(shard_count)))
        # Rows are small but expensive to process, so set the partition count to stop AQE coalescing by size.
        .repartition(
            min(shard_count, get_shuffle_partitions(items.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def build_sequence_texts(
    docs: DataFrame, placements: DataFrame, separator: str = "\n\n"
) -> DataFrame:
    """Build each bin's `text` and `doc_ids`, assuming sizes are word counts. Words are joined by single spaces."""
    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0)
    piece_text = array_join(
        F.slice("words", col("start").cast("int") + 1, col("length").cast("int")), " "
    )
    doc_spans = placements.groupBy("doc_id").agg(
        collect_set(struct("start", "length")).alias("cuts")
    )
    texts = (
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
        .join(doc_spans, "doc_id")
        .select("doc_id", "cuts", words.alias("words"))
        .select("doc_id", "words", inline("cuts"))
        .select("doc_id", "start", "length", piece_text.alias("text"))
    )
    return (
        placements.filter(col("length") > 0)
        .join(texts, ["doc_id", "start", "length"])
        .groupBy("bin_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "text"))).alias("pieces")
        )
        .select(
            "bin_id",
            col("pieces.doc_id").alias("doc_ids"),
            array_join("pieces.text", separator).alias("text"),
        )
    )


def _pieces(item_counts: DataFrame, capacity: int) -> DataFrame:
    """Split each copy of each item at multiples of `capacity`. Copies are exploded in batches to keep arrays small."""
    last_copy = col("copies") - 1
    batch_start = col("first_of_block")
    copy_indices = sequence(
        batch_start, least(batch_start + _COPY_BATCH_SIZE - 1, last_copy)
    )
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(capacity))
    length = least(col("size") - col("start"), lit(capacity))
    return (
        item_counts.withColumn(
            "first_of_block",
            explode(sequence(lit(0), last_copy, lit(_COPY_BATCH_SIZE))),
        )
        .withColumn("copy", explode(copy_indices))
        .withColumn("start", explode(starts))
        .select("doc_id", "copy", "start", length.alias("length"), "source", "cluster")
    )


def _best_fit(
    pieces: Iterable[tuple[int, Hashable, Hashable]], rules: PackingRules
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each (length, source, cluster) piece.

    Bins are sorted by remaining capacity and track their sources and clusters as bitmasks. The search starts at the
    fullest bin that fits the piece and scans forward until a bin satisfies the constraints.
    """
    source_bits: dict[Hashable, int] = defaultdict(lambda: 1 << len(source_bits))
    cluster_bits: dict[Hashable, int] = defaultdict(
        lambda: 1 << len(cluster_bits), {None: 0}
    )
    conflict_masks: dict[Hashable, int] = defaultdict(int)
    for source_a, source_b in rules.apart:
        conflict_masks[source_a] |= source_bits[source_b]
        conflict_masks[source_b] |= source_bits[source_a]

    bins: list[tuple[int, int, int, int]] = []
    for length, source, cluster in pieces:
        source_bit = source_bits[source]
        cluster_bit = cluster_bits[cluster]
        conflict_mask = conflict_masks[source]
        for i in range(bisect_left(bins, (length,)), len(bins)):
            remaining, bin_id, source_mask, cluster_mask = bins[i]
            conflicts = cluster_mask & cluster_bit or source_mask & conflict_mask
            if (
                not conflicts
                and (source_mask | source_bit).bit_count() <= rules.max_sources
            ):
                del bins[i]
                break
        else:
            remaining = rules.capacity
            bin_id = len(bins)
            source_mask = 0
            cluster_mask = 0
        yield bin_id, rules.capacity - remaining
        insort(
            bins,
            (
                remaining - length,
                bin_id,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            ),
        )
