"""Near-duplicate detection with SimHash fingerprints and an inverted index of their positional bytes.

Fingerprints within Hamming distance d have the same byte in at least 8 - d of their 8 positions. The index keeps a
posting list per position and byte value. Pairs that share enough posting lists to reach this minimum become
candidates, and their exact distance is then verified.

A single corpus-wide index would have only 2,048 posting lists, each growing with the corpus, so the index is sharded.
All fingerprints in a shard match at a set of *anchor* positions, which count towards the minimum without being
indexed. Anchors are chosen so that every pair within the distance shares at least one shard.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, transform
from xxhash import xxh64_intdigest

from tagtide.graphs.clusters import find_connected_components
from tagtide.llm.rows import deduplicate_by_id, anti_join_ids
from tagtide.llm.words import apply_text_udf
from tagtide.operators.joins import broadcast_if_small, skew_safe_join
from tagtide.workspace import (
    checkpoint,
    checkpoint_with_count,
    repartition_for_write,
    write_scratch_with_count,
)

_HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 2**15
_PAIRS_AT_ONCE = 2**20
_SHARD_KEYS = ["anchor", "anchor_bytes"]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased, and each shingle of `shingle_words` words is joined by spaces and hashed with XXH64.
    A bit is set if it is set in more than half of the hashes. A shorter text is treated as a single shingle. Null text
    and text without words hash to 0.
    """
    return apply_text_udf(
        partial(_simhash, shingle_words=shingle_words), text, pa.int64()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint`, `component_id` and `component_size` per input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    minimum ID in the connected component. Null texts and texts without words are clustered like any other. Duplicate
    rows are counted separately. Rows with a null ID belong to a component but never supply its ID. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    fingerprinted = docs.select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    return with_components(fingerprinted, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the minimum ID in each `near_duplicate_groups` cluster, with all columns unchanged.

    Rows with a null ID are dropped, and the rest are deduplicated by ID first.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids, duplicate_count = checkpoint_with_count(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return anti_join_ids(docs, "doc_id", duplicate_ids, duplicate_count)


def with_components(
    fingerprinted: DataFrame, max_distance: int = 2, max_shard_size: int = 50_000
) -> DataFrame:
    """Add `component_id` and `component_size` to a narrow DataFrame with `doc_id` and `fingerprint` columns.

    Fingerprints are deduplicated before indexing. Shards larger than `max_shard_size` are split further; this setting
    does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"Positional bytes can find distances from 0 to {_FINGERPRINT_BYTES - 1}, not {max_distance}."
        )
    df, row_count = write_scratch_with_count(
        fingerprinted.drop("component_id", "component_size")
    )
    vertices = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    vertices = checkpoint(repartition_for_write(vertices, row_count))
    edges = _build_edges(vertices.select("fingerprint"), max_distance, max_shard_size)
    roots = find_connected_components(repartition_for_write(edges, row_count))
    labeled_vertices = vertices.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    labeled_vertices = labeled_vertices.withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = labeled_vertices.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("copies").alias("component_size")
    )
    members = skew_safe_join(
        labeled_vertices,
        repartition_for_write(components.filter(col("component_size") > 1), row_count),
        ["root"],
    )
    members = members.select("fingerprint", "component_id", "component_size")
    return skew_safe_join(df, members, ["fingerprint"], "left").select(
        *df.columns,
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _build_edges(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int
) -> DataFrame:
    """Build edges (`high` > `low`) that yield the same connected components as all pairs within `max_distance`."""

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for anchors, anchor_bytes, vertices in _iter_complete_shards(batches):
            roots = np.arange(len(vertices))
            for left, right in _find_pairs_within_distance(
                anchors, anchor_bytes, vertices, max_distance
            ):
                roots = _merge_components(roots, left, right)
            is_non_root = vertices[roots] != vertices
            yield pa.record_batch(
                {"high": vertices[is_non_root], "low": vertices[roots[is_non_root]]}
            )

    entries = _assign_shards(fingerprints, max_distance, max_shard_size).select(
        *_SHARD_KEYS, "fingerprint"
    )
    sorted_entries = entries.repartition(*_SHARD_KEYS).sortWithinPartitions(
        *_SHARD_KEYS, "fingerprint"
    )
    return sorted_entries.mapInArrow(build_partition_edges, "high long, low long")


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int
) -> DataFrame:
    """Assign fingerprints to shards, returning one row per fingerprint and shard.

    The d differing bits fall in at most d of the four 2-byte blocks, so the remaining blocks serve as an anchor. An
    oversized shard is replaced by sub-shards that each also anchor one of d + 1 unanchored positions, of which at most
    d can differ. Splitting stops when only d + 1 positions are unanchored, which bounds the shard size regardless of
    corpus size.
    """
    blocks = [(position, position + 1) for position in range(0, _FINGERPRINT_BYTES, 2)]
    num_anchor_blocks = max(0, len(blocks) - max_distance)
    anchors = [
        _byte_mask(sum(anchor_blocks, ()))
        for anchor_blocks in combinations(blocks, num_anchor_blocks)
    ]
    entries = _with_anchor_keys(fingerprints, array(*anchors))

    position_masks = array(
        *[_byte_mask([position]) for position in range(_FINGERPRINT_BYTES)]
    )
    unanchored_masks = F.filter(
        position_masks, lambda mask: mask.bitwiseAND(col("anchor")) == 0
    )
    extended_anchors = transform(
        F.slice(unanchored_masks, 1, max_distance + 1),
        lambda mask: mask.bitwiseOR(col("anchor")),
    )
    finalized_entries = []
    for _ in range(_FINGERPRINT_BYTES - 2 * num_anchor_blocks - max_distance - 1):
        shard_sizes = entries.groupBy(*_SHARD_KEYS).count()
        oversized_shards, oversized_count = write_scratch_with_count(
            shard_sizes.filter(col("count") > max_shard_size).drop("count")
        )
        if not oversized_count:
            break
        oversized_shards = broadcast_if_small(oversized_shards, oversized_count)
        finalized_entries.append(
            entries.join(oversized_shards, _SHARD_KEYS, "left_anti")
        )
        entries = _with_anchor_keys(
            entries.join(oversized_shards, _SHARD_KEYS, "left_semi"), extended_anchors
        )
    return reduce(DataFrame.unionByName, finalized_entries, entries)


def _byte_mask(positions: Sequence[int]) -> Column:
    mask_bytes = bytes(
        0xFF if position in positions else 0 for position in range(_FINGERPRINT_BYTES)
    )
    return lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("long")


def _with_anchor_keys(entries: DataFrame, anchors: Column) -> DataFrame:
    exploded = entries.select("fingerprint", explode(anchors).alias("anchor"))
    return exploded.withColumn(
        "anchor_bytes", col("fingerprint").bitwiseAND(col("anchor"))
    )


def _iter_complete_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input so that no shard spans two batches. Each array has shape (columns, rows)."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        columns = np.stack([column.to_numpy() for column in batch.columns])
        last_shard_start = int((columns[:2] != columns[:2, -1:]).any(axis=0).sum())
        if last_shard_start:
            yield np.hstack([*buffer, columns[:, :last_shard_start]])
            buffer = []
        buffer.append(columns[:, last_shard_start:])
    if buffer:
        yield np.hstack(buffer)


def _find_pairs_within_distance(
    anchors: np.ndarray,
    anchor_bytes: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs that share a shard and are within `max_distance`, in bounded batches."""
    is_shard_start = np.r_[
        True, (anchors[1:] != anchors[:-1]) | (anchor_bytes[1:] != anchor_bytes[:-1])
    ]
    is_unanchored = anchors.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
    anchored_counts = _FINGERPRINT_BYTES - is_unanchored.sum(axis=1)
    rows, positions = np.nonzero(is_unanchored)
    byte_values = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[
        rows, positions
    ]
    posting_keys = (
        np.cumsum(is_shard_start)[rows] * _FINGERPRINT_BYTES + positions
    ) * 256 + byte_values

    for left, right, shared_counts in _count_shared_postings(rows, posting_keys):
        is_candidate = (
            anchored_counts[left] + shared_counts >= _FINGERPRINT_BYTES - max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_match], right[is_match]


def _count_shared_postings(
    rows: np.ndarray, posting_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Count the posting lists that each row shares with each later row. Postings must be sorted by row."""
    order = np.argsort(posting_keys, kind="stable")
    rows_by_key = rows[order]
    next_index = np.argsort(order) + 1
    pair_counts = (
        np.searchsorted(posting_keys[order], posting_keys, "right") - next_index
    )
    rows = rows[pair_counts > 0]
    next_index = next_index[pair_counts > 0]
    pair_counts = pair_counts[pair_counts > 0]

    pair_offsets = np.cumsum(pair_counts) - pair_counts
    batch_ids = pair_offsets[np.searchsorted(rows, rows)] // _PAIRS_AT_ONCE
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(rows)]
    ):
        posting_index = np.repeat(np.arange(start, end), pair_counts[start:end])
        local_offset = (
            np.arange(len(posting_index))
            + pair_offsets[start]
            - pair_offsets[posting_index]
        )
        pairs, shared_counts = np.unique(
            rows[posting_index] << 32
            | rows_by_key[next_index[posting_index] + local_offset],
            return_counts=True,
        )
        yield pairs >> 32, pairs & 0xFFFFFFFF, shared_counts


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of the given pairs and return each row's root, the minimum row index in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
