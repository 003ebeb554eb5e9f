"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tagtide.llm import queries, simhash
from tests.comparing import sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, prose, make_df
from tests.rows import read_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            right not in components[left]
            and (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance
        ):
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {doc_id: min(component) for doc_id, component in components.items()}


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def make_clustered_fingerprints(seed: int) -> dict[int, int]:
    """Generate clustered fingerprints with many pairs just above or below any small Hamming distance threshold."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flippable_bits = {centre: rng.sample(range(64), 24) for centre in centres}
    fingerprints = [
        centre
        ^ sum(1 << bit for bit in rng.sample(flippable_bits[centre], rng.randrange(8)))
        for centre in rng.choices(centres, k=500)
    ]
    return dict(enumerate(fingerprints))


def test_corpus_near_duplicates_match_reference(spark, typical_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(typical_dir, "documents")
    }
    components = reference_components(fingerprints)
    assert sorted_rows(
        queries.near_duplicates(spark, typical_dir).drop("component_size")
    ) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert len(set(components.values())) < len(fingerprints)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", prose(1, 70_000), "la " * 70_000]
    docs_df = documents(spark, texts)
    assert sorted_rows(docs_df.select("doc_id", simhash.fingerprint(docs_df.text))) == [
        (doc_id, to_signed_int64(reference_fingerprint(text)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("max_distance", "shard_limit"), [(0, 9), (1, 9), (2, 1_000), (2, 3), (3, 20)]
)
def test_components_match_reference_regardless_of_sharding(
    spark, max_distance, shard_limit
):
    fingerprints = make_clustered_fingerprints(max_distance)
    df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        [(n, to_signed_int64(value)) for n, value in fingerprints.items()],
    )
    components_df = simhash.with_components(df, max_distance, shard_limit).select(
        "doc_id", "component_id"
    )
    assert dict(sorted_rows(components_df)) == reference_components(
        fingerprints, max_distance
    )


def test_batched_comparison_finds_all_pairs_within_distance(monkeypatch):
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 50)
    values = sorted(set(make_clustered_fingerprints(7).values()))
    fingerprints = np.array(values, np.uint64).view(np.int64)
    zeros = np.zeros(len(values), np.int64)
    actual = [
        pair
        for batch in simhash._find_pairs_within_distance(zeros, zeros, fingerprints, 2)
        for pair in zip(*batch)
    ]
    assert actual == [
        (a, b)
        for a, b in combinations(range(len(values)), 2)
        if (values[a] ^ values[b]).bit_count() <= 2
    ]


def test_shards_are_not_split_at_batch_boundaries():
    entries = pa.table(
        {
            "anchor": [1] * 7,
            "anchor_bytes": [1, 2, 2, 2, 3, 3, 4],
            "fingerprint": range(7),
        }
    )
    shards_per_batch = [
        set(columns[1])
        for columns in simhash._iter_complete_shards(entries.to_batches(2))
    ]
    assert sorted(shard for shards in shards_per_batch for shard in shards) == [
        1,
        2,
        3,
        4,
    ]


def test_handles_empty_texts_duplicate_rows_and_null_ids(spark, no_broadcast):
    rows = [
        (5, None),
        (6, ""),
        (7, "a b c"),
        (7, "a b c"),
        (None, "A  B\nC"),
        (None, "alone"),
    ]
    groups_df = simhash.near_duplicate_groups(
        make_df(spark, DOCUMENT_SCHEMA, rows)
    ).drop("fingerprint")
    assert sorted_rows(groups_df) == [
        (None, None, 1),
        (None, 7, 3),
        (5, 5, 2),
        (6, 5, 2),
        (7, 7, 3),
        (7, 7, 3),
    ]


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text = prose(2, 3_000)
    rows = [(3, text), (3, text), (4, text + " End."), (None, "x"), (9, prose(3, 50))]
    rows += [(doc_id, text) for doc_id in range(10, 99)]
    docs_df = make_df(
        spark,
        f"{DOCUMENT_SCHEMA}, fingerprint string, listed_id int",
        [(*row, "own", 1) for row in rows],
    )
    assert sorted_rows(simhash.drop_near_duplicates(docs_df)) == [
        (3, text, "own", 1),
        (9, prose(3, 50), "own", 1),
    ]


def test_handles_empty_input_and_rejects_out_of_range_distance(spark):
    assert sorted_rows(simhash.near_duplicate_groups(documents(spark, []))) == []
    with pytest.raises(ValueError, match="distances from 0 to 7"):
        simhash.near_duplicate_groups(documents(spark, []), max_distance=8)
