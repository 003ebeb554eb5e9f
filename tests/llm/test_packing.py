"""Tests for best-fit bin packing against a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from tagtide.llm import queries
from tagtide.llm.packing import PackingRules, pack_best_fit, build_sequence_texts
from tagtide.llm.words import word_count
from tests.comparing import sorted_rows
from tests.llm.corpus import documents, make_df
from tests.rows import read_rows

ITEM_SCHEMA = "doc_id bigint, size bigint, source string, cluster bigint"


def group_by_bin(packed_df) -> dict[int, list[dict]]:
    bins = defaultdict(list)
    for chunk in sorted(
        packed_df.toArrow().to_pylist(),
        key=lambda chunk: (chunk["offset"], chunk["length"]),
    ):
        bins[chunk["bin_id"]].append(chunk)
    return bins


def assert_valid_packing(
    bins: dict, rules: PackingRules, expected_sizes: Counter
) -> None:
    packed_sizes = Counter()
    for chunks in bins.values():
        end_offsets = list(accumulate(chunk["length"] for chunk in chunks))
        clusters = [
            chunk["cluster"] for chunk in chunks if chunk["cluster"] is not None
        ]
        assert [chunk["offset"] for chunk in chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= rules.capacity
        assert (
            len(set(clusters)) == len(clusters)
            and len({chunk["source"] for chunk in chunks}) <= rules.max_sources
        )
        for chunk in chunks:
            packed_sizes[chunk["doc_id"]] += chunk["length"]
    assert dict(packed_sizes) == dict(expected_sizes)


def test_assigns_each_chunk_to_best_fit_compatible_bin(spark):
    rng = random.Random(1)
    rules = PackingRules(100, max_sources=2, apart=[("a", "b"), (None, None)])
    sources = [*"aabcd", None]
    items = [
        (n, rng.randint(1, 60), rng.choice(sources), rng.choice([0, n % 40, None]))
        for n in range(400)
    ]

    def fits(bin_items, item):
        sources = [other[2] for other in bin_items]
        return (
            sum(other[1] for other in [*bin_items, item]) <= rules.capacity
            and (item[3] is None or item[3] not in [other[3] for other in bin_items])
            and len({*sources, item[2]}) <= rules.max_sources
            and not any(
                (source, item[2]) in rules.apart or (item[2], source) in rules.apart
                for source in sources
            )
        )

    expected = []
    for item in sorted(items, key=lambda item: (-item[1], item[0])):
        if compatible_bins := [
            bin_items for bin_items in expected if fits(bin_items, item)
        ]:
            max(
                compatible_bins,
                key=lambda bin_items: sum(other[1] for other in bin_items),
            ).append(item)
        else:
            expected.append([item])
    bins = group_by_bin(
        pack_best_fit(make_df(spark, ITEM_SCHEMA, items).repartition(3), rules)
    )
    assert [[chunk["doc_id"] for chunk in bins[bin_id]] for bin_id in sorted(bins)] == [
        [item[0] for item in bin_items] for bin_items in expected
    ]


def test_packs_entire_corpus_efficiently_with_duplicates_in_separate_bins(
    spark, typical_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(typical_dir, "documents")}
    sizes = Counter(
        {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    )
    bins = group_by_bin(queries.packed_documents(spark, typical_dir))
    assert_valid_packing(bins, PackingRules(), sizes)
    assert all(
        len({texts[chunk["doc_id"]] for chunk in chunks}) == len(chunks)
        for chunks in bins.values()
    )
    # A bin holds at most three sources, so allow extra bins for each source's leftover chunks.
    sources = {chunk["source"] for chunks in bins.values() for chunk in chunks}
    assert len(bins) <= sizes.total() / PackingRules().capacity + len(sources) / 3


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    items = [(0, 3, "hot", 0)] * 5_000 + [(n, 7, "hot", n) for n in range(1, 5_001)]
    bins = group_by_bin(
        pack_best_fit(
            make_df(spark, ITEM_SCHEMA, items), PackingRules(10), shard_pieces=1_000
        )
    )
    assert_valid_packing(
        bins, PackingRules(10), Counter({0: 15_000} | dict.fromkeys(range(1, 5_001), 7))
    )
    shard_sizes = Counter(
        bin_id >> 32 for bin_id, chunks in bins.items() for _ in chunks
    )
    assert (
        len(shard_sizes) == 10
        and max(shard_sizes.values()) < 1_200
        and len(bins) < 5_300
    )


def test_splits_oversized_items_and_keeps_empty_and_null_items(spark):
    items = [
        (1, 25, None, None),
        (2, 10, "a", 2),
        (3, 0, "a", 3),
        (None, None, None, None),
        (4, -1, "a", None),
    ]
    packed_df = pack_best_fit(
        make_df(spark, f"{ITEM_SCHEMA}, bin_id string, copies string", items),
        PackingRules(10),
    )
    assert sorted_rows(packed_df.select("doc_id", "start", "length")) == [
        (None, 0, 0),
        *[(1, 0, 10), (1, 10, 10), (1, 20, 5)],
        *[(2, 0, 10), (3, 0, 0), (4, 0, 0)],
    ]


def test_sequence_texts_concatenate_chunks_with_separator(spark):
    docs_df = documents(spark, ["a b\nc d e", "f g", None])
    items_df = docs_df.withColumns(
        {"size": word_count("text"), "source": lit("s"), "cluster": col("doc_id")}
    )
    sequences_df = build_sequence_texts(
        docs_df, pack_best_fit(items_df, PackingRules(4)), " | "
    )
    assert sorted_rows(sequences_df) == [(0, [0], "a b c d"), (1, [1, 0], "f g | e")]


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    assert sorted_rows(pack_best_fit(make_df(spark, ITEM_SCHEMA, []))) == []
    with pytest.raises(ValueError, match="room"):
        PackingRules(0)
