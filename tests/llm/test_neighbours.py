"""Tests for nearest neighbour search against a brute-force reference."""

import re
from statistics import fmean

import numpy as np
import pytest

from tagtide.llm import queries
from tagtide.llm.learned_partitions import partition_graph, fit_router, build_knn_graph
from tagtide.llm.neighbours import VectorIndex, build_index
from tests.comparing import sorted_rows
from tests.llm.corpus import make_df
from tests.rows import read_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def make_blobs(num_clusters: int, cluster_size: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = 50 + 4 * rng.normal(size=(num_clusters, 16))
    return (
        np.tile(centres, (cluster_size, 1))
        + rng.normal(size=(num_clusters * cluster_size, 16))
    ).astype(np.float32)


def brute_force_neighbours(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    ids = list(vectors)
    points = np.array(list(vectors.values()), np.float64)
    rows = []
    for query_id in sorted(query_ids):
        distances = np.linalg.norm(points - points[ids.index(query_id)], axis=1)
        nearest = sorted(
            (distance, vec_id)
            for distance, vec_id in zip(distances, ids)
            if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    return fmean((query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_embeddings_has_high_recall_and_exact_distances(
    spark, data_root, scale
):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(data_root / scale, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = sorted_rows(queries.nearest_embeddings(spark, str(data_root / scale)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(np.subtract(vectors[query_id], vectors[vec_id])), rel=1e-12
        )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(make_blobs(12, 100), 10)
    assignments = partition_graph(graph, 6, np.random.default_rng(0))
    assert (
        np.bincount(assignments).tolist() == [200] * 6
        and (assignments[graph] != assignments[:, None]).mean() < 0.05
    )
    assert set(np.bincount(partition_graph(graph, 7, np.random.default_rng(0)))) == {
        171,
        172,
    }


def test_router_assigns_unseen_vectors_to_same_partition_as_neighbours():
    points = make_blobs(12, 120)
    assignments = fit_router(points[:1_200], 6).most_probable(points, 1).ravel()
    assert (
        np.bincount(assignments).max() < 300
        and (assignments[1_200:] == assignments[:240]).mean() > 0.9
    )


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    vectors = dict(enumerate(make_blobs(32, 100).tolist()))
    index = build_index(
        make_df(spark, VECTOR_SCHEMA, vectors.items()), partitions=16, sample_rows=1_600
    )
    probes = index.probes_for(0.98)
    query_ids = range(0, 3_200, 50)
    actual = sorted_rows(
        index.search(
            make_df(spark, VECTOR_SCHEMA, [(n, vectors[n]) for n in query_ids]), probes
        )
    )
    assert (
        sum(index.sizes) == 3_200
        and probes <= 3
        and recall(actual, brute_force_neighbours(vectors, query_ids)) >= 0.95
    )


def test_reloaded_index_returns_same_results_and_prunes_partitions(
    spark, tmp_path, capsys
):
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(make_blobs(8, 40).tolist()))
    index = build_index(vectors_df, partitions=8)
    index.save(str(tmp_path))
    result_df = VectorIndex.load(spark, str(tmp_path)).search(
        vectors_df.filter("vec_id = 0"), probes=1
    )
    result_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*\(partition#\d+ = \d\)", capsys.readouterr().out
    )
    assert sorted_rows(result_df) == sorted_rows(
        index.search(vectors_df.filter("vec_id = 0"), probes=1)
    )


def test_search_with_small_tiles_is_exact_and_breaks_ties_by_id(spark):
    points = make_blobs(4, 45).tolist()
    vectors = {
        vec_id: points[0] if vec_id % 3 == 0 else point
        for vec_id, point in enumerate(points)
    }
    vectors_df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    actual = sorted_rows(
        build_index(vectors_df, partitions=4).search(vectors_df, probes=4, tile_rows=32)
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=1e-12))
        for row in brute_force_neighbours(vectors, vectors)
    ]


def test_duplicate_vectors_are_all_indexed_without_adding_tiles(
    spark, no_broadcast, capsys
):
    vectors = {vec_id: [1.0, float(max(vec_id, 3_000))] for vec_id in range(3_010)}
    vectors_df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    index = build_index(vectors_df, partitions=1)
    query_ids = [0, 10, 11, 3_001, 3_009]
    result_df = index.search(
        vectors_df.filter(vectors_df.vec_id.isin(query_ids)), probes=1, tile_rows=32
    )
    result_df.explain()
    assert set(
        re.findall(r"pmod\(hash\(vec_id#\d+L, 42\), \[(\d+)\]", capsys.readouterr().out)
    ) == {"1"}
    assert index.sizes == [3_010] and sorted_rows(result_df) == brute_force_neighbours(
        vectors, query_ids
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (3, [-2.0, 4.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_df(
        spark,
        f"{VECTOR_SCHEMA}, partition string",
        [*rows, *enumerate(invalid_vectors, 10)],
    )
    assert sorted_rows(
        build_index(vectors_df, partitions=3).search(vectors_df, probes=1)
    ) == [
        *[(1, 1, 2, 5.0), (1, 2, 3, 5.0)],
        *[(2, 1, 1, 5.0), (2, 2, 3, 6.0)],
        *[(3, 1, 1, 5.0), (3, 2, 2, 6.0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(spark, tmp_path, rows):
    built_index = build_index(make_df(spark, VECTOR_SCHEMA, rows))
    built_index.save(str(tmp_path))
    for index in (built_index, VectorIndex.load(spark, str(tmp_path))):
        assert (
            sorted_rows(
                index.search(
                    make_df(spark, VECTOR_SCHEMA, [(0, [1.0])]), index.probes_for(0.9)
                )
            )
            == []
        )
