"""Approximate nearest neighbour search by Euclidean distance over learned partitions.

Each vector is assigned to the partition that the router ranks highest for it. A query probes several partitions and
reranks their vectors by exact distance. The probe count is tuned empirically: sample queries are run by brute force
over the whole index, and the smallest count that reaches the target recall is used.

The search runs in tiles with a bounded number of vectors and queries, so partitions can be arbitrarily large. Duplicate
vectors tie on distance, so only those with the smallest ids enter the tiles, which caps the cost of heavy duplication.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tagtide.llm.learned_partitions import Router, fit_router
from tagtide.llm.rows import deduplicate_by_id, semi_join_ids, anti_join_ids
from tagtide.operators.ranking import top_n_per_group
from tagtide.session import get_shuffle_partitions
from tagtide.workspace import checkpoint_with_count, scratch_table

_SAMPLE_ROWS_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 256
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "partition": pa.int32(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """A vector index. `members` holds `vec_id`, `embedding` and `partition`; `sizes` is the row count per partition."""

    members: DataFrame
    router: Router
    sizes: list[int]

    @property
    def dimension(self) -> int:
        return len(self.router.weights)

    def save(self, path: str) -> None:
        """Write the index to a new directory, partitioned so that a search reads only the partitions it probes."""
        self.members.hint("rebalance", "partition").write.parquet(
            f"{path}/members", partitionBy="partition"
        )
        router_columns = {
            "weights": list(self.router.weights.T),
            "bias": self.router.biases,
        }
        partitions = pa.table(
            {"partition": range(len(self.sizes)), "size": self.sizes, **router_columns}
        )
        self.members.sparkSession.createDataFrame(partitions).write.parquet(
            f"{path}/partitions"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        partitions = (
            spark.read.parquet(f"{path}/partitions").toArrow().sort_by("partition")
        )
        router = Router(
            _to_matrix(partitions["weights"]).T, partitions["bias"].to_numpy()
        )
        sizes = partitions["size"].to_pylist()
        # An empty index has no data files to infer the schema from.
        reader = (
            spark.read
            if any(sizes)
            else spark.read.schema("vec_id long, embedding array<float>, partition int")
        )
        return cls(reader.parquet(f"{path}/members"), router, sizes)

    def search(
        self, queries: DataFrame, probes: int, k: int = 10, tile_rows: int = 8192
    ) -> DataFrame:
        """Find each query's `k` nearest neighbours in its top `probes` partitions.

        Returns `query_id`, `rank`, `vec_id` and `score`, the distance in double precision. Ties are broken by smallest
        id. Queries have the same schema as the input to `build_index` and never match their own id. A query probes
        additional partitions if it would otherwise get fewer than `k` results.
        """
        router, sizes = self.router, np.array(self.sizes)

        @arrow_udf("array<int>")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            ranked = router.most_probable(
                _to_matrix(embeddings), router.partition_count
            )
            min_probes = 1 + (np.cumsum(sizes[ranked], axis=1) <= k).sum(axis=1)
            return pa.array(
                [row[: max(count, probes)] for row, count in zip(ranked, min_probes)],
                pa.list_(pa.int32()),
            )

        queries = _filter_by_dimension(_filter_valid_vectors(queries), self.dimension)
        routed = scratch_table(queries.withColumn("routes", route_queries("embedding")))
        query_probes = routed.select(
            "vec_id", "embedding", explode("routes").alias("partition")
        )
        query_counts = _partition_sizes(query_probes, len(sizes))
        probed_members = self.members.where(
            col("partition").isin(np.flatnonzero(query_counts).tolist())
        )
        # Keep k + 1 duplicates because a query excludes its own id.
        candidates = _limit_duplicate_vectors(probed_members, k + 1)
        member_blocks = _block_count(
            _partition_sizes(candidates, len(sizes)), tile_rows
        )
        query_blocks = _block_count(query_counts, tile_rows)
        member_df = _replicate_to_tiles(
            candidates, "member_block", member_blocks, "query_block", query_blocks
        )
        query_df = _replicate_to_tiles(
            query_probes, "query_block", query_blocks, "member_block", member_blocks
        )

        def rerank(tile: pa.Table) -> pa.Table:
            is_query = tile["is_query"].to_numpy()
            return _find_nearest_neighbours(
                tile.filter(is_query), tile.filter(~is_query), k
            )

        tile_keys = ["partition", "member_block", "query_block"]
        df = member_df.withColumn("is_query", lit(False)).unionByName(
            query_df.withColumn("is_query", lit(True))
        )
        tiles = df.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)
        return _top_k_matches(
            tiles.applyInArrow(rerank, from_arrow_schema(_MATCH_SCHEMA)), k
        ).drop("partition")

    def recall_by_probes(self, k: int = 10, num_queries: int = 256) -> np.ndarray:
        """Return recall@k for 1, 2, ... probes, measured against brute force on `num_queries` sampled members."""
        queries = _sample(self.members, num_queries, seed=1)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_neighbours(
                    queries, pa.table(batch), k
                ).to_batches()

        ground_truth = _top_k_matches(
            self.members.mapInArrow(
                brute_force_search, from_arrow_schema(_MATCH_SCHEMA)
            ),
            k,
        ).toArrow()
        if not ground_truth.num_rows:
            return np.ones(len(self.sizes))
        probe_ranks = np.argsort(
            self.router.most_probable(
                _to_matrix(queries["embedding"]), len(self.sizes)
            ),
            axis=1,
        )
        query_indices = np.searchsorted(
            queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        match_probe_ranks = probe_ranks[
            query_indices, ground_truth["partition"].to_numpy()
        ]
        return (
            np.cumsum(np.bincount(match_probe_ranks, minlength=len(self.sizes)))
            / ground_truth.num_rows
        )

    def probes_for(self, recall: float, k: int = 10, num_queries: int = 256) -> int:
        """Return the smallest probe count whose measured recall is at least `recall`."""
        return 1 + int((self.recall_by_probes(k, num_queries) < recall).sum())


def build_index(
    vectors: DataFrame, partitions: int | None = None, sample_rows: int = 16_384
) -> VectorIndex:
    """Index all valid (`vec_id`, `embedding`) rows, fitting the router on a sample of at most `sample_rows`.

    The partition count defaults to half the square root of the row count, capped at one per 32 sampled rows.
    Rows are dropped if the id is null, or if the vector is null, is all zeros, contains a null or non-finite value, or
    does not have the most common dimension. Rows are deduplicated by id and other columns are ignored. Searching an
    empty index returns no rows.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(size("embedding").alias("dimension")).count()
    dimension, row_count = dimension_counts.orderBy(
        desc("count"), "dimension"
    ).first() or (1, 0)
    valid_df = _filter_by_dimension(valid_df, dimension)
    sample = _to_matrix(_sample(valid_df, sample_rows, seed=0)["embedding"]).reshape(
        -1, dimension
    )
    partitions = partitions or min(
        math.isqrt(row_count) // 2, len(sample) // _SAMPLE_ROWS_PER_PARTITION
    )
    router = fit_router(sample, partitions)

    @arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.most_probable(_to_matrix(embeddings), 1).ravel(), pa.int32()
        )

    members = scratch_table(
        valid_df.withColumn("partition", assign_partition("embedding"))
    )
    return VectorIndex(
        members, router, _partition_sizes(members, router.partition_count)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    projected = vectors.select(col("vec_id").cast("long"), "embedding")
    return deduplicate_by_id(projected, "vec_id").where(
        is_finite & exists("embedding", lambda value: value != 0)
    )


def _filter_by_dimension(vectors: DataFrame, dimension: int) -> DataFrame:
    return vectors.where(size("embedding") == dimension)


def _sample(vectors: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Sample up to `max_rows` rows by id hash and return them sorted by id."""
    return (
        vectors.orderBy(xxhash64("vec_id", lit(seed)))
        .limit(max_rows)
        .toArrow()
        .sort_by("vec_id")
    )


def _limit_duplicate_vectors(members: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per partition and vector. Only vectors over the limit are shuffled."""
    hashed = members.withColumn("hash", xxhash64("embedding"))
    counts = hashed.groupBy("hash").count()
    hot_hashes, hot_hash_count = checkpoint_with_count(
        counts.where(col("count") > max_copies).select("hash")
    )
    if not hot_hash_count:
        return members
    duplicates = semi_join_ids(hashed, "hash", hot_hashes, hot_hash_count)
    capped = scratch_table(
        top_n_per_group(
            duplicates, ["partition", "embedding"], ["vec_id"], max_copies
        ).drop("rank")
    )
    return (
        anti_join_ids(hashed, "hash", hot_hashes, hot_hash_count)
        .unionByName(capped)
        .drop("hash")
    )


def _partition_sizes(df: DataFrame, partition_count: int) -> list[int]:
    sizes = dict(df.groupBy("partition").count().take(partition_count))
    return [sizes.get(partition, 0) for partition in range(partition_count)]


def _block_count(sizes: list[int], tile_rows: int) -> Column:
    """Return the number of blocks that each row's partition is split into."""
    return lit(np.maximum(1, np.ceil(np.array(sizes) / tile_rows)).astype(np.int32))[
        col("partition")
    ]


def _replicate_to_tiles(
    df: DataFrame,
    block_column: str,
    block_count: Column,
    other_block_column: str,
    other_block_count: Column,
) -> DataFrame:
    """Hash-partition the rows into blocks, then replicate them for each block on the other side of the join."""
    bucketed = df.withColumn(block_column, pmod(F.hash("vec_id"), block_count))
    return bucketed.withColumn(
        other_block_column, explode(sequence(lit(0), other_block_count - 1))
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score", "partition"
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = (
        pa.chunked_array(embeddings)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
    )
    return values.reshape(len(embeddings), len(values) // max(1, len(embeddings)))


def _find_nearest_neighbours(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest members for each query, excluding the query itself.

    Distances estimated by matrix multiplication prune members that are too far even allowing for rounding error.
    Distances to the remaining candidates are computed element-wise so that identical vectors tie exactly.
    """
    if not queries.num_rows or not members.num_rows:
        return _MATCH_SCHEMA.empty_table()
    query_ids = queries["vec_id"].to_numpy()
    member_ids = members["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"])
    member_matrix = _to_matrix(members["embedding"])
    member_sq_norms = (member_matrix**2).sum(axis=1)
    kth = min(k, len(member_matrix) - 1)
    neighbour_indices, distances = [], []
    for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        batch = query_matrix[start : start + _QUERY_BATCH_SIZE]
        sq_norm_sums = member_sq_norms + (batch**2).sum(axis=1, keepdims=True)
        estimates = sq_norm_sums - 2 * batch @ member_matrix.T
        tolerance = 1e-11 * sq_norm_sums
        prune_mask = (
            estimates - tolerance
            > np.partition(estimates + tolerance, kth, axis=1)[:, kth, None]
        )
        for query, query_id, is_pruned in zip(batch, query_ids[start:], prune_mask):
            indices = np.flatnonzero(~is_pruned & (member_ids != query_id))
            exact_distances = np.sqrt(
                ((member_matrix[indices] - query) ** 2).sum(axis=1)
            )
            top_k = np.lexsort((member_ids[indices], exact_distances))[:k]
            neighbour_indices.append(indices[top_k])
            distances.append(exact_distances[top_k])
    indices = np.concatenate(neighbour_indices)
    columns = (
        query_ids.repeat(list(map(len, neighbour_indices))),
        member_ids[indices],
        np.concatenate(distances),
    )
    return pa.table(
        [*columns, members["partition"].take(indices)], schema=_MATCH_SCHEMA
    )
