"""Approximate nearest neighbour search by inner product, using random projection forests.

A routing tree, fitted on a sample, partitions the vector space into regions. Each region is stored as one or more
shards, depending on its size, and each shard has its own forest. A query is routed to its top-ranked regions, where
candidates are collected from the forests' leaves and reranked by exact score.

The number of regions and leaves to probe is calibrated against brute-force search at build time. Clustered vectors
need few of either. Unstructured vectors need all regions and many leaves, as they would in any other index.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tollbook.llm.batches import (
    to_list_array,
    counts_to_offsets,
    segment_positions,
    configure_workers,
    run_starts,
)
from tollbook.llm.forest import Forest, transform_queries
from tollbook.llm.samples import collect_sample
from tollbook.workspace import checkpoint, release_checkpoints

_LEAF_SIZE = 32
_SAMPLE_ROWS_PER_REGION = 1024
_MIN_SAMPLE_ROWS_PER_REGION = 64
_QUERIES_PER_BLOCK = 2048
_QUERIES_PER_TRAVERSAL = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. `recall` is the target recall@k, and `sample_bytes` caps the routing tree's training sample."""

    k: int = 20
    recall: float = 0.96
    trees: int = 32
    shard_rows: int = 2**14
    sample_bytes: int = 2**25
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """Checkpointed index `shards` and the `router` that selects `probes` regions for each query."""

    settings: IndexSettings
    dimension: int
    router: Forest
    probes: int
    shards: DataFrame


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index every row with a non-null `vec_id` and a valid `embedding`.

    A vector is invalid if it is null, empty or all zeros, has a null or non-finite component, or does not have the
    most common dimension. Duplicate rows are indexed once.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    dimension, num_rows = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = _filter_valid_vectors(vectors).filter(size("embedding") == dimension)
    router, probes = _fit_router(valid_df, num_rows, dimension, settings)

    routed_df = checkpoint(
        valid_df.distinct().withColumn(
            "region", _assign_regions(valid_df, router, None)[0]
        )
    )
    sharded_df = _with_split_counts(routed_df, "shards", settings.shard_rows)
    sharded_df = sharded_df.withColumn(
        "shard", pmod(xxhash64("vec_id", "embedding"), "shards")
    )

    def build_shard(key: tuple, group: pa.Table) -> pa.Table:
        shard = _Shard.build(
            group["vec_id"].to_numpy(),
            _to_matrix(group["embedding"], dimension),
            settings,
        )
        return pa.table(
            [*([part] for part in key), [shard.to_bytes()]],
            ["region", "shards", "shard", "content"],
        )

    schema = "region bigint, shards bigint, shard bigint, content binary"
    shards = checkpoint(
        sharded_df.groupBy("region", "shards", "shard").applyInArrow(
            build_shard, schema
        )
    )
    release_checkpoints(routed_df)
    return VectorIndex(settings, dimension, router, probes, shards)


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, one-based `rank`, `vec_id` and inner product `score`.

    Queries have the same columns as the indexed rows. Invalid queries are dropped, and a query never matches its own
    id. Scores are exact in double precision, with ties broken by the smaller id. An id with several vectors keeps its
    highest score. Each task holds one shard and one block of the queries routed to its region.
    """
    k, dimension = index.settings.k, index.dimension
    valid_df = (
        _filter_valid_vectors(queries).filter(size("embedding") == dimension).distinct()
    )
    routed_df = checkpoint(
        valid_df.withColumn(
            "region", explode(_assign_regions(valid_df, index.router, index.probes))
        )
    )
    blocked_df = _with_split_counts(routed_df, "blocks", _QUERIES_PER_BLOCK)

    def replicate_per_split(
        df: DataFrame, split_col: str, other_df: DataFrame, count_col: str
    ) -> DataFrame:
        counts = broadcast(other_df.select("region", count_col).distinct())
        return df.join(counts, "region").withColumn(
            split_col, explode(sequence(lit(0), col(count_col) - 1))
        )

    def search_shard(shard_table: pa.Table, query_table: pa.Table) -> pa.Table:
        shard = _Shard.from_bytes(shard_table["content"][0].as_py())
        matches = shard.nearest(
            query_table["vec_id"].to_numpy(),
            _to_matrix(query_table["embedding"], dimension),
            k,
        )
        return pa.table(
            [np.concatenate(column) for column in zip(*matches, strict=True)]
            or [[], [], []],
            schema=_RESULT_SCHEMA,
        )

    group_keys = ["region", "shard", "block"]
    shard_queries = replicate_per_split(blocked_df, "shard", index.shards, "shards")
    shard_queries = shard_queries.withColumn(
        "block", pmod(xxhash64("vec_id", "embedding"), "blocks")
    )
    matches_df = (
        _realias_and_group(
            replicate_per_split(index.shards, "block", blocked_df, "blocks"),
            group_keys,
            "content",
        )
        .cogroup(_realias_and_group(shard_queries, group_keys, "vec_id", "embedding"))
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


class _Shard(NamedTuple):
    """Deduplicated `vectors` and the number of `leaves` to probe. The `ids` of vector i start at `offsets[i]`."""

    vectors: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    leaves: int
    forest: Forest

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, settings: IndexSettings
    ) -> "_Shard":
        vectors, inverse, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        depth = max(len(vectors) // max(_LEAF_SIZE, settings.k + 1), 1).bit_length() - 1
        forest = Forest.grow(vectors, settings.trees, depth, settings.seed)
        num_leaves = forest.leaves_for_recall(
            vectors, settings.k, settings.recall ** (3 / 4), settings.seed
        )
        return cls(
            vectors,
            ids[np.lexsort((ids, inverse))],
            counts_to_offsets(counts),
            num_leaves,
            forest,
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "_Shard":
        vectors, ids, offsets, num_leaves, *forest = (
            array[()] for array in np.load(io.BytesIO(content)).values()
        )
        return cls(vectors, ids, offsets, num_leaves, Forest(*forest))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), *self[:-1], *self.forest)
        return buffer.getvalue()

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield parallel arrays for each query: its repeated id, the neighbour ids and their scores."""
        points = self.forest.points(self.vectors)
        tolerance = 4 * points.shape[1] * np.finfo(np.float32).eps
        for start in range(0, len(queries), _QUERIES_PER_TRAVERSAL):
            query_points = transform_queries(
                queries[start : start + _QUERIES_PER_TRAVERSAL]
            )
            for row, leaves in enumerate(
                self.forest.nearest_leaves(query_points, self.leaves)
            ):
                is_candidate = np.zeros(len(points), bool)
                is_candidate[self.forest.members[leaves]] = True
                candidates = np.flatnonzero(is_candidate)
                approx_scores = points.take(candidates, axis=0) @ query_points[row]
                cutoff_idx = max(len(approx_scores) - k - 1, 0)
                shortlist = candidates[
                    approx_scores
                    >= np.partition(approx_scores, cutoff_idx)[cutoff_idx] - tolerance
                ]
                yield self._rank_exactly(
                    query_ids[start + row], queries[start + row], shortlist, k
                )

    def _rank_exactly(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        # cumsum fixes the summation order, so identical vectors get identical scores in every shard.
        scores = np.cumsum(self.vectors[rows] * query.astype(np.float64), axis=1)[:, -1]
        counts = np.minimum(self.offsets[rows + 1] - self.offsets[rows], k + 1)
        ids = self.ids[
            np.repeat(self.offsets[rows], counts) + segment_positions(counts)
        ]
        scores = np.repeat(scores, counts)
        id_order = np.lexsort((-scores, ids))
        best = id_order[run_starts(ids[id_order]) & (ids[id_order] != query_id)]
        best = best[np.argsort(-scores[best], kind="stable")[:k]]
        return np.full(len(best), query_id), ids[best], scores[best]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    return vectors.select(
        col("vec_id").cast("bigint"), embedding.alias("embedding")
    ).filter(
        col("vec_id").isNotNull()
        & forall("embedding", lambda component: F.abs(component) < math.inf)
        & exists("embedding", lambda component: component != 0)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings)).reshape(-1, dimension)


def _fit_router(
    valid_df: DataFrame, num_rows: int, dimension: int, settings: IndexSettings
) -> tuple[Forest, int]:
    """Return a routing tree with one leaf per shard, sample size permitting, and the number of leaves to probe."""
    depth = (max(num_rows - 1, 0) // settings.shard_rows).bit_length()
    max_rows = min(
        _SAMPLE_ROWS_PER_REGION << depth,
        max(settings.sample_bytes // (8 * dimension), 1),
    )
    sample = _to_matrix(
        collect_sample(valid_df.select("embedding"), max_rows)["embedding"], dimension
    )
    sample = sample if len(sample) else np.ones((1, dimension))
    depth = min(
        depth, max(len(sample) // _MIN_SAMPLE_ROWS_PER_REGION, 1).bit_length() - 1
    )
    router = Forest.grow(sample, 1, depth, settings.seed)
    return router, router.leaves_for_recall(
        sample, settings.k, settings.recall ** (1 / 4), settings.seed
    )


def _assign_regions(df: DataFrame, router: Forest, probes: int | None) -> Column:
    """Return the regions to probe for each query or, if `probes` is None, the single region of each indexed vector."""
    configure_workers(df.sparkSession)

    def route(embeddings: pa.Array) -> pa.Array:
        vectors = _to_matrix(embeddings, router.normals.shape[1] - 1)
        leaves = router.nearest_leaves(
            transform_queries(vectors) if probes else router.points(vectors),
            probes or 1,
        )
        return to_list_array(
            leaves.ravel().astype(np.int64),
            leaves.shape[1] * np.arange(len(leaves) + 1),
        )

    return arrow_udf(route, "array<bigint>").asNondeterministic()("embedding")


def _with_split_counts(
    df: DataFrame, output_col: str, rows_per_split: int
) -> DataFrame:
    """Add the number of splits each row's region needs. The sample size bounds the number of regions to broadcast."""
    split_counts = df.groupBy("region").agg(
        ceil(count("*") / rows_per_split).alias(output_col)
    )
    return df.join(broadcast(split_counts), "region")


def _realias_and_group(df: DataFrame, keys: list[str], *value_cols: str) -> GroupedData:
    """Group by `keys` after re-aliasing columns to avoid ambiguous references, as both cogroup sides share lineage."""
    return df.select(*(col(name).alias(name) for name in (*keys, *value_cols))).groupBy(
        *keys
    )
