import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, to_sorted_rows
from tollbook.llm.forest import Forest, transform_queries
from tollbook.llm.neighbours import IndexSettings, build_index, search
from tollbook.llm.queries import nearest_neighbours
from tollbook.sources.dataset import read_table


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def validate_and_compute_recall(
    neighbours_df, vectors: np.ndarray, query_ids, k: int = 20
) -> float:
    """Validate the ranks, ordering and scores, and return recall@k against an exact search."""
    rows = sorted(to_sorted_rows(neighbours_df))
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for start, query_id in zip(range(0, len(rows), k), query_ids, strict=True):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        top_k = [(-score, vec_id) for _, _, vec_id, score in rows[start : start + k]]
        assert top_k == sorted(top_k)
        assert [-score for score, _ in top_k] == pytest.approx(
            [scores[vec_id] for _, vec_id in top_k], rel=1e-12
        )
        hits += len({vec_id for _, vec_id in top_k} & set(np.argsort(-scores)[:k]))
    return hits / len(rows)


def test_recall_on_unstructured_vectors(spark, medium_data):
    embedding_rows = sorted(
        to_sorted_rows(
            read_table(spark, medium_data, "embeddings").select("vec_id", "embedding")
        )
    )
    vectors = np.array([vector for _, vector in embedding_rows])
    assert (
        validate_and_compute_recall(
            nearest_neighbours(spark, medium_data), vectors, range(0, len(vectors), 20)
        )
        >= 0.9
    )


@pytest.mark.parametrize("spread", [0, 0.5], ids=["equal lengths", "unequal lengths"])
def test_recall_over_many_shards(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 16))[rng.integers(12, size=4000)] + 0.2 * rng.normal(
        size=(4000, 16)
    )
    vectors *= rng.lognormal(0, spread, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, IndexSettings(shard_rows=256, trees=8))
    assert (
        validate_and_compute_recall(
            search(index, vectors_df.filter("vec_id % 40 = 0")),
            vectors,
            range(0, 4000, 40),
        )
        >= 0.9
    )
    assert index.shards.count() >= 16
    assert spread or index.probes <= 8


def test_shared_queue_visits_every_leaf_once_starting_with_query_leaves():
    vectors = np.random.default_rng(1).normal(size=(203, 6))
    forest = Forest.grow(vectors, trees=3, depth=4, seed=0)
    visited_leaves = np.column_stack(list(forest.walk(forest.points(vectors))))
    assert (np.sort(visited_leaves) == np.arange(3 * 16)).all()
    assert (
        (forest.members[visited_leaves[:, :3]] == np.arange(203)[:, None, None])
        .any(axis=2)
        .all()
    )


def test_low_rank_vectors_reach_target_recall_with_few_candidates():
    rng = np.random.default_rng(2)
    vectors = transform_queries(rng.normal(size=(8000, 4)) @ rng.normal(size=(4, 32)))
    forest = Forest.grow(vectors, trees=8, depth=7, seed=0)
    assert forest.leaves_for_recall(vectors, 20, 0.95, seed=0) * forest.members.shape[
        1
    ] < 0.1 * len(vectors)


def test_ties_among_many_duplicate_vectors_are_broken_by_id(spark):
    vectors_df = table(
        spark,
        [(n, [1.0, 0.5] if n % 3 else [math.cos(n), math.sin(n)]) for n in range(900)],
    )
    neighbours_df = search(
        build_index(vectors_df, IndexSettings(k=3, shard_rows=200)),
        vectors_df.filter("vec_id IN (1, 899)"),
    )
    expected = [(1, 1, 2), (1, 2, 4), (1, 3, 5), (899, 1, 1), (899, 2, 2), (899, 3, 4)]
    assert_same_rows(neighbours_df.drop("score"), expected)


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [-1e150, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(spark, rows + list(enumerate(invalid_vectors, start=3)))
    vectors_df = vectors_df.withColumns(
        {name: lit("clash") for name in ("region", "score", "rank")}
    )
    neighbours_df = search(build_index(vectors_df), vectors_df.filter("vec_id <> 2"))
    assert_same_rows(
        neighbours_df,
        [(0, 1, 1, 2.0), (0, 2, 2, -1e150), (1, 1, 0, 2.0), (1, 2, 2, -2e150)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, [1.0])]], ids=["no rows", "no vectors", "one vector"]
)
def test_search_returns_no_rows_when_no_neighbours_exist(spark, rows):
    assert search(build_index(table(spark, rows)), table(spark, rows)).count() == 0


def test_search_recovers_from_executor_loss(
    spark, small_data, start_losing_the_executor
):
    expected = to_sorted_rows(nearest_neighbours(spark, small_data))
    executor_losses = start_losing_the_executor()
    assert_same_rows(nearest_neighbours(spark, small_data), expected)
    assert executor_losses
