"""Tests for tree-based nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import create_df, with_conflicting_columns
from tests.support import (
    assert_scalable_plan,
    get_executed_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tillhouse.llm import neighbours, queries
from tillhouse.llm.neighbours import TreeSearchConfig, find_nearest_neighbours
from tillhouse.sinks.scratch import materialize

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_nearest_neighbours(
    vectors: np.ndarray, query_stride: int, k: int
) -> list[tuple[int, int, int, float]]:
    result = []
    for query_id in range(0, len(vectors), query_stride):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        result += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    return result


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly the expected score."""
    matches = {(q, n, s) for q, _, n, s in actual} & {
        (q, n, s) for q, _, n, s in expected
    }
    return len(matches) / len(expected)


def search(spark, vectors: np.ndarray, config: TreeSearchConfig):
    df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    return find_nearest_neighbours(df, df.filter("vec_id % 10 = 0"), 10, config)


def test_visits_few_leaves_for_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=6000)]
    vectors += 0.3 * rng.normal(size=vectors.shape)
    vectors *= rng.uniform(0.5, 2, (6000, 1))
    result = search(
        spark,
        vectors,
        TreeSearchConfig(leaf_rows=60, sample_rows=3000, calibration_queries=100),
    )
    assert (
        recall(
            collect_sorted_rows(result.rows),
            reference_nearest_neighbours(vectors, 10, 10),
        )
        >= 0.93
    )
    assert result.recall >= 0.95 and result.visits < 30
    assert_scalable_plan(get_executed_plan(result.rows))


def test_leaf_size_is_bounded_when_table_far_exceeds_sample(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(8000, 6))
    original_grow = neighbours._grow
    leaf_sizes = []

    def record_leaf_sizes(*args):
        leaf_sizes.extend((grow_result := original_grow(*args))[2])
        return grow_result

    monkeypatch.setattr(neighbours, "_grow", record_leaf_sizes)
    result = search(
        spark, vectors, TreeSearchConfig(leaf_rows=40, sample_rows=60, task_rows=500)
    )
    assert sum(leaf_sizes) == len(vectors) and max(leaf_sizes) <= 2 * 40
    assert result.recall >= 0.95 and result.visits * 40 < len(vectors) / 4
    assert (
        recall(
            collect_sorted_rows(result.rows),
            reference_nearest_neighbours(vectors, 10, 10),
        )
        >= 0.95
    )


def test_full_recall_across_tiles_matches_brute_force_including_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 5))
    vectors[::3] = vectors[0] * 3
    vectors[1::9] = rng.integers(1, 3, (100, 5))
    result = search(
        spark,
        vectors,
        TreeSearchConfig(recall=1, leaf_rows=100, task_rows=40, task_queries=25),
    )
    assert collect_sorted_rows(result.rows) == reference_nearest_neighbours(
        vectors, 10, 10
    )


def test_reduces_duplicate_rows_before_shuffle(spark):
    other_rows = [(2, [4.0, 0.0]), (3, [1.0, 1.0]), (4, [0.5, 2.0])]
    df = materialize(
        create_df(spark, [*[(1, [4.0, 0.0])] * 6000, *other_rows], VECTORS_SCHEMA)
    )
    # Sampling requires a shuffle, so the sample must be smaller than the table here.
    config = TreeSearchConfig(recall=1, sample_rows=100)

    def run_search():
        result = find_nearest_neighbours(df, df.filter("vec_id in (1, 3)"), 2, config)
        assert collect_sorted_rows(result.rows) == [
            (1, 1, 2, 16),
            (1, 2, 3, 4),
            (3, 1, 1, 4),
            (3, 2, 1, 4),
        ]

    assert count_shuffled_rows(spark, run_search) < 600


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [0.5, 1.0]),
        (3, [0.5, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA),
        "id vector leaf",
    )
    result_df = find_nearest_neighbours(df, df.filter("vec_id != 2"), 20).rows
    assert collect_sorted_rows(result_df) == [
        (1, 1, 3, 0.5),
        (1, 2, 3, 0.5),
        (1, 3, 2, -2),
        (3, 1, 1, 0.5),
        (3, 2, 2, 0),
    ]


def test_matches_only_vectors_of_same_dimension(spark):
    vectors = [[1.0, 0.0], [2.0, 1.0], [3.0, 1.0], [1.0, 1.0, 1.0], [0.0, 2.0, 3.0]]
    df = create_df(spark, enumerate(vectors), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(df, df.filter("vec_id in (0, 3)"), 5).rows
    assert collect_sorted_rows(result_df) == [(0, 1, 2, 3), (0, 2, 1, 2), (3, 1, 4, 5)]


@pytest.mark.parametrize("count", [0, 1])
def test_returns_empty_result_when_no_neighbours_exist(spark, count):
    df = create_df(spark, [(1, [1.0])] * count, VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(df, df, 5).rows
    assert result_df.isEmpty() and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_recall_on_sample_embeddings(spark, samples):
    data_dir = str(samples / "sf0.1")
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    expected = reference_nearest_neighbours(
        np.array([vector for _, vector in rows]), 20, 20
    )
    actual = collect_sorted_rows(
        queries.find_similar_embeddings(spark, data_dir),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
