"""Tests for nearest neighbour search against a brute-force reference."""

import math
import re

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from cardrisk.llm import neighbours
from cardrisk.llm.neighbours import find_nearest_neighbours, compute_recall
from cardrisk.llm.queries import embedding_neighbours
from cardrisk.llm.vantage_tree import TopKResults, VantageTree
from cardrisk.schemas import DOUBLE, LONG, build_schema
from cardrisk.session import session_settings
from tests.compare import to_multiset
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.rows import make_df

VECTOR_SCHEMA = build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def make_vectors_df(spark, rows):
    df = make_df(
        spark, [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
    )
    return with_conflicting_columns(df, "shard", "score", "rank")


def brute_force_neighbours(
    rows: list[tuple], queries: list[tuple], k: int
) -> dict[tuple, int]:
    result = []
    for query_id, query in queries:
        scores = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        result += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return dict.fromkeys(result, 1)


def test_factor_one_is_exact_across_shards_and_blocks_with_many_ties(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 5)) * rng.lognormal(size=(900, 1))
    points[::3] = points[0] * 3
    rows = list(enumerate(points.tolist()))
    input_dfs = make_vectors_df(spark, rows), make_vectors_df(spark, rows[::20])
    exact = find_nearest_neighbours(
        *input_dfs, count=7, factor=1, shard_rows=400, block_rows=30
    )
    assert to_multiset(exact) == brute_force_neighbours(rows, rows[::20], 7)
    assert compute_recall(exact.filter("rank > 1"), exact) == pytest.approx(6 / 7)


def test_larger_factor_trades_recall_for_fewer_dot_products():
    points = np.random.default_rng(1).normal(size=(8_000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids = np.arange(len(points))
    product_counts = []
    recalls = []
    exact = np.argsort(-points[:200] @ points.T)[:, 1:11]
    for factor in (1, 3, 30):
        tree, top_k = VantageTree(ids, points), TopKResults(ids[:200], points[:200], 10)
        tree.search(top_k, factor)
        product_counts.append(tree.products)
        recalls.append(
            np.mean(
                [
                    np.isin(expected, actual)
                    for expected, actual in zip(exact, top_k.ids)
                ]
            )
        )
    assert 0.6 * 200 * 8_000 > product_counts[0] > product_counts[1] > product_counts[2]
    assert 1 == recalls[0] > recalls[1] > 0.9 > recalls[2]


def tree_recall(
    points: np.ndarray, queries: np.ndarray, factor: float, shards: int = 1
) -> float:
    exact = np.argsort(-queries @ points.T)[:, :20]
    top_k = TopKResults(np.full(len(queries), -1), queries, 20)
    for ids in np.array_split(np.arange(len(points)), shards):
        VantageTree(ids, points[ids]).search(top_k, factor)
    return np.mean(
        [np.isin(expected, actual) for expected, actual in zip(exact, top_k.ids)]
    )


@pytest.mark.parametrize("dimensions", [3, 6, 12, 24, 64])
def test_recall_stays_high_across_many_shards(dimensions):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(32 * 8_192, dimensions))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    assert tree_recall(points, rng.normal(size=(50, dimensions)), 3, shards=32) > 0.9


def test_duplicate_vectors_are_scored_once():
    ids = np.arange(5_000)[::-1]
    points = np.ones((5_000, 4))
    tree = VantageTree(ids, points)
    top_k = TopKResults(np.array([1, 4_000]), points[:2], 3)
    tree.search(top_k, 1)
    assert top_k.ids.tolist() == [[0, 2, 3], [0, 1, 2]] and tree.products == 2


def test_shard_groups_are_exact_and_high_dimensional_vectors_use_smaller_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_LEAST_RACKS", 2)
    monkeypatch.setattr(neighbours, "_NUMBERS_PER_PART", 1_000)
    points = np.random.default_rng(7).normal(size=(600, 40))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    unmatched = [(1_000, [1.0])], [(1_001, [1.0, 1.0])]
    input_dfs = make_vectors_df(spark, rows + unmatched[0]), make_vectors_df(
        spark, rows[::20] + unmatched[1]
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4000"}
    ):
        result = find_nearest_neighbours(*input_dfs, count=7, factor=1)
        assert to_multiset(result) == brute_force_neighbours(rows, rows[::20], 7)
    assert re.findall(
        r"RepartitionByExpression .*, (\d+)", str(result._jdf.logicalPlan())
    ) == ["4"]


@pytest.mark.parametrize("dimensions", [6, 64])
@pytest.mark.parametrize(
    ("spread", "first_length"), [(0, 50), (0.25, 1), (1, 1), (0.25, 1e200)]
)
def test_recall_stays_high_when_vector_norms_differ(dimensions, spread, first_length):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4_000, dimensions))
    points *= rng.lognormal(0, spread, (4_000, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    points[0] *= first_length
    queries = rng.normal(size=(100, dimensions))
    assert (
        tree_recall(points, queries, 1) == 1 and tree_recall(points, queries, 3) > 0.9
    )


def test_recall_stays_high_when_top_vectors_are_not_aligned_with_query():
    rng = np.random.default_rng(5)
    assert tree_recall(rng.random((4_000, 2)), rng.random((200, 2)), 3) > 0.9


@pytest.mark.parametrize("scale", [1, 1e-200])
def test_search_is_exact_when_all_scores_are_negative(scale):
    rng = np.random.default_rng(3)
    assert tree_recall(scale * rng.random((3_000, 3)), -rng.random((50, 3)), 1) == 1


def test_task_count_is_bounded_with_many_small_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TASKS_PER_CORE", 1)
    rows = list(enumerate(np.random.default_rng(4).normal(size=(60, 3)).tolist()))
    vectors_df = make_vectors_df(spark, rows)
    result = find_nearest_neighbours(
        vectors_df, vectors_df, count=4, factor=1, shard_rows=4, block_rows=4
    )
    assert to_multiset(result) == brute_force_neighbours(rows, rows, 4)
    partition_counts = re.findall(
        r"RepartitionByExpression .*, (\d+)", str(result._jdf.logicalPlan())
    )
    assert (
        partition_counts
        and max(map(int, partition_counts)) <= spark.sparkContext.defaultParallelism
    )


def test_recall_on_sample_data(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(sample_dir, "embeddings")
    ]
    exact = brute_force_neighbours(rows, [row for row in rows if row[0] % 20 == 0], 20)
    result = to_multiset(embedding_neighbours(spark, sample_dir))
    unranked = [
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (result, exact)
    ]
    assert len(result) == len(exact) and len(set.intersection(*unranked)) >= 0.95 * len(
        exact
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    edge_case_rows = [
        (None, [1.0, 1.0]),
        valid_rows[0],
        (3, [9.0, 9.0]),
        (4, [1.0] * 3_000),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), *edge_case_rows]
    )
    assert to_multiset(
        find_nearest_neighbours(vectors_df, vectors_df, 5)
    ) == brute_force_neighbours(valid_rows, valid_rows, 5)


def test_empty_vectors_or_queries_return_empty_output(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert find_nearest_neighbours(empty_df, single_row_df, 3).isEmpty()
    result = find_nearest_neighbours(single_row_df, empty_df, 3)
    assert result.isEmpty() and compute_recall(result, result) == 1
