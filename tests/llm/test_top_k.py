"""Tests comparing ball-tree top-k search with brute force."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import add_dirty_data
from tests.support import create_df, values
from tillhouse.llm.top_k import (
    Ball,
    BranchAndBound,
    _PartitionedTable,
    quantize,
    top_k_by_inner_product,
)

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: dict, query_ids, k: int, skip_own_id: bool = True
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(
                x * y for x, y in zip(vectors[query_id], vectors[vec_id], strict=False)
            )
            for vec_id in vectors
        }
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in scores.items()
            if vec_id != query_id or not skip_own_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def search(vectors_df, condition: str, k: int, **options) -> list[tuple]:
    queries_df = vectors_df.where(condition).withColumnRenamed("vec_id", "query_id")
    return values(top_k_by_inner_product(vectors_df, queries_df, k, **options))


def test_sharded_search_handles_ties_duplicates_and_malformed_vectors(spark):
    rng = Random(1)
    valid_vectors = {
        vec_id: [rng.randint(-3, 3) for _ in range(4)] for vec_id in range(-20, 300)
    }
    valid_vectors |= dict.fromkeys(range(300, 450), [3, 3, 0, -1]) | {
        450: [],
        460: [5],
        470: [0, 0, 0, 0, 9],
    }
    invalid_vectors = {480: None, 490: [1, None, 1, 1], 500: [2**40, 0, 0, 0]}
    vectors_df = add_dirty_data(
        create_df(spark, VECTOR_SCHEMA, (valid_vectors | invalid_vectors).items()),
        "vec_id",
    )
    actual = search(
        vectors_df, "vec_id % 10 = 0", 4, shard_rows=100, block_rows=20, leaf_rows=8
    )
    assert actual == brute_force_top_k(
        valid_vectors, [vec_id for vec_id in valid_vectors if vec_id % 10 == 0], 4
    )


def test_handles_scores_beyond_float_precision_and_fewer_than_k_rows(spark):
    vectors = {1: [2**31, 1], 2: [2**31, 2], 3: [2**31, 3]}
    actual = search(
        create_df(spark, VECTOR_SCHEMA, vectors.items()),
        "true",
        5,
        skip_own_id=False,
        shard_rows=1,
    )
    assert actual == brute_force_top_k(vectors, vectors, 5, skip_own_id=False)


def test_ties_between_duplicates_are_broken_by_id_across_search_rounds(spark):
    vectors = {
        vec_id: [2, -1] if vec_id % 3 else [vec_id % 7, 1] for vec_id in range(-60, 140)
    }
    actual = search(
        create_df(spark, VECTOR_SCHEMA, vectors.items()),
        "vec_id % 25 = 0",
        3,
        shard_rows=2,
        block_rows=2,
    )
    assert actual == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 25 == 0], 3
    )


def test_empty_queries_or_vectors_produce_no_rows(spark):
    vectors_df = create_df(spark, VECTOR_SCHEMA, [(1, [1]), (2, [2])])
    assert search(vectors_df, "vec_id > 2", 1) == []
    assert (
        values(
            top_k_by_inner_product(
                vectors_df.where("vec_id > 2"), vectors_df.toDF("query_id", "vector"), 1
            )
        )
        == []
    )


def test_missing_table_directory_is_not_treated_as_empty_shard(tmp_path):
    assert _PartitionedTable(f"file:{tmp_path}", 1).read(0) is None
    with pytest.raises(FileNotFoundError):
        _PartitionedTable(f"file:{tmp_path}/elsewhere", 1).read(0)


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    vector = [0.5, -0.001, float("nan"), float("inf"), None, 3e38]
    quantized_df = create_df(spark, "vector array<float>", [(vector,)]).select(
        quantize("vector")
    )
    assert values(quantized_df) == [([128, -1, None, None, None, None],)]


def test_bounds_prune_most_clustered_data_and_score_threshold_prunes_more():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.integers(-500, 500, (32, 8)), 128, axis=0) + rng.integers(
        -5, 5, (4096, 8)
    )
    tree = Ball.around(points, np.arange(4096), 32)
    ids = np.arange(4096)
    queries = points[::100]
    scores_computed = []
    for min_scores in (
        np.full(len(queries), -(10**12)),
        2 * (queries @ points.T).max(axis=1),
    ):
        searcher = BranchAndBound(points, ids, queries, min_scores, None, 3)
        searcher.visit(tree, np.arange(len(queries)))
        scores_computed.append(searcher.scores_computed)
    assert scores_computed[1] < scores_computed[0] < len(queries) * len(points) / 4
