"""Tests for top-k search: correctness against brute force and pruning efficiency."""

import math

import numpy as np
import pyarrow as pa
import pytest

from chartmill.llm.block_max import BlockMaxIndex
from chartmill.llm.top_k_search import top_k_by_inner_product
from tests.llm.corpora import with_conflicting_columns
from tests.measuring import measure_task_metrics


def make_vectors_df(spark, rows: list[tuple]):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def brute_force_top_k(
    queries: list[tuple], corpus: list[tuple], k: int, include_self: bool = False
) -> list:
    def quantize(rows: list[tuple]) -> list[tuple]:
        return [
            (key, tuple(math.floor(1024 * x) for x in vector))
            for key, vector in rows
            if None not in (key, vector)
            and all(x is not None and abs(x) < 2**53 for x in vector)
        ]

    results = []
    candidates = quantize(corpus)
    max_score = 2**63 - 1
    for query_id, query in set(quantize(queries)):
        scored = sorted(
            (
                -max(
                    min(sum(a * b for a, b in zip(query, weights)), max_score),
                    -max_score,
                ),
                key,
            )
            for key, weights in candidates
            if include_self or key != query_id
        )
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def run_top_k_search(
    spark, queries: list[tuple], corpus: list[tuple], k: int, **options
) -> list:
    input_dfs = [
        with_conflicting_columns(make_vectors_df(spark, rows), "score", "id")
        for rows in (queries, corpus)
    ]
    return sorted(
        map(tuple, top_k_by_inner_product(*input_dfs, k, **options).collect())
    )


@pytest.mark.parametrize("side_bytes", [6_000, 2**20])
def test_signed_vectors_with_many_ties_match_brute_force(spark, side_bytes):
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        [rng.integers(-2, 3, (300, 5)) / 1024, rng.normal(size=(200, 5))]
    )
    rows = list(zip((rng.permutation(500) - 100).tolist(), vectors.tolist()))
    actual = run_top_k_search(
        spark, rows[::7], rows, 10, side_bytes=side_bytes, block_size=8
    )
    assert actual == brute_force_top_k(rows[::7], rows, 10)


@pytest.mark.parametrize("own", [False, True])
def test_edge_case_vectors_match_brute_force(spark, own):
    invalid = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [-math.inf],
        [1e300, 1.0],
    ]
    valid = [[], [0.0, 0.0], [-0.0001, 0.0001], [1.0], [3.0, -2.0, 9.0], [0.01] * 3_000]
    large = [[1e5 + 0.001, 3.0], [1e12, -1e12], [-1e12, 7.0]]
    rows = [
        *enumerate(invalid + valid + large),
        (None, [5.0]),
        (40, [2.0]),
        (40, [2.0]),
    ]
    actual = run_top_k_search(
        spark, rows, rows, 50, exclude_own_id=not own, block_size=2
    )
    assert actual == brute_force_top_k(rows, rows, 50, own)


def test_empty_queries_or_candidates_return_no_rows(spark):
    rows = [(1, [1.0])]
    assert (
        run_top_k_search(spark, [], rows, 3)
        == run_top_k_search(spark, rows, [], 3)
        == []
    )
    assert run_top_k_search(spark, rows, rows, 3) == []


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-300, 300, (40, 32))
    vectors = centroids[rng.integers(40, size=8_000)] + rng.integers(
        -9, 10, (8_000, 32)
    )
    index = BlockMaxIndex(np.arange(8_000), vectors, block_size=16)
    queries = vectors[:100]
    _, ids, scores = index.search(queries, 10)
    exact_scores = queries @ vectors.T
    assert (
        ids.reshape(100, 10) == np.argsort(-exact_scores, axis=1, kind="stable")[:, :10]
    ).all()
    assert (scores.reshape(100, 10) == -np.sort(-exact_scores)[:, :10]).all()
    assert index.n_scored < 0.25 * 100 * 500


def test_search_over_duplicate_vectors_stops_at_smallest_ids():
    index = BlockMaxIndex(np.arange(6_400)[::-1], np.ones((6_400, 4), np.int64))
    _, ids, _ = index.search(np.ones((1, 4), np.int64), 10, excluded_ids=np.array([3]))
    assert (ids.tolist(), index.n_scored) == ([0, 1, 2, 4, 5, 6, 7, 8, 9, 10], 1)


def test_threshold_from_another_shard_prunes_blocks_without_losing_results():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-99, 99, (4_000, 3))
    queries = rng.integers(-99, 99, (50, 3))
    exact_scores = queries @ vectors.T
    order = np.argsort(-exact_scores, axis=1, kind="stable")
    thresholds = np.column_stack(
        [exact_scores[np.arange(50), order[:, 2]], order[:, 2]]
    )
    baseline, pruned = (
        BlockMaxIndex(np.arange(4_000), vectors, block_size=4) for _ in range(2)
    )
    baseline.search(queries, 30)
    _, ids, _ = pruned.search(queries, 30, floors=thresholds)
    assert (ids.reshape(50, 2) == order[:, :2]).all()
    assert pruned.n_scored < baseline.n_scored / 2


def test_duplicate_rows_and_partial_rankings_carry_across_rounds(spark):
    rows = [(n % 5, [n % 3 / 8, -32.0]) for n in range(15)] * 2
    for k, side_bytes in [(7, 350), (40, 700)]:
        actual = run_top_k_search(
            spark, rows[:4], rows, k, side_bytes=side_bytes, block_size=2
        )
        assert actual == brute_force_top_k(rows[:4], rows, k)


@pytest.mark.parametrize("largest", [127, 128, 2**15, 2**31])
def test_weights_at_dtype_boundaries_stay_exact(spark, largest):
    rows = [
        (1, [largest / 1024, 0.0]),
        (2, [-largest / 1024, 0.001]),
        (3, [0.002, -0.002]),
    ]
    assert run_top_k_search(spark, rows, rows, 2) == brute_force_top_k(rows, rows, 2)


def test_shuffle_per_round_scales_linearly_with_input(spark, tmp_path):
    def measure_last_round_shuffle(n_rows: int) -> int:
        corpus_df = spark.range(n_rows).selectExpr(
            "id vec_id", "array(sin(id), cos(id)) embedding"
        )
        result_df = top_k_by_inner_product(
            corpus_df.where("vec_id % 4 = 0"), corpus_df, 1, side_bytes=13_000
        )
        return measure_task_metrics(spark, tmp_path, lambda: result_df).records_shuffled

    assert measure_last_round_shuffle(8_000) < 2.3 * measure_last_round_shuffle(4_000)


def test_heavily_duplicated_row_does_not_skew_tasks(spark, tmp_path):
    corpus_df = spark.range(60_000).selectExpr(
        "7L AS vec_id", "array(1d, 2d) AS embedding"
    )
    queries_df = make_vectors_df(spark, [(1, [1.0, 1.0])])
    metrics = measure_task_metrics(
        spark,
        tmp_path,
        lambda: top_k_by_inner_product(queries_df, corpus_df, side_bytes=48_000),
    )
    assert metrics.most_received < 15_000
