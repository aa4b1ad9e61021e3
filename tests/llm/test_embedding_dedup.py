"""Tests for embedding deduplication against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chartmill.llm.cosine_tiles import UnionFind, find_similar_pairs, l2_normalize
from chartmill.llm.embedding_dedup import find_embedding_duplicates, fit_principal_axes
from chartmill.scratch import materialize
from tests.llm.corpora import brute_force_components, with_conflicting_columns
from tests.measuring import measure_task_metrics

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def make_embeddings_df(spark, rows: list[tuple]):
    ids, vectors, labels = zip(*rows)
    vectors = pa.array(vectors, pa.list_(pa.float64()))
    columns = {"vec_id": ids, "embedding": vectors, "label": labels}
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def brute_force_dedup(rows: list[tuple], use_labels: bool) -> Counter:
    def normalize(vector):
        if (
            not vector
            or None in vector
            or not np.isfinite(vector).all()
            or not any(vector)
        ):
            return None
        scaled = np.array(vector) / np.abs(vector).max()
        return scaled / np.linalg.norm(scaled)

    ids, vectors, labels = zip(*rows)
    normalized = list(map(normalize, vectors))

    def is_similar(a: int, b: int) -> bool:
        if use_labels and (labels[a] is None or labels[a] != labels[b]):
            return False
        if (
            normalized[a] is None
            or normalized[b] is None
            or len(normalized[a]) != len(normalized[b])
        ):
            return False
        return normalized[a] @ normalized[b] >= 0.93

    components = brute_force_components(ids, is_similar)
    return Counter(
        (key, n, min_id, key == min_id) for key, (n, min_id) in zip(ids, components)
    )


@pytest.mark.parametrize("label_column", ["label", None])
def test_matches_brute_force_across_many_tiles(spark, label_column):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(12, 10)) * np.linspace(2, 0.3, 10)
    vectors = (
        centroids[rng.integers(12, size=250)] + rng.normal(size=(250, 10)) / 2
    ).tolist()
    vectors += (
        [vectors[0]] * 30
        + INVALID_EMBEDDINGS * 2
        + [[1e300, 1e299], [1e-300, 1e-301], [3.0], [1.0]]
    )
    labels = [0, 0, 1, None] * 70 + [0] * 16
    rows = list(zip(range(len(vectors)), vectors, labels, strict=True))
    rows += [rows[1], (None, vectors[4], 0), (None, [1.0] * 10, 5)]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "vector", "kept"
    )
    result_df = find_embedding_duplicates(
        embeddings_df, label_column=label_column, block_vectors=16
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_dedup(
        rows, bool(label_column)
    )


def flatten_tile_pairs(tiles) -> list[tuple[int, int]]:
    return sorted(
        (min(pair), max(pair)) for left, right in tiles for pair in zip(left, right)
    )


def test_cosine_threshold_is_inclusive_under_any_rotation():
    vectors = np.array([[5.0, 0.0], [4.0, 3.0], [4.0, 3.000000001]])
    is_left = np.arange(3) == 0
    for angle in np.linspace(0, 3, 50):
        axes = np.array(
            [[np.cos(angle), -np.sin(angle)], [np.sin(angle), np.cos(angle)]]
        )
        assert flatten_tile_pairs(find_similar_pairs(vectors, is_left, axes, 0.8)) == [
            (0, 1)
        ]


@pytest.mark.parametrize("min_cosine", [-0.5, 0.5, 0.93, 0.99])
@pytest.mark.parametrize("length", [1, 3, 32])
def test_tiled_search_finds_each_similar_pair_once(length, min_cosine):
    rng = np.random.default_rng(length)
    centroids = rng.normal(size=(150, length))
    vectors = (
        centroids[rng.integers(150, size=400)] + rng.normal(size=(400, length)) / 5
    )
    axes = np.linalg.qr(rng.normal(size=(length, length)))[0]
    is_similar = np.triu(
        l2_normalize(vectors) @ l2_normalize(vectors).T >= min_cosine, 1
    )
    for is_left in (None, rng.random(400) < 0.3, np.ones(400, dtype=bool)):
        expected = (
            is_similar
            if is_left is None
            else is_similar & (is_left[:, None] != is_left)
        )
        actual = find_similar_pairs(vectors, is_left, axes, min_cosine, tile_vectors=64)
        assert flatten_tile_pairs(actual) == list(zip(*np.nonzero(expected)))


def test_union_find_merges_shuffled_chain_into_one_component():
    chain = np.random.default_rng(7).permutation(np.arange(1, 1000))
    union_find = UnionFind(1001)
    for edge_indices in np.array_split(np.random.default_rng(8).permutation(998), 7):
        union_find.unite(chain[edge_indices], chain[edge_indices + 1])
    assert union_find.least(np.arange(1001)).tolist() == [0, *[1] * 999, 1000]


def test_large_label_group_is_not_shuffled_once_per_tile(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n_vectors = 40_000
    vector = "transform(sequence(1, 64), n -> float(hash(id, n))) AS embedding"
    embeddings_df = materialize(
        spark.range(n_vectors).selectExpr("id AS vec_id", vector, "0 label")
    )
    metrics = measure_task_metrics(
        spark, tmp_path, lambda: find_embedding_duplicates(embeddings_df)
    )
    assert metrics.bytes_shuffled < 3 * n_vectors * 64 * 4


def test_principal_axes_are_ordered_by_descending_variance(spark):
    vectors = np.random.default_rng(5).normal(size=(500, 3)) * [1, 10, 3]
    axes = fit_principal_axes(
        spark.createDataFrame(pa.table({"vector": vectors.tolist()}))
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]
