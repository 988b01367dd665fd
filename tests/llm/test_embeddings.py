"""Tests for cover trees and semantic deduplication, checked against all-pairs cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from canopygrid.llm import cover_tree, embeddings, vector_tree
from canopygrid.llm.embeddings import near_duplicate_vectors
from canopygrid.llm.queries import near_duplicate_embeddings
from tests.compare import collect_sorted_rows
from tests.llm.corpus import components, table, with_conflicting_columns


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_df(spark, rows):
    schema = {"vec_id": "int64", "embedding": pa.list_(pa.float64()), "label": "int32"}
    return with_conflicting_columns(table(spark, rows, **schema))


def brute_force_semantic_dedup(rows, threshold: float = 0.93) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= threshold) & (
        labels[:, None] == labels
    )
    roots = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = dict(zip(ids.tolist(), adjacency.sum(axis=1) - 1))
    return sorted((i, degrees[i], roots[i], roots[i] == i) for i in roots)


def test_cover_tree_satisfies_nesting_covering_and_separation():
    points = l2_normalise(np.random.default_rng(0).normal(size=(700, 3)))
    tree = cover_tree.build_cover_tree(points, 0.93)
    for level in range(1, len(tree.centres) - 1):
        parents = tree.centres[level - 1]
        assigned = tree.centres[level]
        radius = 2 / 2**level
        assert np.array_equal(parents[assigned], parents) and np.array_equal(
            assigned[parents], parents
        )
        assert np.linalg.norm(points - points[assigned], axis=1).max() <= radius
        centres = np.unique(assigned)
        siblings = np.triu(parents[centres, None] == parents[centres], 1)
        assert (
            cover_tree.cosine_to_distance(points[centres] @ points[centres].T)[
                siblings
            ].min()
            > radius
        )


@pytest.mark.parametrize("dimensions", [2, 4, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.3, 0.93, 0.99999])
def test_close_pairs_matches_brute_force(dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=700)]
    noise = rng.normal(size=centres.shape) * rng.choice([0, 0.1, 1], (700, 1))
    points = l2_normalise(centres + noise)
    left_tree, right_tree = (
        cover_tree.build_cover_tree(subset, threshold)
        for subset in (points[:300], points[300:])
    )
    expected = left_tree.points @ right_tree.points.T >= threshold
    assert np.array_equal(
        cover_tree.close_pairs(left_tree, right_tree, threshold), expected
    )


@pytest.mark.parametrize(
    "session, leaf_size", [("spark", 2048), ("scattered_spark", 40)]
)
def test_handles_dense_clusters_and_edge_cases(request, session, leaf_size):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=6) + 0.05 * rng.normal(size=(150, 6))
    scaled_copies = np.outer(np.arange(1, 101), rng.normal(size=6))
    vectors = np.concatenate(
        [cluster, scaled_copies, rng.normal(size=(350, 6))]
    ).tolist()
    rows = [
        (n * 7 % 600 - 300, vector, int(n % 9 == 0)) for n, vector in enumerate(vectors)
    ]
    base_vector = vectors[0]
    malformed = [
        None,
        [],
        [0.0] * 6,
        base_vector[:5],
        *([x, *base_vector[1:]] for x in (None, np.nan, np.inf)),
    ]
    singleton_rows = [(1000 + n, vector, 0) for n, vector in enumerate(malformed)]
    singleton_rows += [(1100, base_vector, None), (1101, base_vector, None)]
    extreme_rows = [(2000, [1e300, 1e300], 0), (2001, [1e-300, 1e-300], 0)]
    input_rows = [
        *rows,
        *rows[:20],
        *singleton_rows,
        *extreme_rows,
        (None, base_vector, 0),
    ]
    result = near_duplicate_vectors(
        make_vector_df(request.getfixturevalue(session), input_rows),
        leaf_size=leaf_size,
    )
    assert collect_sorted_rows(result) == [
        *brute_force_semantic_dedup(rows),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in singleton_rows),
        *[(2000, 1, 2000, True), (2001, 1, 2000, False)],
    ]


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "close_pairs", None)
    vectors = 1 + 0.01 * np.random.default_rng(2).normal(size=(300, 16))
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    result = near_duplicate_vectors(make_vector_df(spark, rows), leaf_size=100)
    assert collect_sorted_rows(result) == [(n, 299, 0, n == 0) for n in range(300)]


@pytest.mark.parametrize("rack_bytes", [1, 4000])
def test_results_are_independent_of_rack_bytes(spark, monkeypatch, rack_bytes):
    monkeypatch.setattr(vector_tree, "RACK_BYTES", rack_bytes)
    vectors = np.random.default_rng(3).normal(size=(600, 6))
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    result = near_duplicate_vectors(make_vector_df(spark, rows), leaf_size=60)
    assert collect_sorted_rows(result) == brute_force_semantic_dedup(rows)


def test_matches_brute_force_on_sample_embeddings(spark, sample):
    columns = pq.read_table(sample / "embeddings.parquet").to_pydict()
    expected = brute_force_semantic_dedup(
        zip(columns["vec_id"], columns["embedding"], columns["label"])
    )
    assert collect_sorted_rows(near_duplicate_embeddings(spark, sample)) == expected


def test_empty_input(spark):
    assert near_duplicate_vectors(make_vector_df(spark, [])).count() == 0
