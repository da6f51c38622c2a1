"""Tests for embedding near-duplicate detection, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from platewise.llm.embedding_dedup import (
    CollisionSearchParams,
    count_collisions,
    find_embedding_duplicates,
)
from platewise.llm.queries import duplicate_embeddings
from tests.llm.corpus import build_expected_clusters, read_rows
from tests.support import assert_same_rows, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(vectors):
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def cluster_brute_force(vectors):
    """Cluster the rows of a matrix by all-pairs cosine similarity."""
    return build_expected_clusters(
        range(len(vectors)),
        np.argwhere(
            np.triu(normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9, 1)
        ).tolist(),
    )


def test_count_collisions_counts_projections_within_window():
    rng = np.random.default_rng(1)
    queries = rng.integers(0, 9, (7, 30)).astype(float)
    points = rng.integers(0, 9, (7, 131)).astype(float)
    expected = (np.abs(queries[:, :, None] - points[:, None, :]) <= 2).sum(axis=0)
    assert (count_collisions(queries, points, 2) == expected).all()


def test_collision_threshold_prunes_nearly_all_unrelated_pairs():
    rng = np.random.default_rng(2)
    params = CollisionSearchParams.calibrated(0.9, 0.999, 40, n_cells=1)
    projections = (
        rng.normal(size=(40, 64)) @ normalize_rows(rng.normal(size=(600, 64))).T
    )
    assert (
        count_collisions(projections[:, :300], projections[:, 300:], params.half_width)
        >= params.min_collisions
    ).mean() < 0.001


@pytest.mark.usefixtures("no_broadcast")
def test_chains_duplicates_and_multi_tile_cluster_match_brute_force(table):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(150, 24)))
    near_duplicates = rotate_to_cosine(rng, base_vectors[:40], 0.93)
    dense_cluster = rotate_to_cosine(rng, np.tile(base_vectors[-1], (150, 1)), 0.95)
    chained = rotate_to_cosine(rng, near_duplicates, 0.93)
    below_threshold = rotate_to_cosine(rng, base_vectors[40:70], 0.8999)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                7 * near_duplicates,
                chained,
                below_threshold,
                dense_cluster,
                dense_cluster[:20],
                base_vectors[:5],
            ]
        )
    )
    result = find_embedding_duplicates(
        table(enumerate(vectors.tolist()), VECTORS_SCHEMA),
        recall=1 - 1e-7,
        cell_size=24,
    )
    assert_same_rows(result, cluster_brute_force(vectors))


def test_two_cores_with_duplicates_and_border_points_match_brute_force(table):
    rng = np.random.default_rng(5)
    center = normalize_rows(rng.normal(size=(1, 24)))
    core_points = rotate_to_cosine(
        rng,
        np.repeat(
            np.vstack([center, rotate_to_cosine(rng, center, 0.905)]), 350, axis=0
        ),
        0.995,
    )
    border_points = [
        rotate_to_cosine(rng, center, cosine) for cosine in np.linspace(0.85, 0.985, 40)
    ]
    vectors = rng.permutation(
        np.vstack(
            [core_points, core_points[::9], *border_points, rng.normal(size=(100, 24))]
        )
    )
    result = find_embedding_duplicates(
        table(enumerate(vectors.tolist()), VECTORS_SCHEMA),
        recall=1 - 1e-7,
        cell_size=16,
    )
    assert_same_rows(result, cluster_brute_force(vectors))


def test_meets_target_recall_at_similarity_threshold(table):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(2_000, 64)))
    vectors = np.vstack([base_vectors, rotate_to_cosine(rng, base_vectors, 0.9001)])
    result = find_embedding_duplicates(
        table(enumerate(vectors.tolist()), VECTORS_SCHEMA), recall=0.95, cell_size=256
    )
    assert result.filter("NOT kept").count() >= 0.94 * len(base_vectors)


def test_invalid_vectors_are_never_matched(table, with_clashes):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    edge_cases = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    vectors = with_clashes(
        table(
            [*enumerate(invalid_vectors), *edge_cases, (None, [1.0, 1.0])],
            VECTORS_SCHEMA,
        )
    )
    expected = build_expected_clusters(
        [*range(len(invalid_vectors)), 20, 21, 22], [(20, 21)]
    )
    assert_same_rows(
        find_embedding_duplicates(vectors), [*expected, (None, 0, None, True)]
    )


def test_empty_input_returns_no_rows(table):
    assert rows(find_embedding_duplicates(table([], VECTORS_SCHEMA))) == []


def test_report_matches_brute_force(spark, small_dir):
    embedding_rows = sorted(
        read_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = cluster_brute_force(
        np.array([row["embedding"] for row in embedding_rows])
    )
    assert_same_rows(duplicate_embeddings(spark, small_dir), expected)
