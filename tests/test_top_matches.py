"""Tests for the pruned top-k maximum inner product search, compared against brute force."""

import collections

import numpy as np
import pyarrow as pa
import pytest

from platewise.operators.cones import ConeIndex, normalize_vectors
from platewise.operators.top_matches import find_approx_top_matches, find_top_matches
from tests.support import rows


def factors(seed, n_rows, low=0.0):
    """Generate random vectors of varying direction and norm, including a zero vector and duplicates."""
    rng = np.random.default_rng(seed)
    matrix = rng.uniform(low, 1, (n_rows, 4)) ** 3 * rng.uniform(0.5, 2, (n_rows, 1))
    matrix[0], matrix[1:4] = 0, matrix[-1]
    return matrix.astype(np.float32).astype(np.float64)


@pytest.fixture(scope="module")
def vectors(table):
    """Return a factory that converts a matrix to a DataFrame of factors keyed by row index."""
    return lambda matrix, key_col: table(
        [(str(i), vector) for i, vector in enumerate(matrix.tolist())],
        f"{key_col} string, factors array<float>",
    )


def group_matches_by_owner(matches):
    """Group matches by owner as ``(match, score)`` in rank order, asserting that ranks are consecutive from 1."""
    matches_by_owner = collections.defaultdict(list)
    for owner, rank, match, score in sorted(rows(matches)):
        matches_by_owner[int(owner)].append((int(match), score))
        assert rank == len(matches_by_owner[int(owner)])
    return matches_by_owner


def assert_top_k_matches(matches, scores, k):
    """Assert that each owner's matches are distinct, correctly scored and the true top ``k``."""
    matches_by_owner = group_matches_by_owner(matches)
    for owner, owner_scores in enumerate(scores):
        actual_scores = dict(matches_by_owner[owner])
        top_k_scores = sorted(owner_scores[np.isfinite(owner_scores)], reverse=True)[:k]
        assert len(actual_scores) == len(matches_by_owner[owner])
        assert list(actual_scores.values()) == pytest.approx(top_k_scores)
        assert list(actual_scores.values()) == pytest.approx(
            [owner_scores[match] for match in actual_scores]
        )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("low", [0.0, -1.0], ids=["non-negative", "signed"])
def test_top_k_equals_brute_force(vectors, low):
    owners = factors(1, 120, low)
    candidates = factors(2, 700, low)
    matches = find_top_matches(
        vectors(owners, "owner_id"), vectors(candidates, "match_id"), k=5, block_size=40
    )
    assert_top_k_matches(matches, owners @ candidates.T, k=5)


@pytest.mark.usefixtures("either_join")
def test_exclusions_apply_before_top_k_selection(table, vectors):
    owners = factors(3, 60)
    candidates = factors(4, 600)
    exclusion_mask = np.random.default_rng(5).random((60, 600)) < 0.3
    exclusion_mask[7], exclusion_mask[8, 3:] = True, True
    pairs = [(str(owner), str(match)) for owner, match in np.argwhere(exclusion_mask)]
    exclude_df = table(
        [*pairs, *pairs[:50], ("9", "unknown"), ("unknown", "9")],
        "owner_id string, match_id string",
    )
    matches = find_top_matches(
        vectors(owners, "owner_id"),
        vectors(candidates, "match_id"),
        5,
        exclude_df,
        block_size=50,
    )
    assert_top_k_matches(
        matches, np.where(exclusion_mask, -np.inf, owners @ candidates.T), k=5
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("block_size", [4, 6, 50])
def test_returns_all_candidates_when_fewer_than_k(vectors, block_size):
    owners, candidates = factors(6, 9), factors(7, 6)
    matches = find_top_matches(
        vectors(owners, "owner_id"),
        vectors(candidates, "match_id"),
        k=10,
        block_size=block_size,
    )
    assert_top_k_matches(matches, owners @ candidates.T, k=10)


@pytest.mark.usefixtures("either_join")
def test_unit_norm_candidates_match_brute_force_with_ties_broken_by_id(vectors):
    owners = factors(10, 50)
    candidates = np.tile(normalize_vectors(factors(11, 300)).astype(np.float32), (3, 1))
    matches_by_owner = group_matches_by_owner(
        find_top_matches(
            vectors(owners, "owner_id"),
            vectors(candidates, "match_id"),
            k=5,
            block_size=30,
        )
    )
    for owner, vector in enumerate(owners):
        scores = (candidates * vector).sum(axis=1)
        assert [match for match, _ in matches_by_owner[owner]] == sorted(
            range(900), key=lambda i: (-scores[i], str(i))
        )[:5]


def test_fraction_of_pairs_scored_decreases_with_more_unit_norm_candidates():
    rng = np.random.default_rng(12)
    scored_fractions = []
    owners = pa.table(
        {
            "owner_id": list(map(str, range(200))),
            "factors": list(rng.random((200, 6)) ** 3),
        }
    )
    for n in (2_000, 20_000, 200_000):
        candidates = list(normalize_vectors(rng.random((n, 6)) ** 3))
        index = ConeIndex(
            pa.table({"match_id": list(map(str, range(n))), "factors": candidates})
        )
        index.search(owners, k=10)
        scored_fractions.append(index.n_scored / (200 * n))
    assert (
        scored_fractions[0] > 1.5 * scored_fractions[1] > 1.5**2 * scored_fractions[2]
    )


@pytest.mark.parametrize("recall", [0.96, 0.995])
def test_approximate_search_meets_target_recall(vectors, recall):
    owners = factors(8, 3_000)[1:]
    candidates = factors(9, 4_000)
    scores = owners @ candidates.T
    factor_dfs = vectors(owners, "owner_id"), vectors(candidates, "match_id")
    matches = find_approx_top_matches(*factor_dfs, 10, recall, n_anchors=20)
    matches_by_owner = group_matches_by_owner(matches)
    tenth_best = np.sort(scores)[:, -10]
    assert [len(matches_by_owner[owner]) for owner in range(len(owners))] == [10] * len(
        owners
    )
    assert all(
        score == pytest.approx(scores[owner, match])
        for owner in matches_by_owner
        for match, score in matches_by_owner[owner]
    )
    is_hit = [
        scores[owner, match] >= tenth_best[owner]
        for owner in matches_by_owner
        for match, _ in matches_by_owner[owner]
    ]
    assert np.mean(is_hit) > recall - 0.003
