"""Upper bounds on inner products with a group of vectors, based on its maximum norm and bounding cone.

See Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_SIZE = 128

# Relative tolerance added to bounds to absorb rounding error and avoid pruning ties.
BOUND_TOLERANCE = 1e-6

# Scores are compared at this many decimal places. Ties are broken by lowest id.
_DECIMALS = 10
_CELLS_PER_BATCH = 1 << 21


class Cones(NamedTuple):
    """Each group's bounding cone: a unit axis, the minimum cosine of a member with it, and the maximum norm."""

    axes: np.ndarray
    cosines: np.ndarray
    lengths: np.ndarray

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product of each vector with any member of each group."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        parallel = vectors @ self.axes.T
        orthogonal = np.sqrt(np.maximum(norms**2 - parallel**2, 0))
        sines = np.sqrt(np.maximum(1 - self.cosines**2, 0))
        max_projection = np.where(
            parallel >= norms * self.cosines,
            norms,
            parallel * self.cosines + orthogonal * sines,
        )
        return (np.maximum(max_projection, 0) + BOUND_TOLERANCE * norms) * self.lengths

    def most_promising(self, vectors: np.ndarray) -> np.ndarray:
        """Return a mask selecting, for each vector, the group whose axis scaled by its maximum norm scores highest."""
        return (vectors @ self.axes.T * self.lengths).argmax(axis=1)[
            :, None
        ] == np.arange(len(self.axes))


class ConeIndex:
    """Index of one task's ``match_id, factors`` candidates, tiered by descending norm and clustered into cones."""

    def __init__(self, candidates: pa.Table) -> None:
        candidates = candidates.sort_by("match_id")
        self.n_scored = 0
        self._ids = candidates["match_id"].combine_chunks()
        self._vectors = as_matrix(candidates["factors"])
        self._groups, cones = [], []
        self._group_of, self._place_of = np.zeros((2, len(candidates)), np.int64)
        norms = np.linalg.norm(self._vectors, axis=1)
        for tier in filter(
            len,
            np.split(
                np.argsort(-norms, kind="stable"), GROUP_SIZE * 4 ** np.arange(12)
            ),
        ):
            axes = normalize_vectors(self._vectors[tier[::GROUP_SIZE]])
            assignments, cosines = nearest_axes(self._vectors[tier], axes)
            for axis_idx, size in zip(*np.unique(assignments, return_counts=True)):
                for members in np.array_split(
                    np.flatnonzero(assignments == axis_idx),
                    math.ceil(size / (2 * GROUP_SIZE)),
                ):
                    group = tier[members]
                    self._group_of[group], self._place_of[group] = len(
                        self._groups
                    ), np.arange(len(group))
                    self._groups.append(group)
                    cones.append(
                        (axes[axis_idx], cosines[members].min(), norms[group[0]])
                    )
        self._cones = Cones(*map(np.array, zip(*cones))) if cones else None

    def search(self, queries: pa.Table, k: int) -> pa.Table:
        """Return ``owner_id, rank, match_id, score`` for each query's top ``k`` matches, excluding its ``skips``."""
        top_k = np.full((len(queries), k), np.inf, complex)
        if self._groups:
            for rows in row_slices(
                len(queries), max(len(self._groups), 2 * GROUP_SIZE)
            ):
                self._improve(top_k[rows], queries[rows])
        query_idx = np.nonzero(top_k.real < np.inf)[0]
        match_idx = top_k.imag[top_k.real < np.inf].astype(np.int64)
        # Rescore the matches pairwise so a pair's score is bit-identical whichever side is the query.
        score = (
            as_matrix(queries["factors"])[query_idx] * self._vectors[match_idx]
        ).sum(axis=1)
        order = np.lexsort((match_idx, -score, query_idx))
        rank = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        ).astype(np.int32)
        columns = [
            queries["owner_id"].take(query_idx),
            rank,
            self._ids.take(match_idx[order]),
            score[order],
        ]
        return pa.table(columns, ["owner_id", "rank", "match_id", "score"])

    def _improve(self, top_k: np.ndarray, queries: pa.Table) -> None:
        """Update ``top_k`` in place with ``-score + 1j * candidate`` keys, as complex values sort lexicographically."""
        vectors = as_matrix(queries["factors"])
        k = top_k.shape[1]
        bounds = self._cones.bounds(vectors)
        first_pass = self._cones.most_promising(vectors)
        skip_query_idx, skip_match_idx = self._skipped_cells(queries)
        for pass_mask in (first_pass, ~first_pass):
            for group_idx in np.flatnonzero(
                (pass_mask & (bounds >= -top_k[:, -1:].real)).any(axis=0)
            ):
                group = self._groups[group_idx]
                is_active = pass_mask[:, group_idx] & (
                    bounds[:, group_idx] >= -top_k[:, -1].real
                )
                keys = 1j * group - (vectors[is_active] @ self._vectors[group].T).round(
                    _DECIMALS
                )
                skip_mask = is_active[skip_query_idx] & (
                    self._group_of[skip_match_idx] == group_idx
                )
                keys[
                    (np.cumsum(is_active) - 1)[skip_query_idx[skip_mask]],
                    self._place_of[skip_match_idx[skip_mask]],
                ] = np.inf
                top_k[is_active] = np.partition(
                    np.hstack([top_k[is_active], keys]), k - 1
                )[:, :k]
                self.n_scored += keys.size

    def _skipped_cells(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate row indices of each excluded pair."""
        if "skips" not in queries.column_names:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        skips = queries["skips"].combine_chunks()
        return (
            pc.list_parent_indices(skips).to_numpy(),
            pc.index_in(pc.list_flatten(skips), self._ids).to_numpy(),
        )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length numeric lists into a float64 matrix."""
    return (
        pc.list_flatten(lists)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(lists), -1 if len(lists) else 1)
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Zero vectors are unchanged."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def nearest_axes(
    vectors: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's most similar axis and their cosine similarity."""
    unit_vectors = normalize_vectors(vectors)
    nearest = np.zeros(len(vectors), np.int64)
    for rows in row_slices(len(vectors), len(axes)):
        nearest[rows] = (unit_vectors[rows] @ axes.T).argmax(axis=1)
    return nearest, np.where(
        unit_vectors.any(axis=1), (unit_vectors * axes[nearest]).sum(axis=1), 1.0
    )


def row_slices(n_rows: int, n_columns: int) -> list[slice]:
    """Return row slices that split a matrix into batches with a bounded number of cells."""
    step = max(1, _CELLS_PER_BATCH // n_columns)
    return [slice(start, start + step) for start in range(0, n_rows, step)]
