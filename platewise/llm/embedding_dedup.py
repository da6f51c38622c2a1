"""Near-duplicate detection for embeddings, using collision counting on sorted random projections.

Two vectors collide on a projection if one lies in a window centred on the other (Huang et al., "Query-Aware
Locality-Sensitive Hashing", 2015). Similar vectors collide on most projections, so cosine similarity is
computed only for pairs that reach a collision count calibrated to the target recall.

Even unrelated vectors collide on a third of the projections, so counting over the whole dataset would be
quadratic. Vectors are therefore partitioned into cells (LSH buckets) of roughly equal size by the sign bits
of additional projections, using as many hash tables as the target recall requires. In an oversized cell,
near-identical vectors are compared with a single pivot only (see ``cores``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    when,
    xxhash64,
)

from platewise.llm.cores import LARGE_GROUP_BLOCKS, SAFETY_MARGIN, find_cores, with_core
from platewise.llm.links import (
    collapse_exact_duplicates,
    assign_clusters,
    find_tile_links,
)
from platewise.llm.tiles import assign_tiles
from platewise.operators.joins import balanced_join
from platewise.storage import materialize, scratch_scope

# Half-width of the collision window, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_DEVIATIONS = 1.6

# Cell key layout, from high to low bits: vector dimension, hash table index, sign bits.
_SIGN_BITS = 32
_PARTITION_BITS = 12


@dataclass(frozen=True)
class CollisionSearchParams:
    """LSH parameters that find a pair at the similarity threshold with a given probability.

    ``n_dealings`` is the number of hash tables, and ``n_signs`` is the number of sign bits per table.
    """

    threshold: float
    n_projections: int
    half_width: float
    min_collisions: int
    n_signs: int
    n_dealings: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        threshold: float,
        recall: float,
        n_projections: int,
        n_cells: float,
        seed: int = 0,
    ) -> CollisionSearchParams:
        """Derive the parameters for a target recall.

        The false negative budget is split equally between pairs with too few collisions and pairs that never
        share a cell.
        """
        if not (0 < threshold < 1 and 0 < recall < 1 and 0 < n_projections < 256):
            raise ValueError(
                "Threshold and recall must lie between 0 and 1, and the projections between 0 and 256."
            )
        miss_rate = (1 - recall) / 2
        p_collision = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        counts = range(n_projections + 1)
        pmf = [
            math.comb(n_projections, n)
            * p_collision**n
            * (1 - p_collision) ** (n_projections - n)
            for n in counts
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), miss_rate, "right"))

        def count_required_tables(n_signs: int) -> int:
            p_same_cell = (1 - math.acos(threshold) / math.pi) ** n_signs
            return (
                math.ceil(math.log(miss_rate) / math.log1p(-p_same_cell))
                if n_signs
                else 1
            )

        n_signs = min(math.ceil(math.log2(max(n_cells, 1))), _SIGN_BITS)
        while count_required_tables(n_signs) > 1 << _PARTITION_BITS:
            n_signs -= 1
        half_width = _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold)
        return cls(
            threshold,
            n_projections,
            half_width,
            min_collisions,
            n_signs,
            count_required_tables(n_signs),
            seed,
        )

    def cell_keys(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's cell key in every hash table. Vectors of different dimensions never share a cell."""
        dims = pc.list_value_length(vectors).to_numpy().astype(np.int64)
        keys = (
            dims[:, None] << _PARTITION_BITS | np.arange(self.n_dealings)
        ) << _SIGN_BITS
        for dim in np.unique(dims):
            keys[dims == dim] |= self._signs(
                _to_scaled_matrix(vectors.filter(dims == dim)), self.n_dealings
            )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1, dtype=np.int32) * self.n_dealings, keys.ravel()
        )

    def find_links(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs in a tile that reach both the collision count and the cosine threshold.

        Pairs that already shared a cell in an earlier hash table are excluded.
        """
        vectors = _to_scaled_matrix(tile["vector"])
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        projected = (
            self._directions(vectors.shape[1], self.n_projections, purpose=0)
            @ (vectors / norms[:, None]).T
        )
        links = (
            count_collisions(projected[:, left], projected[:, right], self.half_width)
            >= self.min_collisions
        )
        links &= left[:, None] != right

        rows = np.flatnonzero(links.any(axis=1))
        columns = np.flatnonzero(links.any(axis=0))
        left, right = left[rows], right[columns]
        verified = _cosine_similarities(vectors[left], vectors[right]) >= self.threshold
        table_idx = (tile["group"][0].as_py() >> _SIGN_BITS) % (1 << _PARTITION_BITS)
        for left_signs, right_signs in zip(
            self._signs(vectors[left], table_idx).T,
            self._signs(vectors[right], table_idx).T,
        ):
            verified &= left_signs[:, None] != right_signs
        links[np.ix_(rows, columns)] &= verified
        return links

    def within_half(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs in a tile whose angular distance is at most half the threshold angle."""
        vectors = _to_scaled_matrix(tile["vector"])
        return (
            _cosine_similarities(vectors[left], vectors[right])
            >= math.cos(math.acos(self.threshold) / 2) + SAFETY_MARGIN
        )

    def _signs(self, vectors: np.ndarray, n_tables: int) -> np.ndarray:
        """Return each vector's sign bits for the first ``n_tables`` hash tables, packed into one integer per table."""
        is_positive = (
            vectors
            @ self._directions(vectors.shape[1], n_tables * self.n_signs, purpose=1).T
            > 0
        )
        return is_positive.reshape(len(vectors), n_tables, self.n_signs) @ (
            1 << np.arange(self.n_signs)
        )

    def _directions(self, dim: int, n_directions: int, purpose: int) -> np.ndarray:
        return np.random.RandomState([self.seed, purpose]).standard_normal(
            (n_directions, dim)
        )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.999,
    n_projections: int = 40,
    cell_size: int = 1024,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link and cluster vectors whose cosine similarity, in double precision, is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. Identical vectors are always linked, and pairs below the threshold never are.

    Returns one row per integer id with ``n_links``, the number of other vectors directly linked to it;
    ``component_id``, the smallest id in its connected component; and ``kept``, true for that smallest id.

    A vector has no links if it or its id is null, if it is empty or all zeros, or if any element is null or
    not finite. Vectors of different dimensions are never linked. Rows that share an id count as one vector.
    """
    vector = col(vector_col)
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    digest = array(xxhash64(vector), xxhash64(lit(1), vector))
    digest = when(is_finite & exists(vector, lambda x: x != 0), digest)
    hashed_df = vectors.select(
        col(id_col).cast("long").alias("id"),
        digest.alias("digest"),
        vector.alias("vector"),
    )
    with scratch_scope(vectors.sparkSession) as persist_result:
        deduped = collapse_exact_duplicates(hashed_df)
        n_cells = deduped.originals.count() / cell_size
        params = CollisionSearchParams.calibrated(
            threshold, recall, n_projections, n_cells, seed
        )

        @arrow_udf("array<long>")
        def cell_keys(column: pa.Array) -> pa.Array:
            return params.cell_keys(column)

        keyed_df = materialize(
            deduped.originals.select(
                "id", "copies", "vector", cell_keys("vector").alias("cells")
            )
        )
        block_size = 2 * cell_size
        exploded_cells = explode("cells").alias("group")
        entries_df = keyed_df.select(
            "id", lit(1 / block_size).alias("weight"), exploded_cells
        )
        cell_sizes_df = materialize(
            entries_df.groupBy("group").count().filter(col("count") > block_size)
        )
        large_cells_df = cell_sizes_df.filter(
            col("count") > LARGE_GROUP_BLOCKS * block_size
        )
        cores = find_cores(
            entries_df,
            large_cells_df,
            lambda _: keyed_df.drop("cells"),
            params.within_half,
        )

        exploded_df = with_core(keyed_df, cores).select(
            "id", "copies", "core", "vector", exploded_cells
        )
        tiles_df = assign_tiles(
            balanced_join(
                exploded_df, cell_sizes_df, "group", "left", key_counts=cell_sizes_df
            ),
            block_size,
        )
        clusters_df = assign_clusters(
            deduped, cores, find_tile_links(tiles_df, params.find_links)
        )
        return persist_result(
            clusters_df.toDF(id_col, "n_links", "component_id", "kept")
        )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_width: float
) -> np.ndarray:
    """For each query-point pair, count the projections on which they are at most ``half_width`` apart.

    Both inputs have one row per projection. Once the points are sorted, each window is the difference of two
    prefixes, which are stored as bitsets.
    """
    n_points = points.shape[1]
    point_masks = np.packbits(
        np.eye(n_points, 64 * math.ceil(n_points / 64), dtype=bool), axis=1
    ).view(np.uint64)
    prefixes = np.zeros((n_points + 1, point_masks.shape[1]), np.uint64)
    counts = np.zeros((queries.shape[1], n_points), np.uint8)
    for centres, sorted_points, order in zip(
        queries, np.sort(points), np.argsort(points)
    ):
        np.bitwise_or.accumulate(point_masks[order], axis=0, out=prefixes[1:])
        start = np.searchsorted(sorted_points, centres - half_width)
        end = np.searchsorted(sorted_points, centres + half_width, "right")
        counts += np.unpackbits(
            (prefixes[end] ^ prefixes[start]).view(np.uint8), axis=1, count=n_points
        )
    return counts


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a matrix, scaling each by a power of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
