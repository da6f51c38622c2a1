"""Top-k maximum inner product search: find each owner's best candidates without scoring every pair.

A score never exceeds the product of the two vectors' norms (Teflioudi et al., 2015), so the highest-norm
candidates (the head) are broadcast, which resolves most owners. The remaining candidates (the tail) are
partitioned into blocks by direction and norm. Each unresolved owner searches its most promising block first,
then only the blocks whose upper bound still exceeds its k-th best score.

Owners (the query vectors) have columns ``owner_id, factors`` and candidates ``match_id, factors``. Ids are strings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from platewise.functions.values import array_literal
from platewise.operators.cones import (
    BOUND_TOLERANCE,
    ConeIndex,
    Cones,
    as_matrix,
    normalize_vectors,
    nearest_axes,
    row_slices,
)
from platewise.operators.joins import balanced_join, fits_broadcast
from platewise.operators.ranking import assign_dense_ids, top_k_per_group
from platewise.storage import materialize

BLOCK_SIZE = 8_192
DEFAULT_RECALL = 0.99
NUM_PROBES = 1_000

_BLOCKS_PER_CONE = 2
_MAX_CONES = 16_384
_MAX_SHORTLISTED = 500_000
_MATCHES_SCHEMA = "owner_id string, rank int, match_id string, score double"


def dot_product(left: str, right: str, rank: int) -> Column:
    """Compute the dot product of two array columns of length ``rank``, in double precision."""
    return expr(
        " + ".join(f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in range(rank))
    )


def find_top_matches(
    owners: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each owner's exact top ``k`` candidates as ``owner_id, rank, match_id, score``. Ties are broken by id.

    ``exclude`` lists ``owner_id, match_id`` pairs to remove before selecting the top ``k``.
    """
    owners = owners.select("owner_id", "factors")
    candidates = candidates.select("match_id", "factors")
    if fits_broadcast(candidates):
        return _search_broadcast_candidates(owners, candidates, k, exclude)

    # A zero-norm owner ties on every candidate, so the head must also include the lowest ids.
    by_norm = candidates.orderBy(_factor_norm().desc(), "match_id")
    by_id = candidates.orderBy("match_id")
    head = materialize(
        by_norm.limit(block_size).union(by_id.limit(max(k, block_size // 8))).distinct()
    )
    matches = materialize(_search_broadcast_candidates(owners, head, k, exclude))
    tail = candidates.join(broadcast(head.select("match_id")), "match_id", "left_anti")
    max_tail_norm = tail.agg(F.max(_factor_norm())).first()[0]
    if max_tail_norm is None:
        return matches

    required_norm = when(col("floor") == -math.inf, -1.0).otherwise(
        try_divide("floor", _factor_norm() * (1 + BOUND_TOLERANCE))
    )
    unresolved = materialize(
        _with_score_threshold(owners, matches, k).filter(required_norm < max_tail_norm)
    )
    min_required_norm = unresolved.agg(F.min(required_norm)).first()[0]
    if min_required_norm is None:
        return matches

    blocks, cones = _assign_blocks(
        tail.filter(_factor_norm() > min_required_norm), block_size
    )
    unresolved = unresolved.drop("floor")
    exclusions = None
    if exclude is not None:
        exclusions = balanced_join(
            exclude, unresolved.select("owner_id"), "owner_id", "left_semi"
        )
        exclusions = materialize(
            balanced_join(exclusions, blocks.select("match_id", "block"), "match_id")
        )
    refined = matches.join(unresolved, "owner_id", "left_semi")
    for is_first_pass in (True, False):
        routed_owners = _route_owners_to_blocks(
            _with_score_threshold(unresolved, refined, k), cones, is_first_pass
        )
        block_matches = _search_blocks(
            materialize(
                _with_exclusions(routed_owners, exclusions, ["owner_id", "block"])
            ),
            blocks,
            k,
            block_size,
        )
        refined = materialize(
            top_k_per_group(
                refined.union(block_matches),
                ["owner_id"],
                k,
                [desc("score"), "match_id"],
            )
        )
    return matches.join(unresolved, "owner_id", "left_anti").unionByName(refined)


def find_approx_top_matches(
    owners: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = DEFAULT_RECALL,
    n_anchors: int = 128,
) -> DataFrame:
    """Return each owner's approximate top ``k`` candidates, targeting an overall recall of about ``recall``.

    An owner's ranking depends only on the direction of its factors. Exact shortlists are computed for a sample
    of owners (the anchors), and every owner is scored against the shortlist of its nearest anchor by cosine
    similarity. The anchor count and shortlist size are doubled until a separate sample of ``NUM_PROBES`` owners
    with known exact results reaches the target recall. Falls back to exact search if the shortlists become too
    large to broadcast first.
    """
    owners = owners.select("owner_id", "factors")
    owner_hash = xxhash64("owner_id")
    probes = materialize(
        owners.orderBy(owner_hash.desc(), "owner_id").limit(NUM_PROBES)
    )
    exact_matches = find_top_matches(probes, candidates, k).toArrow()
    probe_rows = probes.toArrow()
    thresholds = exact_matches.group_by("owner_id").aggregate([("score", "min")])
    shortlist_size = 8 * k
    while len(exact_matches) and n_anchors * shortlist_size <= _MAX_SHORTLISTED:
        anchors = materialize(owners.orderBy(owner_hash, "owner_id").limit(n_anchors))
        shortlists = find_top_matches(anchors, candidates, shortlist_size).join(
            candidates.select("match_id", "factors"), "match_id"
        )
        search = _make_shortlist_search(anchors.toArrow(), shortlists.toArrow(), k)
        hits = (
            search(probe_rows)
            .join(thresholds, "owner_id")
            .filter(pc.field("score") >= pc.field("score_min"))
        )
        if len(hits) >= recall * len(exact_matches):
            return _map_arrow_batches(owners, search)
        n_anchors = 2 * n_anchors
        shortlist_size = 2 * shortlist_size
    return find_top_matches(owners, candidates, k)


def _factor_norm() -> Column:
    return sqrt(
        aggregate("factors", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _map_arrow_batches(
    owners: DataFrame, search: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search(pa.table(batch)).combine_chunks().to_batches()

    return owners.mapInArrow(search_batches, _MATCHES_SCHEMA)


def _search_broadcast_candidates(
    owners: DataFrame, candidates: DataFrame, k: int, exclude: DataFrame | None
) -> DataFrame:
    """Search the candidates by broadcasting them to every task. The caller must check or limit their size."""
    index = ConeIndex(candidates.toArrow())
    exclusions = (
        None
        if exclude is None
        else exclude.join(
            broadcast(candidates.select("match_id")), "match_id", "left_semi"
        )
    )
    return _map_arrow_batches(
        _with_exclusions(owners, exclusions, ["owner_id"]),
        lambda rows: index.search(rows, k),
    )


def _make_shortlist_search(
    anchors: pa.Table, shortlists: pa.Table, k: int
) -> Callable[[pa.Table], pa.Table]:
    axes = normalize_vectors(as_matrix(anchors["factors"]))
    indexes = [
        ConeIndex(shortlists.filter(pc.equal(shortlists["owner_id"], anchor_id)))
        for anchor_id in anchors["owner_id"]
    ]

    def search(owners: pa.Table) -> pa.Table:
        nearest, _ = nearest_axes(as_matrix(owners["factors"]), axes)
        return pa.concat_tables(
            indexes[i].search(owners.filter(nearest == i), k)
            for i in np.unique(nearest)
        )

    return search


def _with_exclusions(
    owners: DataFrame, exclusions: DataFrame | None, join_keys: list[str]
) -> DataFrame:
    """Add ``skips``, each owner's excluded candidates. Scoping them to the head or one block bounds the array size."""
    if exclusions is None:
        return owners
    return owners.join(
        exclusions.groupBy(*join_keys).agg(collect_set("match_id").alias("skips")),
        join_keys,
        "left",
    )


def _with_score_threshold(owners: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, the minimum score a candidate needs to enter the owner's top ``k``."""
    kth_scores = matches.filter(col("rank") == k).select(
        "owner_id", col("score").alias("floor")
    )
    return owners.join(kth_scores, "owner_id", "left").fillna(-math.inf, ["floor"])


def _assign_blocks(tail: DataFrame, block_size: int) -> tuple[DataFrame, Cones]:
    """Assign each candidate to a ``block`` of similar direction and norm, and compute each block's bounding cone."""
    n_axes = min(math.ceil(tail.count() / (_BLOCKS_PER_CONE * block_size)), _MAX_CONES)
    axes = normalize_vectors(
        as_matrix(
            tail.orderBy(xxhash64("match_id"), "match_id")
            .limit(n_axes)
            .toArrow()["factors"]
        )
    )

    @arrow_udf("axis long, cosine double")
    def assign_axis(factors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            nearest_axes(as_matrix(factors), axes), ["axis", "cosine"]
        )

    assigned = materialize(
        tail.withColumn("place", assign_axis("factors")).select(
            "match_id", "factors", "place.*"
        )
    )
    numbered = assign_dense_ids(
        assigned,
        ["axis", _factor_norm().desc(), "match_id"],
        "number",
        start=0,
        id_type="bigint",
    )
    blocks = numbered.withColumn(
        "block", (floor(col("number") / block_size) + col("axis")).cast("int")
    )
    block_stats = (
        blocks.groupBy("block", "axis")
        .agg(F.min("cosine"), F.max(_factor_norm()))
        .toArrow()
    )
    block_ids, axis_ids, min_cosines, max_norms = (
        column.to_numpy() for column in block_stats.columns
    )
    # Unused block ids keep a norm of 0, so they are never searched.
    cones = Cones(
        np.zeros((block_ids.max() + 1, axes.shape[1])),
        np.ones(block_ids.max() + 1),
        np.zeros(block_ids.max() + 1),
    )
    cones.axes[block_ids], cones.cosines[block_ids], cones.lengths[block_ids] = (
        axes[axis_ids],
        min_cosines,
        max_norms,
    )
    return blocks.select("block", "match_id", "factors"), cones


def _route_owners_to_blocks(
    owners: DataFrame, cones: Cones, is_first_pass: bool
) -> DataFrame:
    """Emit one row per owner and ``block`` to search, pruning blocks whose upper bound does not exceed ``floor``.

    The first pass considers only each owner's most promising block, and the second pass all the others.
    """

    @arrow_udf("array<int>")
    def select_blocks(factors: pa.Array, thresholds: pa.Array) -> pa.Array:
        vectors, block_ids = as_matrix(factors), []
        for rows in row_slices(len(vectors), len(cones.axes)):
            in_current_pass = cones.most_promising(vectors[rows]) == is_first_pass
            block_ids += map(
                np.flatnonzero,
                in_current_pass
                & (cones.bounds(vectors[rows]) > thresholds.to_numpy()[rows, None]),
            )
        return pa.array(block_ids, pa.list_(pa.int32()))

    return owners.select(
        "owner_id", "factors", explode(select_blocks("factors", "floor")).alias("block")
    )


def _search_blocks(
    routed_owners: DataFrame, blocks: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Search each block for its routed owners, salting hot blocks to about ``block_size`` owners per replica at most."""
    owner_counts = dict(routed_owners.groupBy("block").count().collect())
    replica_counts = [
        math.ceil(owner_counts.get(block, 0) / block_size)
        for block in range(max(owner_counts, default=0) + 1)
    ]
    n_replicas = get(array_literal(replica_counts, "int"), col("block"))
    owner_tiles = routed_owners.withColumn(
        "copy", pmod(F.hash("owner_id"), n_replicas)
    ).groupBy("block", "copy")
    match_tiles = blocks.withColumn(
        "copy", explode(when(n_replicas > 0, sequence(lit(0), n_replicas - 1)))
    )

    def search_tile(owner_rows: pa.Table, match_rows: pa.Table) -> pa.Table:
        return ConeIndex(match_rows).search(owner_rows, k)

    return owner_tiles.cogroup(match_tiles.groupBy("block", "copy")).applyInArrow(
        search_tile, _MATCHES_SCHEMA
    )
