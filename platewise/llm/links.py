"""Cluster near duplicates from similarity links without materializing a row per link."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from platewise.llm.tiles import get_core_ids, map_tiles
from platewise.operators.joins import balanced_join
from platewise.storage import materialize, scratch_scope

# Takes a tile and the row indices of its two blocks, and returns the adjacency matrix between the blocks.
LinkFinder = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


class ExactDuplicates(NamedTuple):
    """Result of exact deduplication.

    ``members`` maps every ``id`` to its content ``digest``. ``originals`` holds one representative item per
    digest, with the number of items sharing that digest in ``copies``.
    """

    members: DataFrame
    originals: DataFrame


def collapse_exact_duplicates(items: DataFrame) -> ExactDuplicates:
    """Deduplicate by ``digest``, keeping the item with the smallest ``id`` and its columns as the representative.

    Rows that share an id are treated as one item, using the row with the smallest digest. An item with a null
    id or digest has no representative, so it is never linked.
    """
    content_cols = [name for name in items.columns if name not in ("id", "digest")]
    digest = when(col("id").isNotNull(), col("digest")).alias("digest")
    item = min_by(struct(digest, *content_cols), "digest").alias("item")
    members = materialize(items.groupBy("id").agg(item).select("id", "item.*"))
    deduped = members.filter(col("digest").isNotNull()).groupBy("digest")
    deduped = deduped.agg(
        count("*").alias("copies"),
        min_by(struct("id", *content_cols), "id").alias("first"),
    )
    return ExactDuplicates(
        members.select("id", "digest"),
        materialize(deduped.select("digest", "copies", "first.*")),
    )


def find_tile_links(tiled_df: DataFrame, find_links: LinkFinder) -> DataFrame:
    """Find links between representatives, returning one row per representative and tile in which it has a link.

    ``n_links`` counts its neighbours in the tile, including their exact duplicates, and ``parent`` is the smallest
    id in its connected component within the tile. The ``(id, parent)`` edges preserve the connectivity of the
    links. Links within a ``core`` are already known and are excluded.
    """

    def aggregate_links(
        tiles: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        ids, copies, block, low, high = (
            tiles[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
        )
        n_links = np.zeros(len(ids), np.int64)
        parent = ids.copy()
        core = get_core_ids(tiles)
        for tile in itertools.starmap(slice, itertools.pairwise(offsets)):
            left = np.flatnonzero(block[tile] == low[tile])
            right = np.flatnonzero(block[tile] == high[tile])
            if not len(left) or not len(right):
                continue
            adjacency = find_links(tiles[tile], left, right) & (
                core[tile][left, None] != core[tile][right]
            )
            if low[tile.start] == high[tile.start]:
                adjacency = np.triu(adjacency, 1)
            src, dst = np.nonzero(adjacency)
            src, dst = left[src], right[dst]
            np.add.at(n_links[tile], src, copies[tile][dst])
            np.add.at(n_links[tile], dst, copies[tile][src])
            parent[tile] = ids[tile][
                _local_connected_components(src, dst, tile.stop - tile.start)
            ]
        yield pa.record_batch({"id": ids, "n_links": n_links, "parent": parent}).filter(
            n_links > 0
        )

    return map_tiles(
        tiled_df, "id", aggregate_links, "id long, n_links long, parent long"
    )


def assign_clusters(
    duplicates: ExactDuplicates, cores: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Return every ``id`` with its ``n_links``, ``class_id`` (the smallest id in its cluster) and ``kept`` flag.

    ``cores`` comes from ``find_cores``. ``tile_links`` comes from ``find_tile_links`` and must count each
    remaining pair of representatives in only one tile.
    """
    tile_links = materialize(tile_links).unionByName(
        cores.withColumnRenamed("core", "parent")
    )
    roots = connected_components(tile_links.select("id", "parent"))
    link_counts = (
        tile_links.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "id", "left")
    )
    n_links = coalesce("n_links", lit(0))
    clusters = duplicates.originals.select("id", "digest", "copies").join(
        link_counts, "id", "left"
    )
    clusters = clusters.select(
        "digest", (n_links + col("copies") - 1).alias("n_links"), coalesce("root", "id")
    )
    clusters = materialize(
        clusters.toDF("digest", "n_links", "class_id").filter(col("n_links") > 0)
    )
    digest_counts = duplicates.originals.select("digest", col("copies").alias("count"))
    # Replace null digests with a non-matching join key to avoid skew: null keys would all go to one task.
    members = duplicates.members.withColumn("digest", coalesce("digest", array("id")))
    class_id = coalesce("class_id", "id")
    return balanced_join(
        members, clusters, "digest", "left", key_counts=digest_counts
    ).select(
        "id",
        n_links.alias("n_links"),
        class_id.alias("class_id"),
        class_id.eqNullSafe(col("id")).alias("kept"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``id`` in an edge list to its ``root``, the smallest id in its connected component.

    Edges are directed from the larger id to the smaller. In each iteration, a node follows its smallest parent
    for two hops, then points itself and its other parents at the node reached (pointer jumping). Path lengths
    halve and the edge count never grows. Iteration stops when every component is a star.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("id"), least(*endpoint_cols).alias("parent")
    ).filter("id != parent")
    with scratch_scope(edges.sparkSession) as keep:
        while True:
            min_parents = edges.groupBy("id").agg(
                F.min("parent"), F.min("parent") != F.max("parent"), count("*")
            )
            min_parents = materialize(
                min_parents.toDF("id", "lowest", "forks", "count")
            )
            grandparents = min_parents.select(
                col("id").alias("lowest"), col("lowest").alias("below")
            )
            is_active = col("forks") | col("below").isNotNull()
            jumps = balanced_join(min_parents, grandparents, "lowest", "left")
            jumps = jumps.select(
                "id",
                "lowest",
                coalesce("below", "lowest").alias("root"),
                is_active.alias("moves"),
            )
            jumps = materialize(jumps)
            if not jumps.filter("moves").count():
                return keep(jumps.select("id", "root"))
            src = when(col("parent") == col("lowest"), col("id")).otherwise(
                col("parent")
            )
            edges = balanced_join(edges, jumps, "id", key_counts=min_parents)
            edges = materialize(
                edges.select(src.alias("id"), col("root").alias("parent")).distinct()
            )


def _local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between ``src`` and ``dst``."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root
