"""Detection of cores: cliques of near-duplicates that need no pairwise comparison.

Jaccard distance and angular distance satisfy the triangle inequality, so any two items within half the distance
threshold of the same pivot are linked. One comparison per item establishes all links within a core, which makes
the cost of a large group of near-duplicates linear rather than quadratic in its size.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    mode,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from platewise.llm.links import LinkFinder
from platewise.llm.tiles import map_tiles
from platewise.operators.joins import balanced_join
from platewise.storage import materialize, scratch_scope

# Similarity to the pivot must exceed the triangle inequality bound by this margin, to absorb rounding error.
SAFETY_MARGIN = 1e-9

# Groups with more blocks count as large. Up to this size, comparing tiles is cheaper than another pass over the items.
LARGE_GROUP_BLOCKS = 8


def find_cores(
    entries: DataFrame,
    crowds: DataFrame,
    contents: Callable[[DataFrame], DataFrame],
    within_half: LinkFinder,
) -> DataFrame:
    """Find cores among the items of large groups. ``crowds`` lists each large ``group`` with its ``count``.

    ``entries`` has one row per ``id`` and ``group``, with the item's ``weight``: the fraction of one task's
    block that it occupies. ``contents`` maps a DataFrame of ids to rows with ``id``, ``copies`` and the columns
    that ``within_half`` needs to check whether two items are within half the distance threshold.

    Returns each member's ``id``, ``n_links`` (the total copies of the other members) and ``core`` (the smallest
    member id). A poor pivot can make a core smaller, but never incorrect.
    """
    if not crowds.count():
        return entries.selectExpr("id", "id AS n_links", "id AS core").limit(0)
    with scratch_scope(entries.sparkSession) as materialize_result:
        assignments = materialize(_choose_pivots(entries, crowds))
        members = materialize(
            _filter_near_pivots(
                assignments, contents(assignments.select("id")), within_half
            )
        )
        cores = members.groupBy("pivot").agg(count("*"), F.sum("copies"), F.min("id"))
        cores = materialize(
            cores.toDF("pivot", "count", "all_copies", "core").filter(col("count") > 1)
        )
        n_links = (col("all_copies") - col("copies")).alias("n_links")
        return materialize_result(
            balanced_join(members, cores, "pivot", key_counts=cores).select(
                "id", n_links, "core"
            )
        )


def with_core(items: DataFrame, cores: DataFrame) -> DataFrame:
    """Add a ``core`` column, which is null for items that are not in a core."""
    return items.join(cores.select("id", "core").hint("shuffle_hash"), "id", "left")


def _choose_pivots(entries: DataFrame, crowds: DataFrame) -> DataFrame:
    """Assign a pivot to each item in a large group, returning ``id``, ``weight`` and ``pivot``.

    Each group's candidate pivot is the member whose large groups have the greatest total size. Each item is
    assigned the most frequent candidate among its groups.
    """
    grouped_by_item = balanced_join(
        entries, crowds, "group", key_counts=crowds
    ).groupBy("id", "weight")
    items = materialize(
        grouped_by_item.agg(
            F.sum("count").alias("company"), collect_list("group").alias("groups")
        )
    )
    entries = items.select("id", "weight", "company", explode("groups").alias("group"))
    representative_id = min_by("id", struct(-col("company"), "id"))
    group_pivots = materialize(
        entries.groupBy("group").agg(representative_id.alias("pivot"))
    )
    votes = balanced_join(entries, group_pivots, "group", key_counts=crowds)
    return votes.groupBy("id", "weight").agg(
        mode("pivot", deterministic=True).alias("pivot")
    )


def _filter_near_pivots(
    assignments: DataFrame, contents: DataFrame, within_half: LinkFinder
) -> DataFrame:
    """Replicate each pivot to every block of its assigned items, and return ``id, copies, pivot`` for those near it."""

    def compare_to_pivot(
        tiles: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        is_near = np.zeros(len(tiles), bool)
        for start, stop in itertools.pairwise(offsets):
            if stop - start > 1:
                is_near[start + 1 : stop] = within_half(
                    tiles[start:stop], np.arange(1), np.arange(1, stop - start)
                )[0]
        yield tiles.select(["id", "copies", "group"]).filter(is_near)

    pivot_sizes = assignments.groupBy("pivot").agg(
        count("*").alias("count"), ceil(F.sum("weight")).alias("n_blocks")
    )
    pivot_sizes = materialize(pivot_sizes)
    item_blocks = balanced_join(
        assignments, pivot_sizes, "pivot", key_counts=pivot_sizes
    )
    item_blocks = item_blocks.select(
        "id", "pivot", pmod(xxhash64("id"), "n_blocks"), lit(True)
    )
    block_index = explode(sequence(lit(0).cast("long"), col("n_blocks") - 1))
    pivot_blocks = pivot_sizes.select("pivot", "pivot", block_index, lit(False))
    tile_keys = item_blocks.union(pivot_blocks).toDF("id", "group", "low", "follows")
    tiles = contents.join(tile_keys.hint("shuffle_hash"), "id").withColumn(
        "high", col("low")
    )
    return map_tiles(
        tiles, "follows", compare_to_pivot, "id long, copies long, group long"
    ).toDF("id", "copies", "pivot")
