"""Tests for core detection and the tile pruning it enables, using one-dimensional points."""

import itertools
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import lit

from platewise.llm.cores import find_cores
from platewise.llm.tiles import assign_tiles
from tests.support import assert_same_rows, rows


def test_core_contains_points_near_most_representative_point(table):
    def is_within_half_threshold(tile, left, right):
        positions = tile["place"].to_numpy()
        return np.abs(positions[left, None] - positions[right]) <= 5

    points = table(
        [(point_id, 2, point_id) for point_id in range(60)],
        "id bigint, copies bigint, place bigint",
    )
    groups = {1: range(0, 21), 2: range(20, 41), 3: range(50, 54)}
    entries = [
        (point_id, 0.25, group)
        for group, point_ids in groups.items()
        for point_id in point_ids
    ]
    large_groups = table([(1, 21), (2, 21)], "group bigint, count bigint")
    cores = find_cores(
        table(entries, "id bigint, weight double, group bigint"),
        large_groups,
        lambda _: points,
        is_within_half_threshold,
    )
    assert_same_rows(cores, [(point_id, 20, 15) for point_id in range(15, 26)])


def test_tiles_cover_each_pair_once_except_within_largest_core(table):
    core_by_id = {
        point_id: 0 if point_id < 40 else 40 if point_id < 55 else None
        for point_id in range(80)
    }
    entries = table(core_by_id.items(), "id bigint, core bigint").withColumns(
        {"group": lit(7), "count": lit(80)}
    )
    blocks = defaultdict(list)
    for point_id, block, low, high in rows(
        assign_tiles(entries, 10).select("id", "block", "low", "high")
    ):
        blocks[low, high, block].append(point_id)

    pair_counts = Counter()
    for low, high in {block_key[:2] for block_key in blocks}:
        left_ids = blocks[low, high, low]
        right_ids = blocks[low, high, high]
        pair_counts.update(
            map(
                frozenset,
                (
                    itertools.combinations(left_ids, 2)
                    if low == high
                    else itertools.product(left_ids, right_ids)
                ),
            )
        )
    assert pair_counts == Counter(
        frozenset(pair)
        for pair in itertools.combinations(core_by_id, 2)
        if max(pair) >= 40
    )


def test_tile_assignments_scale_linearly_with_core_size(spark):
    entries = spark.range(100_000).selectExpr(
        "id", "0 AS group", "100000 AS count", "if(id < 50, null, 50) AS core"
    )
    assert assign_tiles(entries, 100).count() < 2 * entries.count()
