"""All-pairs comparison within groups, split into tasks of bounded size.

A large group is split into blocks, and each pair of blocks forms a tile. Row pairs exist only inside a task and are
never materialized as rows. Even a skewed group holding a third of the table is spread over as many tasks as it
has tiles.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from platewise.llm.batches import run_starts
from platewise.operators.joins import balanced_join
from platewise.storage import materialize

# A tile is keyed by its group and two block indices, which are equal for comparisons within one block.
TILE_KEYS = ("group", "low", "high")

TileKernel = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def assign_tiles(df: DataFrame, block_size: int) -> DataFrame:
    """Hash the rows of each ``group`` into blocks by ``id``, and replicate each row to its block's tiles.

    ``count`` is the size of the row's group, and may be null if the group fits in one block. Rows with the same
    non-null ``core`` need not be compared. If a group's largest core exceeds ``block_size``, it therefore gets
    dedicated trailing blocks, which are paired only with the group's other blocks.
    """
    cores = (
        df.filter(col("core").isNotNull())
        .groupBy("group", "core")
        .count()
        .filter(col("count") > block_size)
    )
    largest_cores = materialize(
        cores.groupBy("group").agg(F.max(struct("count", "core")).alias("largest"))
    )

    core_size = coalesce("largest.count", lit(0))
    in_core = col("core") == col("largest.core")
    n_noncore, n_core = (
        ceil(size / block_size)
        for size in (coalesce("count", lit(1)) - core_size, core_size)
    )
    block = when(in_core, n_noncore + pmod(xxhash64("id"), n_core)).otherwise(
        pmod(xxhash64("id"), n_noncore)
    )
    n_tiles = when(in_core, n_noncore).otherwise(n_noncore + n_core)
    other_block = explode(when(n_tiles > 0, sequence(lit(0).cast("long"), n_tiles - 1)))
    joined = balanced_join(
        df,
        largest_cores,
        "group",
        "left",
        key_counts=largest_cores.select("group", "largest.count"),
    )
    return assign_block_pair_tile(joined.withColumn("other", other_block), block).drop(
        "count", "largest"
    )


def get_core_ids(tiles: pa.RecordBatch) -> np.ndarray:
    """Return each row's ``core``, falling back to its ``id`` when null."""
    return pc.coalesce(tiles["core"], tiles["id"]).to_numpy()


def assign_block_pair_tile(df: DataFrame, block: Column) -> DataFrame:
    """Assign each row to the tile that pairs its ``block`` with the block in its ``other`` column."""
    tile_cols = {
        "block": block,
        "low": least(block, "other"),
        "high": greatest(block, "other"),
    }
    return df.withColumns(tile_cols).drop("other")


def map_tiles(
    df: DataFrame, order_by: str, kernel: TileKernel, schema: str
) -> DataFrame:
    """Call ``kernel`` with batches of complete tiles, each sorted by ``order_by``, and the tile offsets.

    Small tiles are batched together, which is much cheaper than one call per tile.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_tile = None
        for batch in filter(len, batches):
            batch = (
                batch
                if pending_tile is None
                else pa.concat_batches([pending_tile, batch])
            )
            starts = functools.reduce(
                np.union1d, (run_starts(batch[name].to_numpy()) for name in TILE_KEYS)
            )
            pending_tile = batch[starts[-1] :]
            if len(starts) > 1:
                yield from kernel(batch[: starts[-1]], starts)
        if pending_tile is not None:
            yield from kernel(pending_tile, np.array([0, len(pending_tile)]))

    return (
        df.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, order_by)
        .mapInArrow(process_partition, schema)
    )
