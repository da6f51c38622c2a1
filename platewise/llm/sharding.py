"""Size-balanced sharding that supports rebalancing without redistributing every record.

Records are hashed into thousands of fixed virtual slots. A small persisted map assigns each slot to a shard, and
rebalancing writes a new version of that map in which only a few slots are reassigned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from platewise.functions.values import ColumnOrName, array_literal, unique_column_name
from platewise.storage import glob

N_SLOTS = 4096

_NO_SHARD = -1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping.

    Records are hashed to slots by text, so duplicates are co-located. A hot slot that exceeds the target shard
    size on its own is marked as ``scattered``, and its records are hashed by id instead.
    """

    version: int
    n_shards: int
    shards: tuple[int, ...]
    scattered: frozenset[int] = frozenset()

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version, or by default the latest committed one (``None`` if there is none)."""
        if version is None:
            markers = glob(spark, f"{map_dir}/version=*/_SUCCESS")
            version = max(
                (int(path.split("/")[-2].removeprefix("version=")) for path in markers),
                default=None,
            )
        if version is None:
            return None
        slots = sorted(spark.read.parquet(f"{map_dir}/version={version}").collect())
        scattered = frozenset(row.virtual_slot for row in slots if row.scattered)
        return cls(
            version, slots[0].n_shards, tuple(row.shard for row in slots), scattered
        )

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version as a table with one row per slot. Existing versions are never overwritten."""
        slots = spark.range(0, 1, 1, 1).select(
            posexplode(array_literal(self.shards, "int"))
        )
        metadata = {
            "scattered": col("virtual_slot").isin(*self.scattered),
            "n_shards": lit(self.n_shards),
        }
        slots.toDF("virtual_slot", "shard").withColumns(metadata).write.parquet(
            f"{map_dir}/version={self.version}"
        )

    def slot_of(self, record_id: ColumnOrName, text: ColumnOrName) -> Column:
        """Return a record's virtual slot. Null texts and ids are hashed like any other value."""
        by_text, by_id = (
            pmod(xxhash64(key), lit(len(self.shards))).cast("int")
            for key in (text, record_id)
        )
        return (
            when(by_text.isin(*self.scattered), by_id).otherwise(by_text)
            if self.scattered
            else by_text
        )

    def assign(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add or replace the columns ``virtual_slot`` and ``shard``, without a shuffle."""
        with_slots = docs.withColumn("virtual_slot", self.slot_of(id_col, text_col))
        return with_slots.withColumn(
            "shard", array_literal(self.shards, "int")[col("virtual_slot")]
        )


def record_size(text: ColumnOrName) -> Column:
    """Return a record's size in bytes: the UTF-8 length of its text (0 for null) plus one separator byte."""
    return coalesce(octet_length(text).cast("long"), lit(0)) + 1


def rebalance_shards(
    docs: DataFrame,
    map_dir: str,
    n_shards: int,
    *,
    n_slots: int = N_SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SlotMap:
    """Rebalance slots by their byte size in ``docs``, and save the next version of the slot map in ``map_dir``.

    ``n_slots`` applies only to the first version; allow a few hundred per shard at the largest expected shard count.
    Only one total per slot is collected to the driver. Duplicate rows are all counted, and an empty input
    spreads the slots evenly across the shards.
    """
    spark = docs.sparkSession
    current = SlotMap.load(spark, map_dir) or SlotMap(0, 0, (_NO_SHARD,) * n_slots)
    if not 0 < n_shards <= len(current.shards):
        raise ValueError(f"{len(current.shards)} slots cannot fill {n_shards} shards.")

    def compute_slot_sizes(slot_map: SlotMap) -> list[int]:
        totals = dict(
            docs.groupBy(slot_map.slot_of(id_col, text_col))
            .agg(F.sum(record_size(text_col)))
            .collect()
        )
        return [totals.get(slot, 0) for slot in range(len(slot_map.shards))]

    sizes = compute_slot_sizes(current)
    target_size = sum(sizes) / n_shards
    if (
        hot_slots := {slot for slot, size in enumerate(sizes) if size > target_size}
        - current.scattered
    ):
        current = replace(current, scattered=current.scattered | hot_slots)
        sizes = compute_slot_sizes(current)
    updated = SlotMap(
        current.version + 1,
        n_shards,
        reassign_slots(current.shards, sizes, n_shards),
        current.scattered,
    )
    updated.save(spark, map_dir)
    return updated


def reassign_slots(
    shards: Sequence[int], sizes: Sequence[int], n_shards: int
) -> tuple[int, ...]:
    """Greedily balance the shards, largest slot first, leaving a slot in place if it fits within the target load.

    Any other slot goes to the shard with the lowest projected load among those with spare capacity. Empty
    slots are balanced by count so that future records are spread evenly.
    """
    new_shards = list(shards)
    nonempty_sizes = {slot: size for slot, size in enumerate(sizes) if size}
    for weights in (
        nonempty_sizes,
        {slot: 1 for slot, size in enumerate(sizes) if not size},
    ):
        target = math.ceil(sum(weights.values()) / n_shards)
        loads, pending = [0] * n_shards, [0] * n_shards
        assigned_slots = {slot for slot in weights if 0 <= shards[slot] < n_shards}
        for slot in assigned_slots:
            pending[shards[slot]] += weights[slot]
        for slot, weight in sorted(weights.items(), key=lambda entry: -entry[1]):
            if slot in assigned_slots:
                pending[shards[slot]] -= weight
            if slot not in assigned_slots or loads[shards[slot]] + weight > target:
                candidates = [
                    (load + pending[shard], shard)
                    for shard, load in enumerate(loads)
                    if load + weight <= target
                ]
                new_shards[slot] = (
                    min(candidates)[1] if candidates else loads.index(min(loads))
                )
            loads[new_shards[slot]] += weight
    return tuple(new_shards)


def with_positions(
    sharded_df: DataFrame, slot_map: SlotMap, id_col: str = "doc_id"
) -> DataFrame:
    """Add or replace ``position``: a gapless, zero-based index within each shard, in deterministic pseudorandom order.

    Each shard is hashed into buckets by id and slot. Buckets are numbered in parallel and offset by the row counts
    of the preceding buckets, so no task sorts an entire shard, a group of duplicates or all rows with a null id.
    Rows that share both id and slot get adjacent positions.
    """
    buckets_per_shard = len(slot_map.shards) // slot_map.n_shards
    bucket_col = unique_column_name(sharded_df, "run")
    row_hash = xxhash64(lit("position"), id_col, "virtual_slot")
    bucketed = sharded_df.withColumn(
        bucket_col,
        (col("shard") * buckets_per_shard + pmod(row_hash, buckets_per_shard)).cast(
            "int"
        ),
    )
    bucket_counts = dict(bucketed.groupBy(bucket_col).count().collect())
    offsets = [0] * (buckets_per_shard * slot_map.n_shards)
    for bucket in range(len(offsets)):
        if bucket % buckets_per_shard:
            offsets[bucket] = offsets[bucket - 1] + bucket_counts.get(bucket - 1, 0)
    local_index = (
        row_number().over(
            Window.partitionBy(bucket_col).orderBy(row_hash, id_col, "virtual_slot")
        )
        - 1
    )
    return bucketed.withColumn(
        "position", array_literal(offsets, "bigint")[col(bucket_col)] + local_index
    ).drop(bucket_col)


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the records to a new Parquet directory partitioned by shard. Large shards span multiple files."""
    slot_map.assign(docs, id_col, text_col).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def records_to_move(
    docs: DataFrame,
    old_map: SlotMap,
    new_map: SlotMap,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the records whose shard differs between two map versions, with ``old_shard`` and the new ``shard``."""
    with_old_shard = old_map.assign(docs, id_col, text_col).withColumn(
        "old_shard", col("shard")
    )
    return new_map.assign(with_old_shard, id_col, text_col).filter(
        col("shard") != col("old_shard")
    )
