"""Top-k selection, global row numbering and running totals that never move a whole table into one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from platewise.functions.values import ColumnOrName, array_literal
from platewise.storage import materialize

_RANGE_ID_COL = "_range"
_SERIAL_ID_COL = "_serial"
_EXPECTED_DUPLICATES = 10

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def top_n_rows(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank``. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_distinct_rows(
    df: DataFrame, n: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Rank the top ``n`` distinct rows. The full table is shuffled only if its leading rows have too few distinct ones."""
    candidates = materialize(
        df.orderBy(*order_by).limit(n * _EXPECTED_DUPLICATES).distinct()
    )
    return top_n_rows(
        candidates if candidates.count() >= n else df.distinct(), n, order_by
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each group's top ``k`` rows with a 1-based ``rank``.

    Spark limits every group to ``k`` rows per task before the shuffle, so skewed groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    start: int = 1,
    id_type: str = "int",
) -> DataFrame:
    """Assign consecutive ids beginning at ``start``. ``order_by`` must have no ties.

    Each range partition is numbered in its own task and offset by the row count of the preceding partitions.
    """
    partitioned = _materialize_range_partitions(df, order_by)
    (offset,), (n_rows,) = _compute_partition_offsets(partitioned, [lit(1)])
    if id_type == "int" and start + n_rows > 2**31:
        raise OverflowError(f"{n_rows} ids from {start} do not fit into 32 bits.")
    row_id = offset + col(_SERIAL_ID_COL).bitwiseAND(_ROW_INDEX_MASK) + start
    return partitioned.withColumn(output_col, row_id.cast(id_type)).drop(
        _RANGE_ID_COL, _SERIAL_ID_COL
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column for each named integer expression in ``totals``. ``order_by`` must have no ties."""
    partitioned = _materialize_range_partitions(df, order_by)
    offsets, _ = _compute_partition_offsets(partitioned, list(totals.values()))
    window = (
        Window.partitionBy(_RANGE_ID_COL)
        .orderBy(_SERIAL_ID_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: offset + F.sum(value).over(window)
        for (name, value), offset in zip(totals.items(), offsets)
    }
    return partitioned.withColumns(sums).drop(_RANGE_ID_COL, _SERIAL_ID_COL)


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort and materialize the rows. Partition boundaries are sampled, so recomputation could change them."""
    positions = {
        _RANGE_ID_COL: spark_partition_id(),
        _SERIAL_ID_COL: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(positions))


def _compute_partition_offsets(
    partitioned: DataFrame, values: list[Column]
) -> tuple[list[Column], list[int]]:
    """Return each value's sum over a row's preceding partitions, and its grand total. Collects one row per partition."""
    sums = partitioned.groupBy(_RANGE_ID_COL).agg(array(*map(F.sum, values)))
    sums_by_partition = dict(sums.collect())
    offsets = [[0] * len(values)]
    for partition_id in range(max(sums_by_partition, default=-1) + 1):
        partition_sums = sums_by_partition.get(partition_id, offsets[0])
        offsets.append(
            [
                total + (subtotal or 0)
                for total, subtotal in zip(offsets[-1], partition_sums)
            ]
        )
    return [
        array_literal(column, "bigint")[col(_RANGE_ID_COL)] for column in zip(*offsets)
    ], offsets[-1]
