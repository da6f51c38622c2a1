"""Join and union helpers, including a skew-aware equi-join that broadcasts small tables and otherwise salts keys."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from platewise.functions.values import (
    array_literal,
    quote_identifier,
    unique_column_name,
)
from platewise.parallel import get_shuffle_partitions

MAX_SALTED_KEYS = 100
ROWS_PER_SALT = 1_000
STREAM_SALTS = 16

# A hash table cannot spill, and can be this many times larger than Spark's estimate from the compressed files.
_DECOMPRESSION_FACTOR = 50
HASHED_BYTES_PER_TASK = 64 * 2**20

_SALTS_PER_PARTITION = 4
_FIELD_BYTES = 8


def balanced_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    broadcast_bytes: int | None = None,
    key_counts: DataFrame | None = None,
    prefer_hash: bool = False,
) -> DataFrame:
    """Join ``facts``, whose join keys may be arbitrarily skewed, to the smaller ``table``.

    ``table`` is broadcast if it fits in ``broadcast_bytes``, which defaults to the session's threshold.
    Otherwise the ``MAX_SALTED_KEYS`` most frequent keys are salted across the shuffle partitions, and only
    their ``table`` rows are replicated. Any other key accounts for at most 1% of ``facts``, which adaptive
    query execution can split further. Detecting hot keys requires a pass over ``facts``, unless
    ``key_counts`` provides the key columns with an exact or estimated ``count``. A stream cannot be
    counted in advance, so each of its keys gets ``STREAM_SALTS`` salts.

    With ``prefer_hash``, a shuffle hash join is used to avoid sorting ``facts``, provided that each
    partition of ``table`` is small, both in absolute terms and relative to ``facts``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Filter ``facts`` before the call:
    Spark does not push later filters down past the salt column.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be balanced.")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table, broadcast_bytes):
        return facts.join(broadcast(table), keys, how)
    if prefer_hash and _fits_hash_join(facts, table):
        table = table.hint("shuffle_hash")
    elif _estimated_bytes(table) <= _broadcast_threshold(table):
        # Force a sort-merge join, or Spark would broadcast the table based on its compressed size.
        table = table.hint("merge")

    n_salts = (
        lit(STREAM_SALTS)
        if facts.isStreaming
        else _salts_per_key(facts, keys, key_counts)
    )
    if n_salts is None:
        return facts.join(table, keys, how)
    salt_col = unique_column_name(table, unique_column_name(facts, "_salt"))
    salted = facts.withColumn(
        salt_col, pmod(_deterministic_salt_hash(facts, keys), n_salts)
    )
    replicated = table.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def fits_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the table fits in ``max_bytes`` of memory, by default the session's broadcast threshold.

    Spark estimates table size from compressed files, which can be 50 times smaller than the rows in memory.
    If the estimate is within the limit, the table is therefore also scanned to measure its size.
    """
    max_bytes = _broadcast_threshold(table) if max_bytes is None else max_bytes
    if _estimated_bytes(table) > max_bytes:
        return False
    row_size_sql = " + ".join(
        _in_memory_size_sql(quote_identifier(field.name), field.dataType)
        for field in table.schema
    )
    return (
        table.coalesce(1).selectExpr(f"sum({row_size_sql})").collect()[0][0] or 0
    ) <= max_bytes


def _fits_hash_join(facts: DataFrame, table: DataFrame) -> bool:
    if facts.isStreaming:
        return False
    max_bytes = min(
        HASHED_BYTES_PER_TASK * get_shuffle_partitions(facts.sparkSession),
        _estimated_bytes(facts),
    )
    return _estimated_bytes(table) * _DECOMPRESSION_FACTOR <= max_bytes


def _broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _in_memory_size_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the size in bytes of ``expr`` in a Spark row."""
    match kind:
        case StructType():
            return " + ".join(
                _in_memory_size_sql(
                    f"{expr}.{quote_identifier(field.name)}", field.dataType
                )
                for field in kind
            )
        case StringType() | BinaryType() | MapType():
            payload_size = f"octet_length(string({expr}))"
        case ArrayType(elementType=element_type):
            payload_size = f"aggregate({expr}, 0L, (total, element) -> total + {_in_memory_size_sql('element', element_type)})"
        case _:
            payload_size = "0"
    return f"{_FIELD_BYTES}L + coalesce({payload_size}, 0)"


def _salts_per_key(
    facts: DataFrame, keys: list[str], key_counts: DataFrame | None
) -> Column | None:
    """Return the number of salts for each row's join key, or ``None`` if no key needs salting."""
    # Cast keys to the same type on both sides, because an int and a bigint of equal value hash differently.
    key_hash = xxhash64(
        *(col(key).try_cast(dtype) for key, dtype in facts.select(keys).dtypes)
    )
    counts = (
        facts.groupBy(key_hash).count()
        if key_counts is None
        else key_counts.select(key_hash, "count")
    )
    hot_keys = dict(
        counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
        .collect()
    )
    if not hot_keys:
        return None
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    salt_counts = array_literal(
        [
            min(math.ceil(count / ROWS_PER_SALT), max_salts)
            for count in hot_keys.values()
        ],
        "int",
    )
    salts_by_hash = map_from_arrays(
        array_literal(list(hot_keys), "bigint"), salt_counts
    )
    return when(key_hash.isin(*hot_keys), salts_by_hash[key_hash]).otherwise(1)


def _deterministic_salt_hash(facts: DataFrame, keys: list[str]) -> Column:
    """Return a hash that varies within a join key but is stable across task retries.

    An ID-like non-key column separates distinct rows, and the input partition ID spreads duplicate rows.
    """
    id_like_cols = [
        name
        for name, dtype in facts.dtypes
        if name not in keys and dtype in ("string", "int", "bigint")
    ]
    return F.hash(spark_partition_id(), *map(quote_identifier, id_like_cols[:1]))
