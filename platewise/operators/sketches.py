"""Single-pass, fixed-memory sketches for sizing a job before running the exact computation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from platewise.functions.text import tokenize
from platewise.functions.values import ColumnOrName

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count.
_COUNTER_ERROR = 3.5
_MERGE_GROUPS = 64


def estimate_distinct(column: ColumnOrName) -> Column:
    """Return an aggregate expression for the approximate number of distinct non-null values."""
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _REGISTER_BITS))


def estimate_ngram_cardinalities(documents: DataFrame, max_n: int = 3) -> DataFrame:
    """Return ``n``, the exact ``n_occurrences`` and the estimated ``n_distinct`` for n-gram sizes up to ``max_n``.

    N-grams are hashed directly from their tokens and never built as strings.
    """
    tokens = documents.select(tokenize("text").alias("tokens"))
    positions = tokens.select(
        "tokens", posexplode_outer("tokens").alias("start", "token")
    )
    words = [get("tokens", col("start") + offset) for offset in range(max_n)]
    sizes = range(1, max_n + 1)
    hashes = positions.select(
        *(
            when(words[n - 1].isNotNull(), xxhash64(*words[:n])).alias(f"h{n}")
            for n in sizes
        )
    )

    def summarize_ngrams(n: int) -> Column:
        n_distinct = hll_sketch_estimate(hll_sketch_agg(f"h{n}", _REGISTER_BITS))
        return struct(
            lit(n).alias("n"),
            count(f"h{n}").alias("n_occurrences"),
            n_distinct.alias("n_distinct"),
        )

    return hashes.agg(array(*map(summarize_ngrams, sizes)).alias("summaries")).select(
        inline("summaries")
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Return ``column, n_occurrences`` for values that make up at least ``min_share`` of a non-null column.

    There are no false negatives, no value below ``min_share - max_error`` is reported, and each count is
    within ``max_error`` of the true count, as a fraction of the total.
    """
    if not 0 < max_error < min_share <= 1:
        raise ValueError("Expected 0 < max_error < min_share <= 1.")
    n_counters = lit(math.ceil(_COUNTER_ERROR / (max_error / 2)))
    max_results = lit(math.ceil(1 / (min_share - max_error)))

    # Merge in two stages so that no task receives a sketch from every input partition. The second stage also
    # uses groupBy, because Spark cannot combine zero sketches, which an empty partition would otherwise require.
    partial_sketches = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", col(column), n_counters).alias(
            "sketch"
        ),
        count(column).alias("total"),
    )
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), n_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = merged.select(
        "total",
        inline(call_function("approx_top_k_estimate", col("sketch"), max_results)),
    )
    heavy_hitters = top_items.filter(
        col("count") >= (min_share - max_error / 2) * col("total")
    )
    return heavy_hitters.select(
        col("item").alias(column), col("count").alias("n_occurrences")
    )
