"""Basket construction and single-item support counts. A basket table has an array column ``items``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from platewise.functions.itemsets import parse_basket

MIN_SUPPORT_FLOOR = 2


def collect_baskets(
    df: DataFrame, *keys: str, item: str = "item", distinct: bool = False
) -> DataFrame:
    """Collect each key's items into the sorted array ``items``, deduplicated if ``distinct`` is set.

    Duplicates are pre-aggregated into counts, so a hot key shuffles each of its items only once.
    """
    if distinct:
        return df.groupBy(*keys).agg(sort_array(collect_set(item)).alias("items"))
    counts = df.groupBy(*keys, item).agg(F.count(item).cast("int").alias("n"))
    entries = sort_array(collect_list(struct(item, "n")))
    items = flatten(
        transform(entries, lambda entry: array_repeat(entry[item], entry["n"]))
    )
    return counts.groupBy(*keys).agg(items.alias("items"))


def parse_baskets(lines: DataFrame) -> DataFrame:
    """Replace the raw ``line`` column of a basket file with the parsed ``items``."""
    return lines.withColumn("items", parse_basket("line")).drop("line")


def explode_items(baskets: DataFrame, *columns: str) -> DataFrame:
    """Explode baskets into one ``columns, item`` row per item."""
    return baskets.select(*columns, explode("items").alias("item"))


def item_support(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each ``item`` (``n_baskets``) and its total occurrences (``n_occurrences``)."""
    # Concatenate each basket's distinct items with its full item list to compute both counts in one pass.
    with_distinct = baskets.select("items", array_distinct("items").alias("names"))
    entries = with_distinct.select(
        size("names").alias("n_names"), concat("names", "items").alias("entries")
    )
    entries = entries.select(
        "n_names", posexplode_outer("entries").alias("position", "item")
    )
    is_distinct_name = col("position") < col("n_names")
    return (
        entries.filter(col("item").isNotNull())
        .groupBy("item")
        .agg(
            count_if(is_distinct_name).alias("n_baskets"),
            count_if(~is_distinct_name).alias("n_occurrences"),
        )
    )


def auto_min_support(count: str = "n_baskets") -> Column:
    """Return an aggregate expression for the default minimum support: the lowest item count, but at least 2."""
    return greatest(F.min(count), lit(MIN_SUPPORT_FLOOR))


def frequent_items(item_counts: DataFrame, min_count: int | None = None) -> DataFrame:
    """Keep items in at least ``min_count`` baskets (default: ``auto_min_support``) and add ``min_count`` as a column."""
    threshold = (
        item_counts.agg(auto_min_support()).scalar()
        if min_count is None
        else lit(min_count)
    )
    with_threshold = item_counts.withColumn("min_count", threshold.cast("bigint"))
    return with_threshold.filter(col("n_baskets") >= col("min_count"))


def size_distribution(baskets: DataFrame) -> DataFrame:
    """Return ``n_baskets`` and the cumulative ``share_at_least`` for each ``basket_size``, in distinct items."""
    counts = baskets.groupBy(size(array_distinct("items")).alias("size")).count()
    exploded = counts.withColumn("basket_size", explode(sequence(lit(0), "size")))
    totals = exploded.groupBy("basket_size").agg(
        F.sum(when(col("size") == col("basket_size"), col("count"))).alias("n_baskets"),
        F.sum("count").alias("n_at_least"),
    )
    share = (col("n_at_least") / counts.agg(F.sum("count")).scalar()).alias(
        "share_at_least"
    )
    return totals.filter(col("n_baskets").isNotNull()).select(
        "basket_size", "n_baskets", share
    )
