"""Frequent itemset mining by pattern growth, for itemsets of any size (Han, Pei and Yin, 2000; Li et al., 2008).

Each row is a basket projected onto a frequent ``prefix``, with the candidate ``items`` that may extend it.
Spark counts the extensions, prunes the infrequent ones and appends each item to the prefix in ascending order
of support, so frequent items have few candidates left. High-support prefixes repeat this distributed step.
The rest are partitioned by prefix and mined locally within tasks.

MLlib's ``FPGrowth`` is not used: it collects all frequent items on one machine, cannot split an item's
tree across tasks, and overflows the stack on baskets of a few hundred items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    assert_true,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    from_json,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    rint,
    sort_array,
    struct,
    to_json,
)

from platewise.functions.itemsets import add_item, as_itemset
from platewise.operators.baskets import auto_min_support, explode_items, item_support
from platewise.operators.joins import balanced_join, union_all
from platewise.operators.pairs import (
    LONG_BASKET_THRESHOLD,
    symmetrize_pairs,
    generate_long_basket_pairs,
    generate_short_basket_pairs,
)
from platewise.parallel import TaskSize, choose_task_count
from platewise.storage import materialize

BASKETS_PER_TASK = 200_000

# Limits on the items loaded into memory for one prefix, and on the items a task processes, one prefix at a time.
_ITEMS_PER_PREFIX = 5_000_000
_ITEMS_PER_TASK = TaskSize(at_least=200_000, at_most=20_000_000)

# Expected support in the sample for an itemset at the threshold. A 20% error is then over six standard
# deviations, so mining the sample at a 20% lower threshold does not miss such itemsets.
SAMPLED_SUPPORT = 2_000
_SAMPLING_SLACK = 0.2


def frequent_itemsets(
    baskets: DataFrame,
    min_count: int | None = None,
    *,
    max_set_size: int | None = None,
    task_baskets: int = BASKETS_PER_TASK,
    long_basket: int = LONG_BASKET_THRESHOLD,
) -> DataFrame:
    """Return ``itemset, n_baskets`` for every itemset that occurs in at least ``min_count`` baskets.

    The default threshold is the least frequent item's count, but at least 2. Itemset size is unbounded, but
    if ``max_set_size`` is set, mining fails as soon as it finds a larger itemset. A prefix is mined within a
    single task only if it occurs in at most ``task_baskets`` baskets; long baskets lower this limit. The
    result is materialized, so it is cheap to reuse.
    """
    if min_count is not None and min_count < 1:
        raise ValueError(f"min_count must be at least 1, not {min_count}.")
    projected = baskets.select(
        monotonically_increasing_id().alias("basket_id"),
        array().cast("array<string>").alias("prefix"),
        array_distinct("items").alias("items"),
    )
    itemsets = union_all(
        _mine_prefixes(projected, min_count, task_baskets, long_basket)
    )
    if max_set_size is not None:
        error_message = (
            f"A frequent set has over {max_set_size} items; raise the minimum count."
        )
        itemsets = itemsets.filter(
            assert_true(F.size("itemset") <= max_set_size, error_message).isNull()
        )
    return materialize(itemsets)


def frequent_itemsets_by_visits(
    baskets: DataFrame, min_count: int | None = None
) -> DataFrame:
    """Mine like :func:`frequent_itemsets`, but count repeats within a basket toward single-item support."""
    item_counts = materialize(item_support(baskets))
    min_count = (
        min_count or item_counts.agg(auto_min_support("n_occurrences")).first()[0]
    )
    singletons = item_counts.select(
        array("item").alias("itemset"), col("n_occurrences").alias("n_baskets")
    )
    multi_item_sets = frequent_itemsets(baskets, min_count).filter(
        F.size("itemset") > 1
    )
    return singletons.filter(col("n_baskets") >= min_count).unionByName(multi_item_sets)


def sampled_itemsets(
    baskets: DataFrame,
    min_share: float,
    min_count: int,
    sampled_support: int = SAMPLED_SUPPORT,
    seed: int = 1,
) -> DataFrame:
    """Estimate the itemsets that occur in at least ``min_share`` of non-empty baskets and ``min_count`` baskets.

    Baskets are sampled so that an itemset at the threshold occurs in about ``sampled_support`` of them, then
    mined at 80% of that support (Toivonen, 1996). This keeps the mining cost independent of the input size.
    If the threshold is below ``sampled_support``, all baskets are used.
    """
    baskets = baskets.filter(F.size("items") > 0)
    threshold = max(min_share * baskets.count(), min_count)
    rate = min(1.0, sampled_support / threshold)
    itemsets = frequent_itemsets(
        baskets.sample(rate, seed), math.ceil((1 - _SAMPLING_SLACK) * rate * threshold)
    )
    return itemsets.withColumn(
        "n_baskets", rint(col("n_baskets") / rate).cast("bigint")
    )


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the itemsets with no frequent superset. Checking supersets with one extra item is sufficient."""
    exploded = itemsets.filter(F.size("itemset") > 1).select(
        "itemset", explode("itemset").alias("item")
    )
    subsets = exploded.select(
        array_except("itemset", array("item")).alias("itemset")
    ).distinct()
    return itemsets.join(subsets, "itemset", "left_anti")


def _mine_prefixes(
    projected: DataFrame, min_count: int | None, task_baskets: int, long_basket: float
) -> Iterator[DataFrame]:
    """Yield DataFrames of all frequent itemsets that extend the prefixes of ``basket_id, prefix, items`` rows."""
    exploded = explode_items(
        materialize(projected.withColumn("size", F.size("items"))),
        "basket_id",
        "prefix",
        "size",
    )
    # Extending the prefixes turns each exploded item into a row with about half the items of its basket.
    item_estimate = F.sum(ceil(least("size", lit(long_basket)) / 2)).alias("n_names")
    aggregates = (
        count("*").alias("n_baskets"),
        F.max("size").alias("longest"),
        item_estimate,
    )
    counts = materialize(exploded.groupBy("prefix", "item").agg(*aggregates))
    default_min_count, max_support, n_projected_items, max_basket_size = counts.agg(
        auto_min_support(), F.max("n_baskets"), F.sum("n_names"), F.max("longest")
    ).first()
    min_count = min_count or default_min_count
    frequent = counts.filter(col("n_baskets") >= min_count).drop("longest", "n_names")
    yield frequent.select(add_item("prefix", "item").alias("itemset"), "n_baskets")
    if not n_projected_items or max_support < min_count:
        return

    extensions = _collect_frequent_extensions(
        exploded.filter(col("size") > 1), frequent
    )
    if max_basket_size > long_basket and min_count > 1:
        extended = _extend_prefixes_with_long_baskets(
            materialize(extensions), frequent, long_basket
        )
    else:
        extended = _extend_prefixes(extensions)

    max_local_support = min(
        task_baskets, _ITEMS_PER_PREFIX // min(max_basket_size, long_basket)
    )
    if max_support > max_local_support:
        extended = materialize(extended)
        is_hot_prefix = col("n_baskets") > max_local_support
        # Long baskets are pruned only once, in the first iteration.
        yield from _mine_prefixes(
            extended.filter(is_hot_prefix).drop("n_baskets"),
            min_count,
            task_baskets,
            math.inf,
        )
        extended = extended.filter(~is_hot_prefix)
    yield _mine_prefixes_locally(extended, min_count, n_projected_items)


def _collect_frequent_extensions(exploded: DataFrame, frequent: DataFrame) -> DataFrame:
    """Collect the frequent ``extensions`` per basket and prefix, as ``n_baskets, item`` structs sorted ascending."""
    frequent_items = balanced_join(exploded.drop("size"), frequent, ["prefix", "item"])
    extensions = sort_array(collect_list(struct("n_baskets", "item")))
    return frequent_items.groupBy("basket_id", "prefix").agg(
        extensions.alias("extensions")
    )


def _extend_prefixes(extensions: DataFrame) -> DataFrame:
    """Append each extension except the last to the prefix, keeping the more frequent ones as candidate items."""
    size = F.size("extensions")
    exploded = extensions.select(
        "basket_id",
        "prefix",
        col("extensions.item").alias("items"),
        posexplode(F.slice("extensions", 1, size - 1)).alias("position", "moved"),
    )
    return exploded.select(
        "basket_id",
        concat("prefix", array("moved.item")).alias("prefix"),
        col("moved.n_baskets"),
        F.slice("items", col("position") + 2, F.size("items")).alias("items"),
    )


def _extend_prefixes_with_long_baskets(
    extensions: DataFrame, frequent: DataFrame, long_basket: float
) -> DataFrame:
    """Extend the empty prefix, pruning long baskets to the item pairs that also occur in another basket."""
    size = F.size("extensions")
    short_baskets = extensions.filter(size <= long_basket)
    long_basket_items = extensions.filter(size > long_basket).select(
        "basket_id", size.alias("basket_size"), explode("extensions.item").alias("item")
    )
    short_pairs = generate_short_basket_pairs(
        short_baskets.select(as_itemset("extensions.item").alias("items"))
    )
    pairs = symmetrize_pairs(
        materialize(generate_long_basket_pairs(long_basket_items, short_pairs))
    )
    pairs = balanced_join(pairs, frequent.select("item", "n_baskets"), "item")
    pairs = balanced_join(
        pairs, frequent.select("item", "n_baskets").toDF("other", "n_other"), "other"
    )
    is_more_frequent = (col("n_other") > col("n_baskets")) | (
        (col("n_other") == col("n_baskets")) & (col("other") > col("item"))
    )
    grouped_pairs = pairs.filter(is_more_frequent).groupBy(
        "basket_id", array("item").alias("prefix"), "n_baskets"
    )
    items = sort_array(collect_list(struct("n_other", "other")))["other"]
    return _extend_prefixes(short_baskets).unionByName(
        grouped_pairs.agg(items.alias("items"))
    )


def _mine_prefixes_locally(
    projected: DataFrame, min_count: int, n_projected_items: int
) -> DataFrame:
    """Repartition by prefix and mine all frequent extensions of each prefix within a single task."""

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_prefix(batches):
            yield from mine_table(table)

    def mine_table(table: pa.Table) -> Iterator[pa.RecordBatch]:
        prefixes = table["prefix"].dictionary_encode().combine_chunks()
        encoded_items = (
            pc.list_flatten(table["items"]).dictionary_encode().combine_chunks()
        )
        row_ids = np.repeat(np.arange(len(table)), pc.list_value_length(table["items"]))
        root_paths = np.arange(len(prefixes.dictionary))[:, None]
        path_ids = prefixes.indices.to_numpy().astype(np.int64)[row_ids]
        for paths, counts in _extend_paths(
            root_paths, path_ids, row_ids, encoded_items.indices.to_numpy(), min_count
        ):
            suffixes = paths[:, 1:]
            offsets = np.arange(0, suffixes.size + 1, suffixes.shape[1], dtype=np.int32)
            items = pa.ListArray.from_arrays(
                offsets, encoded_items.dictionary.take(suffixes.ravel())
            )
            yield pa.record_batch(
                {
                    "prefix": prefixes.dictionary.take(paths[:, 0]),
                    "items": items,
                    "n": counts,
                }
            )

    n_tasks = choose_task_count(
        projected.sparkSession, n_projected_items, _ITEMS_PER_TASK
    )
    partitioned = projected.select(
        to_json("prefix").alias("prefix"), "items"
    ).repartition(n_tasks, "prefix")
    mined = partitioned.sortWithinPartitions("prefix").mapInArrow(
        mine_partition, "prefix string, items array<string>, n bigint"
    )
    itemset = sort_array(concat(from_json("prefix", "array<string>"), "items"))
    return mined.select(itemset.alias("itemset"), col("n").alias("n_baskets"))


def _rebatch_by_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by prefix so that no prefix spans two tables, buffering only the trailing prefix."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_prefix_start = pc.index(batch["prefix"], batch["prefix"][-1]).as_py()
        if last_prefix_start or (
            pending and pending[-1]["prefix"][-1] != batch["prefix"][0]
        ):
            yield pa.Table.from_batches([*pending, batch[:last_prefix_start]])
            pending = []
        pending.append(batch[last_prefix_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _extend_paths(
    paths: np.ndarray,
    path_ids: np.ndarray,
    row_ids: np.ndarray,
    item_ids: np.ndarray,
    min_count: int,
    chunk_size: int = 2**21,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the frequent extensions of ``paths`` with their counts, one matrix of item IDs per step.

    Entry i means that ``item_ids[i]`` may extend ``paths[path_ids[i]]`` in row ``row_ids[i]``. Rows must be
    contiguous and use the same item order. Paths are extended in chunks of about ``chunk_size`` entries.
    """
    if not len(item_ids):
        return
    n_items = int(item_ids.max()) + 1
    keys, key_ids, counts = np.unique(
        path_ids * n_items + item_ids, return_inverse=True, return_counts=True
    )
    is_frequent = counts >= min_count
    if not is_frequent.any():
        return
    paths = np.column_stack(
        [paths[keys[is_frequent] // n_items], keys[is_frequent] % n_items]
    )
    yield paths, counts[is_frequent]

    mask = is_frequent[key_ids]
    path_ids = (np.cumsum(is_frequent) - 1)[key_ids[mask]]
    row_ids = row_ids[mask]
    item_ids = item_ids[mask]
    entry_idx = np.arange(len(row_ids))
    n_successors = np.searchsorted(row_ids, row_ids, side="right") - entry_idx - 1
    n_chunks = math.ceil(n_successors.sum() / chunk_size)
    for chunk in range(n_chunks):
        parent_idx = np.repeat(
            entry_idx, np.where(path_ids % n_chunks == chunk, n_successors, 0)
        )
        successor_idx = (
            parent_idx
            + 1
            + np.arange(len(parent_idx))
            - np.searchsorted(parent_idx, parent_idx)
        )
        yield from _extend_paths(
            paths,
            path_ids[parent_idx],
            parent_idx,
            item_ids[successor_idx],
            min_count,
            chunk_size,
        )
