"""Set containment joins between itemsets and baskets, using equi-joins instead of a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from platewise.functions.itemsets import add_item, as_itemset, is_subset
from platewise.operators.baskets import MIN_SUPPORT_FLOOR, explode_items
from platewise.operators.joins import balanced_join, union_all
from platewise.operators.pairs import LONG_BASKET_THRESHOLD
from platewise.operators.ranking import top_k_per_group
from platewise.parallel import run_concurrently
from platewise.storage import materialize

SETS_PER_KEY = 128

_ROW_ID_COL = "_row"


def bundles_to_itemsets(bundles: DataFrame) -> DataFrame:
    """Convert each bundle's ``item_names`` to an ``itemset``, ignoring nulls and dropping empty bundles."""
    itemsets = bundles.withColumn(
        "itemset", as_itemset(array_compact("item_names"))
    ).drop("item_names")
    return itemsets.filter(size("itemset") > 0)


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate baskets by their set of items, returning ``items, n_copies``."""
    return baskets.groupBy(as_itemset("items").alias("items")).agg(
        count("*").alias("n_copies")
    )


def match_itemsets(
    itemsets: DataFrame,
    baskets: DataFrame,
    *,
    sets_per_key: int = SETS_PER_KEY,
    long_basket: int = LONG_BASKET_THRESHOLD,
) -> DataFrame:
    """Join each distinct non-empty ``itemset`` to every basket that contains it, keeping the basket's columns.

    A basket's ``items`` must not contain duplicates. An itemset's join key is its rarest item, so only
    baskets with that item are checked. If more than ``sets_per_key`` itemsets share a key, it is extended
    with their next rarest item, which bounds the checks per key regardless of the number of itemsets.
    """
    indexed_baskets = materialize(
        baskets.withColumn(_ROW_ID_COL, monotonically_increasing_id())
    )
    is_long = size("items") > long_basket
    itemset_paths, all_short = run_concurrently(
        indexed_baskets.sparkSession,
        lambda: _with_rarest_first_path(itemsets, indexed_baskets),
        indexed_baskets.filter(is_long).isEmpty,
    )
    matches = _match_by_key(
        itemset_paths, indexed_baskets.filter(~is_long), sets_per_key
    )
    if not all_short:
        matches.append(_match_by_count(itemset_paths, indexed_baskets.filter(is_long)))
    return union_all(match.select("itemset", *baskets.columns) for match in matches)


def itemset_support(
    itemsets: DataFrame, baskets: DataFrame, out: str = "n_baskets"
) -> DataFrame:
    """Add a column with the number of baskets containing each row's ``itemset``, or 0 if there are none."""
    matches = match_itemsets(itemsets, deduplicate_baskets(baskets))
    counts = materialize(matches.groupBy("itemset").agg(F.sum("n_copies").alias(out)))
    return balanced_join(itemsets, counts, "itemset", "left").fillna(0, [out])


def extend_itemsets(
    itemsets: DataFrame, baskets: DataFrame, min_count: int = MIN_SUPPORT_FLOOR
) -> DataFrame:
    """Return ``itemset, n_baskets`` for the one-item extensions of ``itemsets`` found in at least ``min_count`` baskets.

    Candidate items come from the baskets containing the itemset, not from the full item list. Fewer than
    ``min_count`` baskets cannot make an extension frequent, so up to ``min_count - 1`` of an itemset's longest
    baskets are skipped during candidate generation and only probed for candidates from the other baskets.
    """
    derived_cols = {"basket_id": monotonically_increasing_id(), "size": size("items")}
    baskets = materialize(deduplicate_baskets(baskets).withColumns(derived_cols))
    basket_items = materialize(explode_items(baskets, "basket_id"))
    matches = materialize(match_itemsets(itemsets, baskets).drop("items"))
    longest_matches = materialize(_longest_matching_baskets(matches, min_count - 1))
    candidates = materialize(
        _extension_items(
            matches.join(longest_matches, ["itemset", "basket_id"], "left_anti"),
            basket_items,
        )
    )

    probes = balanced_join(candidates.drop("n_copies"), longest_matches, "itemset")
    probe_hits = balanced_join(
        probes, basket_items, ["basket_id", "item"], "left_semi"
    ).select(candidates.columns)
    counts = (
        candidates.union(probe_hits)
        .groupBy("itemset", "item")
        .agg(F.sum("n_copies").alias("n_baskets"))
    )
    frequent = counts.filter(col("n_baskets") >= min_count)
    return frequent.select(
        add_item("itemset", "item").alias("itemset"), "n_baskets"
    ).distinct()


def _longest_matching_baskets(matches: DataFrame, max_baskets: int) -> DataFrame:
    """Keep each itemset's longest baskets while the running total of ``n_copies`` is at most ``max_baskets``."""
    longest = top_k_per_group(
        matches, ["itemset"], max_baskets, [desc("size"), "basket_id"]
    )
    running_total = F.sum("n_copies").over(
        Window.partitionBy("itemset").orderBy("rank")
    )
    return (
        longest.withColumn("rank", running_total)
        .filter(col("rank") <= max_baskets)
        .drop("rank")
    )


def _extension_items(matches: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Return ``itemset, item, n_copies`` for the other items in the baskets containing each itemset."""
    extensions = balanced_join(matches, basket_items, "basket_id").filter(
        ~array_contains("itemset", col("item"))
    )
    return extensions.groupBy("itemset", "item").agg(
        F.sum("n_copies").alias("n_copies")
    )


def _with_rarest_first_path(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return each distinct ``itemset`` with a ``path`` column of its items sorted by ascending frequency."""
    counts = materialize(explode_items(baskets).groupBy("item").count())
    members = itemsets.select("itemset", explode("itemset").alias("item"))
    path = sort_array(collect_set(struct("count", "item")))["item"]
    return materialize(
        balanced_join(members, counts, "item", "left")
        .groupBy("itemset")
        .agg(path.alias("path"))
    )


def _match_by_key(
    itemsets: DataFrame, baskets: DataFrame, sets_per_key: int
) -> list[DataFrame]:
    """Join on progressively longer ``path`` prefixes, returning one DataFrame of matches per prefix length."""
    matches = []
    probes = baskets.withColumn("key", array().cast("array<string>"))
    while True:
        prefix_length = len(matches) + 1
        itemsets = itemsets.select(
            "itemset", "path", F.slice("path", 1, prefix_length).alias("key")
        )
        probes = probes.withColumn("next", explode("items"))
        probes = probes.withColumn("key", concat("key", array("next"))).drop("next")

        can_extend = size("path") > prefix_length
        hot_keys = (
            itemsets.filter(can_extend)
            .groupBy("key")
            .count()
            .filter(col("count") > sets_per_key)
        )
        if hot_keys.isEmpty():
            return [*matches, _join_and_verify(probes, itemsets)]
        hot_keys = materialize(hot_keys)
        itemsets = materialize(balanced_join(itemsets, hot_keys, "key", "left"))
        needs_longer_key = can_extend & col("count").isNotNull()
        matches.append(_join_and_verify(probes, itemsets.filter(~needs_longer_key)))
        itemsets = itemsets.filter(needs_longer_key)
        probes = materialize(
            balanced_join(
                probes.filter(size("items") > prefix_length),
                hot_keys,
                "key",
                "left_semi",
            )
        )


def _join_and_verify(probes: DataFrame, itemsets: DataFrame) -> DataFrame:
    return balanced_join(probes, itemsets.select("key", "itemset"), "key").filter(
        is_subset("itemset", "items")
    )


def _match_by_count(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Match long baskets by counting shared items, which avoids replicating a basket once per item."""
    members = itemsets.select("itemset", explode("itemset").alias("item"))
    shared_items = balanced_join(
        members, materialize(explode_items(baskets, _ROW_ID_COL)), "item"
    )
    full_matches = (
        shared_items.groupBy("itemset", _ROW_ID_COL)
        .count()
        .filter(col("count") == size("itemset"))
    )
    return balanced_join(full_matches.drop("count"), baskets, _ROW_ID_COL)
