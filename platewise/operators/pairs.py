"""Exact item co-occurrence counts that avoid enumerating every pair in a long basket.

Short baskets are expanded into all their pairs, at a bounded cost per entry. Long baskets are only probed
for pairs that also occur in another basket, since no other pair can reach a count of two. A single user who
likes everything therefore adds linear rather than quadratic work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from platewise.functions.itemsets import confidence_pct
from platewise.operators.baskets import MIN_SUPPORT_FLOOR, collect_baskets
from platewise.operators.joins import balanced_join, union_all
from platewise.operators.ranking import top_k_per_group
from platewise.storage import materialize

LONG_BASKET_THRESHOLD = 200


def generate_short_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Return ``item, other`` for every pair in each sorted item set. The caller must bound the basket size."""
    exploded = baskets.select(
        "items", posexplode_outer("items").alias("position", "item")
    )
    following_items = F.slice("items", col("position") + 2, size("items"))
    return exploded.select("item", explode(following_items).alias("other"))


def generate_long_basket_pairs(
    entries: DataFrame, short_pairs: DataFrame, top_k: int | None = None
) -> DataFrame:
    """Return ``basket_id, item, other`` for the pairs in long baskets that also occur in another basket.

    ``entries`` contains the distinct ``basket_id, basket_size, item`` rows of the long baskets, and ``short_pairs``
    the pairs found in short baskets. Output rows satisfy ``item < other``. With ``top_k``, pairs that cannot
    be among either item's ``top_k`` most frequent may be pruned, with ties broken by name.
    """
    entries = materialize(entries)
    basket_set_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "basket_id")) for seed in (1, 2))
    )
    item_stats = materialize(
        entries.groupBy("item").agg(
            count("*").alias("n_holders"),
            F.max(struct("basket_size", "basket_id"))["basket_id"].alias(
                "largest_holder"
            ),
            basket_set_hash.alias("holders_digest"),
        )
    )
    candidates = (
        short_pairs.select("item", "other")
        .union(_generate_long_basket_candidates(entries, item_stats, top_k))
        .distinct()
    )

    # For each pair, probe the long baskets of the less frequent item for the more frequent one.
    for item_col in ("item", "other"):
        counts = item_stats.select(
            col("item").alias(item_col), col("n_holders").alias(f"n_{item_col}")
        )
        candidates = balanced_join(candidates, counts, item_col)
    item_is_rarer = col("n_item") <= col("n_other")
    probes = candidates.select(
        "item",
        "other",
        when(item_is_rarer, col("item")).otherwise(col("other")).alias("rarer"),
        when(item_is_rarer, col("other")).otherwise(col("item")).alias("commoner"),
    )
    probes = balanced_join(
        probes, entries.select("basket_id", col("item").alias("rarer")), "rarer"
    )
    basket_items = entries.select("basket_id", col("item").alias("commoner"))
    return balanced_join(
        probes, basket_items, ["basket_id", "commoner"], "left_semi"
    ).select("basket_id", "item", "other")


def _generate_long_basket_candidates(
    entries: DataFrame, item_stats: DataFrame, top_k: int | None
) -> DataFrame:
    """Return a superset of the pairs that occur in at least two long baskets.

    The smaller of two such baskets is neither item's largest, so each item's largest basket is skipped. An item
    whose basket count exceeds the size of its basket is paired with every item there; rarer items are paired only
    within basket overlaps. Items with identical basket sets tie against any partner, so only the first few of
    them can enter a top-k list.
    """
    flagged_stats = item_stats.withColumn("leads", lit(True))
    if top_k is not None:
        top_items = top_k_per_group(
            item_stats, ["holders_digest"], top_k + 1, ["item"]
        ).select("item", "rank")
        flagged_stats = materialize(
            item_stats.join(top_items, "item", "left").withColumn(
                "leads", col("rank").isNotNull()
            )
        )
    item_counts = item_stats.select("item", col("n_holders").alias("count"))
    eligible = balanced_join(
        entries, flagged_stats, "item", key_counts=item_counts
    ).filter("basket_id != largest_holder")
    is_rare = (col("n_holders") <= col("basket_size")).alias("is_rare")
    eligible = materialize(
        eligible.select("basket_id", "basket_size", "item", "leads", is_rare)
    )

    rare = materialize(
        _assign_overlap_groups(eligible.filter("is_rare"), entries, item_counts)
    )
    by_basket = eligible.withColumn("unit", col("basket_id"))
    frequent = by_basket.filter(~col("is_rare"))
    join_sides = [
        (rare, rare),
        (by_basket, frequent),
        (frequent.filter(~col("leads")), by_basket),
    ]
    return union_all(
        _generate_pairs_within_groups(items, partners.filter("leads"))
        for items, partners in join_sides
    )


def _assign_overlap_groups(
    rare: DataFrame, entries: DataFrame, item_counts: DataFrame
) -> DataFrame:
    """Add ``unit``, the group within its basket in which a rare entry is paired.

    A basket is split into one group per overlap with a larger basket, unless a single group yields fewer pairs.
    """
    other_baskets = entries.select(
        "item", col("basket_id").alias("unit"), col("basket_size").alias("unit_size")
    )
    overlaps = balanced_join(rare, other_baskets, "item", key_counts=item_counts)
    overlaps = overlaps.filter(
        "unit_size > basket_size OR (unit_size = basket_size AND unit > basket_id)"
    )
    groups = materialize(
        overlaps.groupBy("basket_id", "unit").count().filter(col("count") > 1)
    )
    split_costs = groups.groupBy("basket_id").agg(
        F.sum(col("count") ** 2).alias("cost")
    )
    basket_costs = split_costs.join(rare.groupBy("basket_id").count(), "basket_id")
    should_split = col("cost") < col("count") ** 2

    split_groups = groups.join(
        basket_costs.filter(should_split), "basket_id", "left_semi"
    )
    split_entries = overlaps.join(
        materialize(split_groups), ["basket_id", "unit"], "left_semi"
    )
    unsplit_entries = balanced_join(
        rare, materialize(basket_costs.filter(~should_split)), "basket_id", "left_semi"
    )
    return split_entries.drop("unit_size").unionByName(
        unsplit_entries.withColumn("unit", col("basket_id"))
    )


def _generate_pairs_within_groups(items: DataFrame, partners: DataFrame) -> DataFrame:
    group_keys = ["basket_id", "unit"]
    partners = materialize(partners.select(*group_keys, col("item").alias("other")))
    pairs = balanced_join(
        items.select(*group_keys, "item").repartition(*group_keys, "item"),
        partners,
        group_keys,
    )
    ordered_pair = least("item", "other").alias("item"), greatest(
        "item", "other"
    ).alias("other")
    return pairs.filter(col("item") != col("other")).select(*ordered_pair)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each ``item, other`` row in both directions."""
    swapped = struct(col("other").alias("item"), col("item").alias("other"))
    extra_cols = [name for name in pairs.columns if name not in ("item", "other")]
    return pairs.select(inline(array(struct("item", "other"), swapped)), *extra_cols)


def rank_cooccurring_items(
    entries: DataFrame, k: int = 10, long_basket: int = LONG_BASKET_THRESHOLD
) -> DataFrame:
    """Rank each item's top ``k`` co-occurring items by number of shared baskets, requiring at least two.

    ``entries`` has ``basket_id, item``. The result has ``item, rank, other, n_baskets, confidence_pct``.
    """
    entries = materialize(entries.select("basket_id", "item").distinct())
    basket_sizes = entries.groupBy("basket_id").agg(count("*").alias("basket_size"))
    long_baskets = basket_sizes.filter(col("basket_size") > long_basket)
    if long_baskets.isEmpty():
        occurrences = generate_short_basket_pairs(
            collect_baskets(entries, "basket_id", distinct=True)
        )
    else:
        long_baskets = materialize(long_baskets)
        short_entries = balanced_join(entries, long_baskets, "basket_id", "left_anti")
        short_pairs = generate_short_basket_pairs(
            materialize(collect_baskets(short_entries, "basket_id", distinct=True))
        )
        long_pairs = generate_long_basket_pairs(
            balanced_join(entries, long_baskets, "basket_id"), short_pairs, k
        )
        occurrences = short_pairs.unionByName(long_pairs.drop("basket_id"))

    pair_counts = occurrences.groupBy("item", "other").agg(
        count("*").alias("n_baskets")
    )
    frequent_pairs = symmetrize_pairs(
        pair_counts.filter(col("n_baskets") >= MIN_SUPPORT_FLOOR)
    )
    ranked = top_k_per_group(frequent_pairs, ["item"], k, [desc("n_baskets"), "other"])
    return ranked.join(entries.groupBy("item").count(), "item").select(
        "item",
        "rank",
        "other",
        "n_baskets",
        confidence_pct("n_baskets", "count").alias("confidence_pct"),
    )
