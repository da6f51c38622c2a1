"""Baskets and pairwise association rules, updated incrementally as reviews and basket files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.itemsets import as_itemset, confidence_pct
from platewise.operators.baskets import (
    MIN_SUPPORT_FLOOR,
    collect_baskets,
    explode_items,
    parse_baskets,
)
from platewise.operators.joins import balanced_join
from platewise.operators.pairs import (
    LONG_BASKET_THRESHOLD,
    symmetrize_pairs,
    generate_long_basket_pairs,
    generate_short_basket_pairs,
)
from platewise.operators.reviews import to_basket_items, prepare_likes
from platewise.sources.stored_table import StoredTable
from platewise.storage import materialize
from platewise.streaming.runner import AVAILABLE_NOW, StreamOptions, start_query


class LikedBaskets:
    """Maintains ``baskets``: each user's distinct liked restaurant names. Later bad reviews do not retract likes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self.baskets = StoredTable(
            spark, f"{path}/baskets", "user_id string, items array<string>", ["user_id"]
        )

    def start(
        self,
        reviews: DataFrame,
        restaurants: DataFrame,
        options: StreamOptions = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start or resume the query. Each micro-batch upserts the full basket of every affected user."""
        baskets = collect_baskets(
            prepare_likes(reviews, to_basket_items(restaurants)),
            "user_id",
            distinct=True,
        )
        return start_query(baskets, self.baskets.commit, self._path, options)


class PairRules:
    """Maintains the item and item pair ``counts`` from which :meth:`rules` derives association rules.

    A basket with more than ``long_basket`` items is not expanded into pairs. Its items are stored with
    its ``basket_id``, and its contribution to the pair counts is computed at read time.
    """

    _KEY = ("item", "other", "basket_id", "basket_size")

    def __init__(
        self, spark: SparkSession, path: str, long_basket: int = LONG_BASKET_THRESHOLD
    ) -> None:
        self._path = path
        self._long_basket = long_basket
        schema = "item string, other string, basket_id bigint, basket_size int, n_baskets bigint"
        self.counts = StoredTable(spark, f"{path}/counts", schema, self._KEY)

    def start(
        self, lines: DataFrame, options: StreamOptions = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of ``line_id, line``."""
        baskets = parse_baskets(lines).select(
            "line_id", as_itemset("items").alias("items")
        )
        is_long = size("items") > self._long_basket
        tagged_baskets = baskets.withColumns(
            {
                "basket_id": when(is_long, col("line_id")),
                "basket_size": when(is_long, size("items")),
            }
        )
        items = explode_items(tagged_baskets, "basket_id", "basket_size")
        pairs = generate_short_basket_pairs(
            baskets.select(when(~is_long, col("items")).alias("items"))
        )
        items_and_pairs = items.unionByName(pairs, allowMissingColumns=True)
        counts = items_and_pairs.groupBy(*self._KEY).agg(count("*").alias("n_baskets"))
        return start_query(counts, self.counts.commit, self._path, options)

    def rules(self) -> DataFrame:
        """Return ``antecedent, consequent, n_baskets, confidence_pct`` for pairs in at least two baskets."""
        counts = materialize(self.counts.read())
        pairs = counts.filter(col("other").isNotNull()).select(
            "item", "other", "n_baskets"
        )
        long_basket_items = counts.filter(col("basket_id").isNotNull()).select(
            "basket_id", "basket_size", "item"
        )
        if not long_basket_items.isEmpty():
            long_basket_pairs = generate_long_basket_pairs(
                long_basket_items, pairs
            ).select("item", "other", lit(1))
            pairs = (
                pairs.union(long_basket_pairs)
                .groupBy("item", "other")
                .agg(F.sum("n_baskets").alias("n_baskets"))
            )

        item_counts = (
            counts.filter(col("other").isNull())
            .groupBy("item")
            .agg(F.sum("n_baskets").alias("n_item"))
        )
        frequent_pairs = symmetrize_pairs(
            pairs.filter(col("n_baskets") >= MIN_SUPPORT_FLOOR)
        )
        return balanced_join(frequent_pairs, item_counts, "item").select(
            col("item").alias("antecedent"),
            col("other").alias("consequent"),
            "n_baskets",
            confidence_pct("n_baskets", "n_item").alias("confidence_pct"),
        )
