"""Market basket queries: baskets of liked restaurants, frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, count_distinct, size

from platewise.functions.itemsets import as_itemset, itemset_difference, format_itemset
from platewise.jobs.baskets import export_city_baskets, run_basket_pipeline
from platewise.operators import baskets, containment, itemsets, rules
from platewise.operators.joins import balanced_join
from platewise.operators.pairs import rank_cooccurring_items
from platewise.operators.reviews import prepare_likes
from platewise.operators.splits import BASKET_SEED, train_test_split
from platewise.plans.dataset import Dataset
from platewise.storage import materialize, new_scratch_path

RULE_MIN_COUNT = 5
RULE_MIN_CONFIDENCE_PCT = 50


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's basket of liked restaurant names, with one entry per like."""
    user_baskets = baskets.collect_baskets(Dataset(spark, data_dir).likes, "user_id")
    return user_baskets.select("user_id", *_basket_summary_columns())


def city_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the baskets of all cities, partitioned by city, and return the exported rows."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.path("businesses"), dataset.path("reviews")
    exported = export_city_baskets(
        spark,
        *input_paths,
        new_scratch_path(spark, "city-baskets"),
        file_format="parquet",
    )
    return exported.select("city", "user_id", *_basket_summary_columns()).drop(
        "n_names"
    )


def read_basket_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the unquoted, quoted and bracketed lines of all basket files into one table."""
    return Dataset(spark, data_dir).baskets.select(
        "line_id", "file_name", *_basket_summary_columns()
    )


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of basket sizes, which determines the cost of mining."""
    return baskets.size_distribution(Dataset(spark, data_dir).baskets)


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket count and occurrence count of every item in the basket files."""
    return baskets.item_support(Dataset(spark, data_dir).baskets)


def frequent_liked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant names liked by enough distinct users to meet the automatic support threshold."""
    user_counts = (
        Dataset(spark, data_dir)
        .likes.groupBy("item")
        .agg(count_distinct("user_id").alias("n_baskets"))
    )
    return baskets.frequent_items(materialize(user_counts))


def co_liked_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten restaurants most often co-liked with each restaurant. Chain branches are counted separately."""
    dataset = Dataset(spark, data_dir)
    likes = prepare_likes(dataset.reviews, dataset.restaurants.select("business_id"))
    cooccurrences = rank_cooccurring_items(
        likes.select("user_id", "business_id").toDF("basket_id", "item")
    )
    return cooccurrences.toDF(
        "business_id", "rank", "other_id", "n_users", "confidence_pct"
    )


def bundle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bundle, count the baskets that contain all of its items."""
    dataset = Dataset(spark, data_dir)
    support = containment.itemset_support(
        containment.bundles_to_itemsets(dataset.bundles), dataset.baskets
    )
    return support.select(
        "bundle_id", format_itemset("itemset").alias("itemset"), "n_baskets"
    )


def bundle_basket_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bundle to every basket that contains all of its items, and list the basket's remaining items."""
    dataset = Dataset(spark, data_dir)
    bundles = containment.bundles_to_itemsets(dataset.bundles)
    matches = containment.match_itemsets(
        bundles, dataset.baskets.select("line_id", as_itemset("items").alias("items"))
    )
    return balanced_join(matches, bundles, "itemset").select(
        "bundle_id",
        "line_id",
        format_itemset(itemset_difference("items", "itemset")).alias("other_names"),
        (size("items") > size("itemset")).alias("is_proper"),
    )


def bundle_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each bundle by one item, keeping the extended itemsets that occur in at least two baskets."""
    dataset = Dataset(spark, data_dir)
    return _format_itemsets(
        containment.extend_itemsets(
            containment.bundles_to_itemsets(dataset.bundles), dataset.baskets
        )
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all itemsets, of any size, that meet the automatic support threshold."""
    return _format_itemsets(
        itemsets.frequent_itemsets(Dataset(spark, data_dir).baskets)
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the itemsets with at least 0.5% support from a sample, with counts accurate to within 20%."""
    estimates = itemsets.sampled_itemsets(
        Dataset(spark, data_dir).baskets, min_share=0.005, min_count=5
    )
    return _format_itemsets(estimates).drop("set_size")


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets that have no frequent proper superset."""
    return _format_itemsets(
        itemsets.maximal_itemsets(
            itemsets.frequent_itemsets(Dataset(spark, data_dir).baskets)
        )
    )


def itemset_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent itemsets of liked restaurants, and the rules they generate, by itemset size."""
    user_baskets = baskets.collect_baskets(
        Dataset(spark, data_dir).likes, "user_id", distinct=True
    )
    levels = (
        itemsets.frequent_itemsets(user_baskets)
        .groupBy(size("itemset").alias("set_size"))
        .agg(count("*").alias("n_itemsets"), F.max("n_baskets").alias("top_count"))
    )
    return levels.withColumn(
        "n_rules", col("n_itemsets") * (F.pow(2, "set_size").cast("bigint") - 2)
    )


def reviews_to_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export baskets from the reviews, then mine association rules between liked restaurants, with their confidence."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.path("businesses"), dataset.path("reviews")
    output_paths = new_scratch_path(spark, "baskets"), new_scratch_path(spark, "rules")
    mined_rules = run_basket_pipeline(
        spark, *input_paths, *output_paths, file_format="parquet"
    )
    return rules.format_rules(mined_rules).drop("n_antecedent")


def confident_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules with a minimum support of five baskets and at least 50% confidence, including their counts."""
    frequent = itemsets.frequent_itemsets(
        Dataset(spark, data_dir).baskets, RULE_MIN_COUNT
    )
    return rules.format_rules(
        rules.generate_association_rules(frequent, RULE_MIN_CONFIDENCE_PCT)
    )


def liked_rule_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules supported by at least five users' likes, with lift to distinguish affinity from popularity."""
    user_baskets = materialize(
        baskets.collect_baskets(
            Dataset(spark, data_dir).likes, "user_id", distinct=True
        )
    )
    frequent = itemsets.frequent_itemsets(user_baskets, RULE_MIN_COUNT)
    return rules.format_rules(
        rules.with_lift(
            rules.generate_association_rules(frequent), frequent, user_baskets.count()
        )
    )


def visit_count_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules where single-item support counts every visit, so repeat visits lower that item's rule confidence."""
    mined_rules = rules.generate_association_rules(
        itemsets.frequent_itemsets_by_visits(Dataset(spark, data_dir).baskets)
    )
    return rules.format_rules(mined_rules).select(
        "antecedent", "consequent", "confidence_pct"
    )


def heldout_rule_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules on 80% of the baskets and evaluate their confidence on the held-out 20%."""
    train, heldout = train_test_split(
        Dataset(spark, data_dir).baskets, "line_id", BASKET_SEED
    )
    return rules.format_rules(
        rules.validate_rules(itemsets.frequent_itemsets(train), heldout)
    )


def rule_based_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the high-confidence rules to each basket and suggest up to ten items it does not already contain."""
    basket_lines = Dataset(spark, data_dir).baskets.select("line_id", "items")
    frequent = itemsets.frequent_itemsets(basket_lines, RULE_MIN_COUNT)
    strong_rules = rules.generate_association_rules(
        frequent, RULE_MIN_CONFIDENCE_PCT, single_consequent=True
    )
    return rules.suggest_items(basket_lines, strong_rules).select(
        "line_id", "rank", "item", "confidence_pct"
    )


def _basket_summary_columns() -> list[Column]:
    return [
        format_itemset("items").alias("item_names"),
        size("items").alias("n_names"),
        size(array_distinct("items")).alias("n_distinct"),
    ]


def _format_itemsets(df: DataFrame) -> DataFrame:
    return df.select(
        format_itemset("itemset").alias("itemset"),
        size("itemset").alias("set_size"),
        "n_baskets",
    )
