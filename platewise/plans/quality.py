"""Data quality and exploration queries: profiling, validation, previews and per-city counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    when,
)

from platewise.functions.reviews import NEUTRAL_STARS
from platewise.functions.values import parse_finite_double, parse_int
from platewise.jobs.load import load_review_records
from platewise.operators import profiling
from platewise.operators.joins import union_all
from platewise.operators.ranking import top_n_distinct_rows
from platewise.operators.reviews import (
    filter_accepted_reviews,
    deduplicate_reviews,
    filter_category,
    join_businesses,
    join_businesses_and_users,
    prepare_labels,
    filter_reviews_in_scope,
)
from platewise.operators.sketches import estimate_distinct
from platewise.operators.splits import RECOMMENDER_SEED, SENTIMENT_SEED, is_held_out
from platewise.plans.dataset import Dataset
from platewise.sources.schemas import REVIEW_EXPORT_SCHEMA
from platewise.storage import new_scratch_path

PREVIEW_ROWS = 20


def table_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or ``NaN`` values in every column of the three raw tables."""
    dataset = Dataset(spark, data_dir)
    tables = {
        "businesses": dataset.businesses,
        "reviews": dataset.reviews,
        "reviewers": dataset.users,
    }
    return union_all(
        profiling.profile_nulls(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def joined_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values per column after joining reviews to in-scope restaurants."""
    dataset = Dataset(spark, data_dir)
    restaurants = dataset.restaurants.select(
        "business_id", "name", "is_open", "categories"
    )
    return profiling.profile_joined_nulls(
        dataset.reviews.select(REVIEW_EXPORT_SCHEMA.names), restaurants
    )


def review_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses and reviews remaining after each filter used to build the sentiment corpus."""
    dataset = Dataset(spark, data_dir)
    return profiling.count_funnel_stages(dataset.businesses, dataset.reviews)


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned, unreferenced and duplicate keys, whose rows inner joins would silently drop or repeat."""
    dataset = Dataset(spark, data_dir)
    return profiling.check_key_integrity(
        dataset.businesses, dataset.reviews, dataset.users
    )


def top_restaurant_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 cities by restaurant count, to help choose one for analysis."""
    return profiling.rank_top_cities(
        filter_category(Dataset(spark, data_dir).businesses), out="n_restaurants"
    )


def reviews_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restaurant reviews and reviewed restaurants per city."""
    dataset = Dataset(spark, data_dir)
    review_counts = (
        dataset.reviews.groupBy("business_id")
        .count()
        .join(filter_category(dataset.businesses), "business_id")
    )
    return review_counts.groupBy("city").agg(
        F.sum("count").alias("n_reviews"), count("*").alias("n_restaurants")
    )


def approx_users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct restaurant reviewers per city, to size each city's ratings matrix."""
    dataset = Dataset(spark, data_dir)
    review_keys = dataset.reviews.select("user_id", "business_id").dropna()
    with_city = join_businesses(
        review_keys, filter_category(dataset.businesses).select("business_id", "city")
    )
    return with_city.groupBy("city").agg(estimate_distinct("user_id").alias("n_users"))


def label_balance_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of restaurant reviews per city, including neutral reviews labelled negative."""
    dataset = Dataset(spark, data_dir)
    aggregations = {
        "n_documents": count("*"),
        "n_positive": F.sum("label"),
        "n_neutral": count_if(col("stars") == NEUTRAL_STARS),
    }
    per_business = (
        prepare_labels(dataset.reviews, businesses=None)
        .groupBy("business_id")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )
    with_city = per_business.join(filter_category(dataset.businesses), "business_id")
    per_city = with_city.groupBy("city").agg(
        *(F.sum(name).alias(name) for name in aggregations)
    )
    return per_city.withColumn("positive_share", col("n_positive") / col("n_documents"))


def valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with non-null vote counts and a valid star rating, across all businesses."""
    return filter_accepted_reviews(Dataset(spark, data_dir).reviews).select(
        "review_id", "user_id", "business_id", "stars"
    )


def useful_reviews_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reviews of in-scope restaurants with at least one ``useful`` vote."""
    dataset = Dataset(spark, data_dir)
    useful_reviews = filter_reviews_in_scope(
        filter_accepted_reviews(dataset.reviews, min_useful=1), dataset.restaurants
    )
    return useful_reviews.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        parse_int("useful").alias("useful"),
        "text",
    )


def reviews_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich reviews with the business name, city and user name."""
    dataset = Dataset(spark, data_dir)
    businesses = dataset.businesses.select(
        "business_id", col("name").alias("business_name"), "city"
    )
    users = dataset.users.select("user_id", col("name").alias("user_name"))
    enriched = join_businesses_and_users(
        dataset.reviews.withColumn("rating", parse_finite_double("stars")),
        businesses,
        users,
    )
    return enriched.select(
        "review_id",
        "user_id",
        "business_id",
        "user_name",
        "business_name",
        "city",
        "rating",
    )


def latest_reviews_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest reviews. Ranking uses only ID and timestamp to avoid shuffling other reviews' text."""
    reviews = Dataset(spark, data_dir).reviews
    timestamps = reviews.select("review_id", "posted_at")
    latest = top_n_distinct_rows(
        timestamps, PREVIEW_ROWS, [desc_nulls_last("posted_at"), "review_id"]
    )
    preview = deduplicate_reviews(
        reviews.join(broadcast(latest.select("review_id", "rank")), "review_id")
    )
    return preview.select(
        "rank", "review_id", "business_id", "posted_at", "stars", "text"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's train/test assignment for the recommender and the sentiment classifier."""
    seeds = {"recommender_split": RECOMMENDER_SEED, "sentiment_split": SENTIMENT_SEED}
    split_columns = {
        name: when(is_held_out("review_id", seed), "test").otherwise("train")
        for name, seed in seeds.items()
    }
    return (
        Dataset(spark, data_dir)
        .reviews.select("review_id")
        .distinct()
        .withColumns(split_columns)
    )


def parse_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw review records and return the accepted and quarantined rows with their validation status."""
    records_path = Dataset(spark, data_dir).path("review_records")
    records = load_review_records(
        spark, records_path, new_scratch_path(spark, "records")
    )
    columns = [
        "record_id",
        "status",
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "review_date",
        "text",
    ]
    return records.accepted.select(columns).union(records.quarantine.select(columns))
