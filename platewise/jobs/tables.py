"""Jobs that load CSV exports into typed tables for all cities and derive the analysis tables for one city."""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from platewise.functions.reviews import VOTES_FLAG, has_votes
from platewise.jobs.load import load_businesses, load_reviews, load_users
from platewise.operators.reviews import (
    DEFAULT_CATEGORY,
    DEFAULT_CITY,
    filter_businesses_in_scope,
    prepare_documents,
    prepare_likes,
    prepare_ratings,
    filter_reviews_in_scope,
)
from platewise.parallel import run_concurrently
from platewise.sources.csv_tables import read_businesses, read_reviews, read_users
from platewise.storage import job_output, materialize, require_path_absent


@dataclass(frozen=True)
class AnalysisTables:
    """Outputs of :func:`derive_analysis_tables`. Each field is written to the subdirectory of the same name."""

    ratings: DataFrame
    documents: DataFrame
    likes: DataFrame
    contributions: DataFrame


def build_analysis_tables(
    spark: SparkSession,
    businesses_path: str,
    reviews_path: str,
    users_path: str,
    output_path: str,
    category: str = DEFAULT_CATEGORY,
    city: str = DEFAULT_CITY,
) -> AnalysisTables:
    """Load the CSV exports into the ``typed`` subdirectory, then write one city's analysis tables to ``derived``."""
    require_path_absent(spark, output_path)
    typed_path = f"{output_path}/typed"
    run_concurrently(
        spark,
        lambda: load_businesses(spark, businesses_path, f"{typed_path}/businesses"),
        lambda: load_reviews(spark, reviews_path, f"{typed_path}/reviews"),
        lambda: load_users(spark, users_path, f"{typed_path}/users"),
    )
    return derive_analysis_tables(
        spark, typed_path, f"{output_path}/derived", category, city
    )


def derive_analysis_tables(
    spark: SparkSession,
    typed_path: str,
    output_path: str,
    category: str = DEFAULT_CATEGORY,
    city: str = DEFAULT_CITY,
) -> AnalysisTables:
    """Write a city's ratings, labelled documents, likes and per-restaurant statistics from the typed tables.

    The rows are the same as if they had been derived directly from the CSV files.
    """
    with job_output(spark, output_path) as save:
        restaurants = filter_businesses_in_scope(
            read_businesses(spark, f"{typed_path}/businesses", "parquet"),
            category,
            city,
        )
        restaurants = restaurants.select("business_id", "name")
        reviews = read_reviews(spark, f"{typed_path}/reviews", "parquet")
        users = read_users(spark, f"{typed_path}/users", "parquet")
        review_counts = materialize(reviews.groupBy("business_id").count())
        # Ratings and likes share the city's materialised reviews. Omit the text, which only the documents need.
        votes_flag = has_votes(reviews.columns).alias(VOTES_FLAG)
        interactions = reviews.select(
            "review_id", "user_id", "business_id", "stars", votes_flag
        )
        interactions = materialize(
            filter_reviews_in_scope(interactions, restaurants, review_counts)
        )
        tables = run_concurrently(
            spark,
            lambda: prepare_ratings(
                interactions, None, users, store=functools.partial(save, "ratings")
            ),
            lambda: save(
                "documents",
                prepare_documents(reviews, restaurants, business_counts=review_counts),
            ),
            lambda: save(
                "likes",
                prepare_likes(interactions, restaurants, business_counts=review_counts),
            ),
        )
        return AnalysisTables(
            *tables,
            save(
                "contributions",
                _counts_per_restaurant(restaurants, review_counts, *tables),
            ),
        )


def _counts_per_restaurant(
    restaurants: DataFrame,
    review_counts: DataFrame,
    ratings: DataFrame,
    documents: DataFrame,
    likes: DataFrame,
) -> DataFrame:
    """Compute per-restaurant statistics, aggregating before the joins to avoid skew from popular restaurants."""
    aggregations = [
        (ratings, {"n_ratings": count("*"), "mean_rating": avg("rating")}),
        (documents, {"n_documents": count("*"), "n_positive": F.sum("label")}),
        (likes, {"n_likes": count("*"), "n_fans": count_distinct("user_id")}),
    ]
    restaurants = restaurants.join(
        review_counts.withColumnRenamed("count", "n_reviews"), "business_id", "left"
    )
    for df, agg_exprs in aggregations:
        per_restaurant = df.groupBy("business_id").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        restaurants = restaurants.join(per_restaurant, "business_id", "left")
    return restaurants.fillna(
        0, [name for name in restaurants.columns if name.startswith("n_")]
    )
