"""Business filters, review validation, and the three input tables for the analyses.

A join to a large businesses table first scans the reviews to detect skewed keys. Passing ``business_counts``,
a materialized table of ``business_id, count``, lets joins reuse those counts instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platewise.functions.itemsets import normalize_item_name
from platewise.functions.reviews import (
    STATUS_ACCEPTED,
    EXCLUDED_STARS,
    LIKED_STARS,
    has_votes,
    is_valid_stars,
    review_status,
    sentiment_label,
)
from platewise.functions.text import normalize_text
from platewise.functions.values import parse_finite_double, parse_int
from platewise.operators.joins import balanced_join
from platewise.storage import materialize

DEFAULT_CATEGORY = "Restaurants"
DEFAULT_CITY = "Toronto"


def filter_category(
    businesses: DataFrame, substring: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Keep businesses whose categories contain ``substring``. Matching is case-sensitive, and null never matches."""
    return businesses.filter(col("categories").contains(substring))


def filter_city(businesses: DataFrame, substring: str = DEFAULT_CITY) -> DataFrame:
    """Keep businesses whose city contains ``substring``: by default ``East Toronto`` matches, ``toronto`` does not."""
    return businesses.filter(col("city").contains(substring))


def filter_businesses_in_scope(
    businesses: DataFrame, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY
) -> DataFrame:
    """Keep businesses that match both the category and the city."""
    return filter_city(filter_category(businesses, category), city)


def drop_incomplete(
    reviews: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop reviews with a null in any of ``columns``, or by default those with missing vote counts."""
    return (
        reviews.filter(has_votes(reviews.columns))
        if columns is None
        else reviews.dropna(subset=list(columns))
    )


def with_numeric_stars(reviews: DataFrame) -> DataFrame:
    """Parse ``stars`` as a finite double, or null if that fails."""
    return reviews.withColumn("stars", parse_finite_double("stars"))


def filter_valid_stars(
    reviews: DataFrame,
    excluded_stars: Sequence[float] = EXCLUDED_STARS,
    min_useful: int | None = None,
) -> DataFrame:
    """Parse ``stars`` and keep reviews where it is valid, optionally requiring at least ``min_useful`` useful votes."""
    if min_useful is not None:
        reviews = reviews.filter(parse_int("useful") >= min_useful)
    return with_numeric_stars(reviews).filter(is_valid_stars("stars", excluded_stars))


def filter_rating_in(
    reviews: DataFrame, values: Sequence[float] = LIKED_STARS
) -> DataFrame:
    """Keep reviews whose stars are numerically equal to one of ``values``."""
    return reviews.filter(parse_finite_double("stars").isin(*values))


def filter_accepted_reviews(
    reviews: DataFrame, min_useful: int | None = None
) -> DataFrame:
    """Keep reviews that pass both vote and star validation."""
    return filter_valid_stars(drop_incomplete(reviews), min_useful=min_useful)


def filter_rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the reviews that :func:`filter_accepted_reviews` drops."""
    return reviews.filter(
        review_status(parse_finite_double("stars"), reviews.columns) != STATUS_ACCEPTED
    )


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Keep one row per review. Rows sharing a ``review_id`` are identical, so a hash aggregate avoids a sort."""
    return reviews.distinct()


def filter_reviews_in_scope(
    reviews: DataFrame, businesses: DataFrame, business_counts: DataFrame | None = None
) -> DataFrame:
    """Keep the reviews of the given businesses, without adding columns."""
    business_ids = businesses.select("business_id")
    return balanced_join(
        reviews,
        business_ids,
        "business_id",
        "left_semi",
        key_counts=business_counts,
        prefer_hash=True,
    )


def join_businesses(
    reviews: DataFrame, businesses: DataFrame, business_counts: DataFrame | None = None
) -> DataFrame:
    """Inner join reviews to their businesses, dropping reviews with no matching business."""
    return balanced_join(reviews, businesses, "business_id", key_counts=business_counts)


def join_businesses_and_users(
    reviews: DataFrame,
    businesses: DataFrame | None,
    users: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join reviews to ``businesses``, if provided, and to ``users``. Unmatched rows are dropped by default."""
    joined = (
        reviews
        if businesses is None
        else balanced_join(reviews, businesses, "business_id", how)
    )
    return balanced_join(
        joined, users, "user_id", how, key_counts=reviews.groupBy("user_id").count()
    )


def extract_numeric_ratings(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return ``review_id, user_id, business_id, rating`` and ``columns`` for rows whose stars are a finite number."""
    ratings = reviews.select(
        "review_id",
        "user_id",
        "business_id",
        parse_finite_double("stars").alias("rating"),
        *columns,
    )
    return ratings.filter(col("rating").isNotNull())


def prepare_ratings(
    reviews: DataFrame,
    businesses: DataFrame | None,
    users: DataFrame,
    *columns: str,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Build the recommender input: numeric ratings for the given businesses and users, without deduplication.

    ``businesses=None`` disables the business filter. Every consumer scans the result several times, so it is
    materialized with ``store``, by default to a scratch table.
    """
    business_ids = None if businesses is None else businesses.select("business_id")
    ratings = join_businesses_and_users(
        extract_numeric_ratings(reviews, *columns),
        business_ids,
        users.select("user_id"),
        "left_semi",
    )
    return store(
        ratings.select("user_id", "business_id", "review_id", "rating", *columns)
    )


def prepare_documents(
    reviews: DataFrame,
    businesses: DataFrame | None,
    neutral_stars: float | None = None,
    business_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the classifier input: ``review_id, business_id, stars, text, label``, one row per review.

    ``businesses=None`` disables the business filter. Reviews rated exactly ``neutral_stars`` are excluded.
    """
    return _label_reviews(
        reviews, businesses, neutral_stars, "text", business_counts=business_counts
    )


def prepare_labels(reviews: DataFrame, businesses: DataFrame | None) -> DataFrame:
    """Like :func:`prepare_documents`, but omit ``text`` so it is neither read nor compared during deduplication."""
    return _label_reviews(reviews, businesses, None)


def _label_reviews(
    reviews: DataFrame,
    businesses: DataFrame | None,
    neutral_stars: float | None,
    *columns: str,
    business_counts: DataFrame | None = None,
) -> DataFrame:
    labelled = filter_accepted_reviews(reviews).withColumn(
        "label", sentiment_label("stars", neutral=neutral_stars)
    )
    if neutral_stars is not None:
        labelled = labelled.filter(col("label").isNotNull())
    documents = labelled.select("review_id", "business_id", "stars", *columns, "label")
    in_scope = (
        documents
        if businesses is None
        else filter_reviews_in_scope(documents, businesses, business_counts)
    )
    return deduplicate_reviews(in_scope)


def normalized(documents: DataFrame) -> DataFrame:
    """Lowercase and clean the ``text`` column, as the phrase and term operators expect."""
    return documents.withColumn("text", normalize_text("text"))


def filter_liked_visits(
    reviews: DataFrame, liked_stars: Sequence[float] = LIKED_STARS
) -> DataFrame:
    """Return ``user_id, business_id`` for each complete review with a non-null user and a rating in ``liked_stars``."""
    return filter_rating_in(
        drop_incomplete(reviews).dropna(subset="user_id"), liked_stars
    ).select("user_id", "business_id")


def prepare_likes(
    reviews: DataFrame,
    businesses: DataFrame,
    liked_stars: Sequence[float] = LIKED_STARS,
    business_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the basket input: ``user_id`` and the business columns for each liked visit."""
    return join_businesses(
        filter_liked_visits(reviews, liked_stars), businesses, business_counts
    )


def to_basket_items(businesses: DataFrame, *columns: str) -> DataFrame:
    """Return ``business_id``, the normalized name as ``item``, and ``columns``. Null or empty names are dropped."""
    items = businesses.select(
        "business_id", normalize_item_name("name").alias("item"), *columns
    )
    return items.filter(col("item") != "")
