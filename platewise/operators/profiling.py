"""Data-quality reports: missing values, filter funnels, key integrity and counts per city."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from platewise.functions.reviews import VOTES_FLAG, has_votes, is_valid_stars
from platewise.functions.values import parse_finite_double, is_missing
from platewise.operators.joins import union_all
from platewise.operators.ranking import top_n_rows
from platewise.operators.reviews import (
    DEFAULT_CATEGORY,
    DEFAULT_CITY,
    filter_businesses_in_scope,
    join_businesses,
)

_NAN_CAPABLE_TYPES = ("string", "float", "double")


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count each column's null or ``NaN`` values in one pass, returning ``column_name, n_rows, n_missing``."""

    def profile_column(name: str, data_type: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            count_if(_is_null_or_nan(name, data_type)).alias("n_missing"),
        )

    profiles = array(
        *(
            profile_column(name, data_type)
            for name, data_type in df.dtypes
            if name != VOTES_FLAG
        )
    )
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def profile_joined_nulls(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Profile nulls in reviews joined to their businesses. On a name collision, the review column is profiled."""

    def to_presence_flags(df: DataFrame) -> DataFrame:
        """Replace every column except the join key with a presence flag to minimise the data shuffled."""
        flags = {
            name: when(~_is_null_or_nan(name, dtype), True)
            for name, dtype in df.dtypes
            if name != "business_id"
        }
        return df.withColumns(flags)

    review_cols = [name for name in reviews.columns if name != "business_id"]
    return profile_nulls(
        join_businesses(
            to_presence_flags(reviews), to_presence_flags(businesses.drop(*review_cols))
        )
    )


def count_by_city(df: DataFrame, out: str = "count") -> DataFrame:
    """Count rows per city. City names are matched exactly, and nulls form their own group."""
    return df.groupBy("city").agg(F.count("*").alias(out))


def rank_top_cities(df: DataFrame, k: int = 20, out: str = "count") -> DataFrame:
    """Rank the ``k`` cities with the most rows, breaking ties by city name."""
    return top_n_rows(count_by_city(df, out), k, [desc(out), "city"]).select(
        "rank", "city", out
    )


def count_funnel_stages(
    businesses: DataFrame,
    reviews: DataFrame,
    category: str = DEFAULT_CATEGORY,
    city: str = DEFAULT_CITY,
) -> DataFrame:
    """Return ``stage, n_rows`` with the rows remaining after each filter used to build the sentiment corpus.

    Reviews are scanned once and pre-aggregated per business before the join.
    """
    in_category = col("categories").contains(category)
    business_stages = {
        "businesses": F.count("*"),
        "restaurants": count_if(in_category),
        "city_restaurants": count_if(in_category & col("city").contains(city)),
    }
    per_business = reviews.groupBy("business_id").agg(
        F.count("*").alias("n_reviews"),
        count_if(has_votes(reviews.columns)).alias("n_complete"),
        count_if(
            has_votes(reviews.columns) & is_valid_stars(parse_finite_double("stars"))
        ).alias("n_valid"),
    )
    in_scope = filter_businesses_in_scope(businesses, category, city).select(
        "business_id", lit(1).alias("chosen")
    )
    review_stages = {
        "reviews": F.sum("n_reviews"),
        "complete": F.sum("n_complete"),
        "valid_stars": F.sum("n_valid"),
        "in_scope": F.sum(col("n_valid") * col("chosen")),
    }
    stages = [
        _aggregate_named_counts(businesses, business_stages),
        _aggregate_named_counts(
            per_business.join(in_scope, "business_id", "left"), review_stages
        ),
    ]
    return union_all(stages).toDF("stage", "n_rows")


def check_key_integrity(
    businesses: DataFrame, reviews: DataFrame, users: DataFrame
) -> DataFrame:
    """Return ``finding, n`` with counts of the rows that inner joins of the three tables would drop or duplicate."""
    rows_per_review = reviews.groupBy("review_id", "user_id", "business_id").count()
    pair_counts = rows_per_review.groupBy("user_id", "business_id").agg(
        F.count("*").alias("n_reviews"), F.sum("count").alias("n_rows")
    )
    has_both_keys = col("user_id").isNotNull() & col("business_id").isNotNull()
    duplicate_counts = {
        "repeated_rows": F.sum(col("n_rows") - col("n_reviews")),
        "repeat_pairs": count_if(has_both_keys & (col("n_reviews") > 1)),
    }
    findings = [
        _aggregate_named_counts(pair_counts, duplicate_counts),
        _count_key_violations(reviews, users, "user", unused="idle_reviewers"),
        _count_key_violations(
            reviews, businesses, "business", unused="unreviewed_businesses"
        ),
    ]
    return union_all(findings).toDF("finding", "n")


def _count_key_violations(
    reviews: DataFrame, dimension: DataFrame, entity: str, unused: str
) -> DataFrame:
    key = f"{entity}_id"
    key_counts = (
        reviews.groupBy(key)
        .count()
        .join(dimension.select(key, lit(True).alias("known")), key, "full")
    )
    is_null = col(key).isNull()
    findings = {
        f"null_{entity}": F.sum(when(is_null, col("count"))),
        f"unknown_{entity}": F.sum(
            when(~is_null & col("known").isNull(), col("count"))
        ),
        unused: count_if(col("count").isNull()),
    }
    return _aggregate_named_counts(key_counts, findings)


def _aggregate_named_counts(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    """Compute several aggregates in one pass and unpivot them to one row each. An empty table yields zeros."""
    totals = df.agg(
        *(coalesce(count, lit(0)).alias(name) for name, count in counts.items())
    )
    return totals.unpivot([], list(counts), "name", "count")


def _is_null_or_nan(name: str, data_type: str) -> Column:
    column = col(f"`{name}`")
    return is_missing(column) if data_type in _NAN_CAPABLE_TYPES else column.isNull()
