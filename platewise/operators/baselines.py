"""Model-free baselines: mean predictions, cold-start statistics and fallback recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from platewise.functions.values import rounded_sort_key
from platewise.operators.joins import balanced_join
from platewise.operators.ranking import assign_dense_ids
from platewise.operators.reviews import join_businesses_and_users
from platewise.parallel import run_concurrently
from platewise.storage import materialize

POSITIONS_PER_PAGE = 1_024


def mean_rating_predictions(train: DataFrame, heldout: DataFrame) -> DataFrame:
    """Predict the restaurant's training mean for each held-out rating whose user and restaurant are in ``train``."""
    means, users = run_concurrently(
        train.sparkSession,
        lambda: materialize(
            train.groupBy("business_id").agg(avg("rating").alias("prediction"))
        ),
        lambda: materialize(train.select("user_id").distinct()),
    )
    return join_businesses_and_users(heldout, means, users)


def positive_share_scores(documents: DataFrame, is_held_out: Column) -> DataFrame:
    """Score held-out documents by the positive-label rate of their restaurant's training documents.

    A single aggregation covers both splits, which avoids a join. Each ``score, label`` row of the result
    is weighted by ``n_documents``. Restaurants with no training documents are dropped.
    """
    held_out = col("held_out")
    label = col("label")
    outcomes = [
        struct(
            lit(value).alias("label"),
            count_if(held_out & (label == value)).alias("n_documents"),
        )
        for value in (0, 1)
    ]
    per_restaurant = (
        documents.withColumn("held_out", is_held_out)
        .groupBy("business_id")
        .agg(
            avg(when(~held_out, label)).alias("score"),
            array(*outcomes).alias("outcomes"),
        )
    )
    scored = per_restaurant.filter(col("score").isNotNull()).select(
        "score", inline("outcomes")
    )
    return scored.filter(col("n_documents") > 0)


def cold_start_outcomes(train: DataFrame, heldout: DataFrame) -> DataFrame:
    """Count held-out ratings by whether their user and restaurant are in ``train``: ``outcome, n_ratings, share``."""

    def get_seen_keys(key: str) -> DataFrame:
        return materialize(train.select(key).distinct()).withColumn(
            f"seen_{key}", lit(True)
        )

    seen_keys = run_concurrently(
        train.sparkSession,
        lambda: get_seen_keys("business_id"),
        lambda: get_seen_keys("user_id"),
    )
    heldout = join_businesses_and_users(heldout, *seen_keys, "left")
    user_seen = col("seen_user_id").isNotNull()
    restaurant_seen = col("seen_business_id").isNotNull()
    outcomes = {
        "scored": user_seen & restaurant_seen,
        "new_user": ~user_seen & restaurant_seen,
        "new_restaurant": user_seen & ~restaurant_seen,
        "both_new": ~user_seen & ~restaurant_seen,
    }
    counts = [count_if(condition).alias(name) for name, condition in outcomes.items()]
    unpivoted = heldout.agg(count("*").alias("total"), *counts).unpivot(
        "total", list(outcomes), "outcome", "n_ratings"
    )
    return unpivoted.select(
        "outcome", "n_ratings", try_divide("n_ratings", "total").alias("share")
    )


def best_rated_unvisited(
    ratings: DataFrame,
    users: DataFrame,
    k: int = 10,
    min_ratings: int = 5,
    page_size: int = POSITIONS_PER_PAGE,
) -> DataFrame:
    """Return the ``k`` highest-rated restaurants that each user has not rated, with their ``mean_rating``."""
    means = ratings.groupBy("business_id").agg(
        avg("rating").alias("mean_rating"), count("*").alias("n")
    )
    order = [rounded_sort_key("mean_rating").desc(), "business_id"]
    ranking = assign_dense_ids(
        means.filter(col("n") >= min_ratings).drop("n"), order, "position", start=0
    )
    return _top_k_unvisited(ranking, ratings, users, k, page_size)


def most_rated_unvisited(
    ratings: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequently rated restaurants that each user has not rated, with their ``n_ratings``."""
    counts = ratings.groupBy("business_id").agg(count("*").alias("n_ratings"))
    ranking = assign_dense_ids(
        counts, [desc("n_ratings"), "business_id"], "position", start=0
    )
    return _top_k_unvisited(ranking, ratings, users, k, POSITIONS_PER_PAGE)


def _top_k_unvisited(
    ranking: DataFrame, ratings: DataFrame, users: DataFrame, k: int, page_size: int
) -> DataFrame:
    """Return ``user_id, rank`` and the ranking's columns for the top ``k`` restaurants each user has not rated.

    A user with n visits has ``k`` unvisited restaurants in the first n + k positions, so the cost is linear in
    users and ratings. The ranking is paginated, and later pages are read only for users who exhaust the first.
    """
    page_size = max(page_size, k)
    positions = ranking.select("business_id", "position")
    visits = balanced_join(
        ratings.select("user_id", "business_id"), positions, "business_id"
    )
    page = floor(col("position") / page_size).cast("int").alias("page")
    visited = materialize(
        visits.groupBy("user_id", page).agg(collect_set("position").alias("taken"))
    )

    first_pages = users.select("user_id").join(
        visited.filter(col("page") == 0), "user_id", "left"
    )
    first_pages = first_pages.withColumns({"page": lit(0), "n_found": lit(0)})
    pages = first_pages.unionByName(
        _remaining_pages(visited, k, page_size).join(users, "user_id", "left_semi")
    )

    visited_on_page = coalesce("taken", array())
    start = col("page") * page_size
    candidates = sequence(
        start, start + least(size(visited_on_page) + k, lit(page_size)) - 1
    )
    unvisited = F.slice(
        array_except(candidates, visited_on_page), 1, k - col("n_found")
    )
    selected = pages.select(
        "user_id", "n_found", posexplode(unvisited).alias("place", "position")
    )
    rank = (col("n_found") + col("place") + 1).alias("rank")
    return balanced_join(selected, ranking, "position").select(
        "user_id", rank, *ranking.drop("position").columns
    )


def _remaining_pages(visited: DataFrame, k: int, page_size: int) -> DataFrame:
    """Return the pages each user needs beyond the first, with ``n_found`` unvisited positions on earlier pages."""
    last_page = (
        floor((F.sum(size("taken")) + k - 1) / page_size).cast("int").alias("last_page")
    )
    multi_page_users = (
        visited.groupBy("user_id").agg(last_page).filter(col("last_page") > 0)
    )
    pages = multi_page_users.select(
        "user_id", explode(sequence(lit(0), "last_page")).alias("page")
    )
    n_unvisited = page_size - size(coalesce("taken", array()))
    n_found = (
        F.sum(n_unvisited).over(Window.partitionBy("user_id").orderBy("page"))
        - n_unvisited
    )
    page_counts = pages.join(visited, ["user_id", "page"], "left").withColumn(
        "n_found", n_found.cast("int")
    )
    return page_counts.filter((col("page") > 0) & (col("n_found") < k))
