"""Recommender queries: rating preparation, training, evaluation, inference and baselines."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, to_date, trunc

from platewise.functions.values import parse_finite_double, utc_date
from platewise.jobs.incremental import LatestRatings, UserIdMapping, yearly_batches
from platewise.jobs.recommend import (
    refresh_recommender,
    run_list_evaluation,
    run_tuning,
)
from platewise.operators import baselines, metrics
from platewise.operators.ranking import assign_dense_ids
from platewise.operators.recommender import Recommender, attach_names, fit_recommender
from platewise.operators.reviews import (
    join_businesses_and_users,
    extract_numeric_ratings,
    prepare_ratings,
)
from platewise.operators.splits import RECOMMENDER_SEED, train_test_split
from platewise.parallel import run_concurrently
from platewise.plans.dataset import Dataset
from platewise.storage import new_scratch_path


def scope_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the in-scope restaurants and assign dense 1-based IDs ordered by ``business_id``."""
    restaurants = Dataset(spark, data_dir).restaurants.select(
        "business_id", "name", "city", "categories"
    )
    indexed = assign_dense_ids(restaurants, ["business_id"], "item_idx")
    return indexed.select("business_id", "item_idx", "name", "city", "categories")


def dense_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense 1-based IDs to all users, ordered by ``user_id``."""
    users = Dataset(spark, data_dir).users.select(
        "user_id", col("name").alias("user_name")
    )
    return assign_dense_ids(users, ["user_id"], "user_idx").select(
        "user_id", "user_idx", "user_name"
    )


def build_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings of in-scope restaurants with the dense ID and name of each user and restaurant."""
    restaurants, users = run_concurrently(
        spark,
        lambda: scope_restaurants(spark, data_dir),
        lambda: dense_user_ids(spark, data_dir),
    )
    items = restaurants.select(
        "business_id", "item_idx", col("name").alias("item_name")
    )
    enriched = join_businesses_and_users(
        extract_numeric_ratings(Dataset(spark, data_dir).reviews), items, users
    )
    return enriched.select("user_idx", "item_idx", "user_name", "item_name", "rating")


def incremental_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense IDs to reviewers in yearly batches, keeping existing IDs stable."""
    id_mapping = UserIdMapping(spark, new_scratch_path(spark, "user-ids"))
    for year, batch in yearly_batches(Dataset(spark, data_dir).reviews):
        id_mapping.load(batch, year)
    return id_mapping.table.read()


def merge_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert yearly batches of reviews into a table of the latest rating per user and business."""
    latest_ratings = LatestRatings(spark, new_scratch_path(spark, "latest-ratings"))
    for _, batch in yearly_batches(Dataset(spark, data_dir).reviews):
        latest_ratings.merge(batch)
    return latest_ratings.table.read()


def recommender_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings, export the model for serving, and return the exported user and restaurant factors."""
    return _union_factor_tables(
        _save_and_reload(spark, fit_recommender(Dataset(spark, data_dir).ratings)),
        "factors",
    )


def refresh_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model without the latest month's ratings, then refresh the factors of that month's users."""
    dataset = Dataset(spark, data_dir)
    ratings = prepare_ratings(
        dataset.reviews, dataset.restaurants, dataset.users, "received_at"
    )
    received_date = utc_date("received_at")
    cutoff_date = str(
        ratings.agg(trunc(F.max(received_date), "month")).first()[0]
        or datetime.date.max
    )
    model_path = new_scratch_path(spark, "recommender")
    fit_recommender(ratings.filter(received_date < to_date(lit(cutoff_date)))).save(
        model_path
    )
    _, reviews_path, users_path = _get_input_paths(dataset)
    output_path = new_scratch_path(spark, "refreshed")
    model = refresh_recommender(
        spark, model_path, reviews_path, users_path, output_path, cutoff_date, "parquet"
    )
    return _union_factor_tables(model, "refreshed", "factors")


def heldout_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top 10 against their held-out likes, for the model and the popularity baseline."""
    input_paths = _get_input_paths(Dataset(spark, data_dir))
    per_user, _ = run_list_evaluation(
        spark,
        *input_paths,
        new_scratch_path(spark, "list-quality"),
        file_format="parquet",
    )
    return per_user


def heldout_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of each held-out review whose user and restaurant appear in the training set."""
    train, heldout = _split_ratings(Dataset(spark, data_dir).ratings)
    predictions = fit_recommender(train).predict(heldout.distinct())
    return predictions.select(
        "review_id", "user_id", "business_id", "rating", "prediction"
    )


def recommender_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommender's held-out RMSE with a baseline that always predicts the training mean."""
    train, heldout = _split_ratings(Dataset(spark, data_dir).ratings)
    model, (n_train, train_mean), n_heldout = run_concurrently(
        spark,
        lambda: fit_recommender(train),
        train.agg(count("*"), avg("rating")).first,
        heldout.count,
    )
    mean_rmse = metrics.rmse(lit(train_mean).cast("double")).alias("mean_rmse")
    return metrics.regression_metrics(model.predict(heldout), mean_rmse).select(
        lit(n_train).cast("bigint").alias("n_train"),
        lit(n_heldout).cast("bigint").alias("n_heldout"),
        *("n_scored", "mean_rmse", "rmse", "r2"),
    )


def tune_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two ranks and three regularisation values on one split, flagging the lowest-error trial."""
    input_paths = _get_input_paths(Dataset(spark, data_dir))
    _, trials = run_tuning(
        spark, *input_paths, new_scratch_path(spark, "tuning"), file_format="parquet"
    )
    return trials


def recommend_unvisited_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 restaurants for each user with ratings, excluding those the user has already rated."""
    dataset = Dataset(spark, data_dir)
    recommendations = fit_recommender(dataset.ratings).recommend_for_users(
        exclude=dataset.ratings
    )
    enriched = attach_names(recommendations, dataset.users, dataset.restaurants)
    return enriched.select(
        "user_id", "rank", "user_name", "business_id", "restaurant_name", "score"
    )


def recommend_new_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 users for each rated restaurant, excluding those who have already rated it."""
    dataset = Dataset(spark, data_dir)
    recommendations = fit_recommender(dataset.ratings).recommend_for_restaurants(
        exclude=dataset.ratings
    )
    enriched = attach_names(recommendations, dataset.users, dataset.restaurants)
    return enriched.select(
        "business_id", "rank", "restaurant_name", "user_id", "user_name", "score"
    )


def approx_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 10 restaurants from a similar user's candidates, with about 99% recall."""
    return fit_recommender(Dataset(spark, data_dir).ratings).recommend_approximately()


def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the recommender, then predict ratings for reviews with missing or unparseable stars."""
    dataset = Dataset(spark, data_dir)
    model = _save_and_reload(spark, fit_recommender(dataset.ratings))
    unrated = dataset.reviews.filter(parse_finite_double("stars").isNull())
    return model.predict(
        unrated.select("review_id", "user_id", "business_id").distinct()
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out ratings by cold-start outcome: scored, new user, new restaurant or both new."""
    return baselines.cold_start_outcomes(
        *_split_ratings(Dataset(spark, data_dir).ratings)
    )


def best_rated_unvisited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user, including cold-start users, the 10 highest-rated restaurants they have not rated."""
    dataset = Dataset(spark, data_dir)
    return baselines.best_rated_unvisited(dataset.ratings, dataset.users)


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unvisited restaurants per user, falling back to the highest-rated for cold-start users."""
    dataset = Dataset(spark, data_dir)
    model = fit_recommender(dataset.ratings)
    personalized = model.recommend_for_users(exclude=dataset.ratings).withColumn(
        "source", lit("model")
    )
    fallback = baselines.best_rated_unvisited(
        dataset.ratings, dataset.users.join(model.users, "user_id", "left_anti")
    )
    fallback = fallback.withColumnRenamed("mean_rating", "score").withColumn(
        "source", lit("best_rated")
    )
    return personalized.unionByName(fallback)


def baseline_rating_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the per-restaurant mean baseline on the same held-out ratings as the recommender."""
    return metrics.regression_metrics(
        baselines.mean_rating_predictions(
            *_split_ratings(Dataset(spark, data_dir).ratings)
        )
    )


def _get_input_paths(dataset: Dataset) -> list[str]:
    return [dataset.path(table) for table in ("businesses", "reviews", "reviewers")]


def _union_factor_tables(model: Recommender, *columns: str) -> DataFrame:
    users = model.users.select(lit("user"), "user_id", "n_ratings", *columns)
    restaurants = model.restaurants.select(
        lit("restaurant"), "business_id", "n_ratings", *columns
    )
    return users.union(restaurants).toDF("side", "owner_id", "n_ratings", *columns)


def _split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    return train_test_split(ratings, "review_id", RECOMMENDER_SEED)


def _save_and_reload(spark: SparkSession, model: Recommender) -> Recommender:
    path = new_scratch_path(spark, "recommender")
    model.save(path)
    return Recommender.load(spark, path)
