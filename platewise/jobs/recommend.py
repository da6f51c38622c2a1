"""Jobs that train, tune, evaluate and refresh the recommender, and write top-k lists for users and restaurants."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, lit, to_date, when

from platewise.functions.reviews import LIKED_STARS
from platewise.functions.values import is_missing, table_literal, utc_date
from platewise.operators.baselines import most_rated_unvisited
from platewise.operators.joins import union_all
from platewise.operators.metrics import top_k_metrics, regression_metrics
from platewise.operators.profiling import count_by_city, profile_joined_nulls
from platewise.operators.recommender import (
    GRID_RANKS,
    GRID_REG_PARAMS,
    DEFAULT_MAX_ITER,
    NUM_RECOMMENDATIONS,
    DEFAULT_RANK,
    DEFAULT_REG_PARAM,
    Recommender,
    attach_names,
    fit_recommender,
    tune_recommender,
)
from platewise.operators.reviews import (
    DEFAULT_CATEGORY,
    DEFAULT_CITY,
    filter_category,
    filter_city,
    prepare_ratings,
)
from platewise.operators.splits import RECOMMENDER_SEED, train_test_split
from platewise.parallel import run_concurrently
from platewise.sources.csv_tables import (
    materialize_if_csv,
    read_businesses,
    read_reviews,
    read_users,
)
from platewise.storage import job_output, materialize


@dataclass(frozen=True)
class RecommenderReport:
    """Outputs of a recommender job. Each field is written to the subdirectory of the same name."""

    model: Recommender
    restaurants_per_city: DataFrame
    missing_values: DataFrame
    metrics: DataFrame
    for_users: DataFrame
    for_restaurants: DataFrame


class _RecommenderInputs(NamedTuple):
    in_category: DataFrame
    restaurants: DataFrame
    reviews: DataFrame
    users: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        category: str,
        city: str,
        file_format: str,
    ) -> _RecommenderInputs:
        readers = (read_businesses, read_reviews, read_users)
        businesses, reviews, users = (
            reader(spark, path, file_format) for reader, path in zip(readers, paths)
        )
        # These jobs only check whether the review text is missing, so discard its content.
        reviews = reviews.withColumn("text", when(~is_missing("text"), ""))
        in_category, reviews, users = materialize_if_csv(
            file_format, filter_category(businesses, category), reviews, users
        )
        return cls(in_category, filter_city(in_category, city), reviews, users)

    def ratings(self) -> DataFrame:
        return prepare_ratings(self.reviews, self.restaurants, self.users)


def run_recommender(
    spark: SparkSession,
    businesses_path: str,
    reviews_path: str,
    users_path: str,
    output_path: str,
    category: str = DEFAULT_CATEGORY,
    city: str = DEFAULT_CITY,
    k: int = NUM_RECOMMENDATIONS,
    rank: int = DEFAULT_RANK,
    reg: float = DEFAULT_REG_PARAM,
    max_iter: int = DEFAULT_MAX_ITER,
    user_ids: Sequence[str] | None = None,
    business_ids: Sequence[str] | None = None,
    file_format: str = "csv",
) -> RecommenderReport:
    """Train and evaluate a recommender on an 80/20 split of a city's ratings, and write its recommendations.

    Recommends ``k`` restaurants per user and ``k`` users per restaurant, optionally restricted to ``user_ids``
    and ``business_ids``. Results are sorted by user or restaurant name, then by descending score. The test RMSE
    and R-squared exclude cold-start users and restaurants.
    """

    def train(ratings: DataFrame) -> tuple[Recommender, DataFrame]:
        train_df, test_df = _split_ratings(ratings)
        model = fit_recommender(train_df, rank, reg, max_iter)
        return model, regression_metrics(model.predict(test_df))

    with job_output(spark, output_path) as save:
        inputs = _RecommenderInputs.read(
            spark,
            (businesses_path, reviews_path, users_path),
            category,
            city,
            file_format,
        )
        return _train_and_report(
            inputs, train, save, f"{output_path}/model", k, user_ids, business_ids
        )


def run_tuned_recommender(
    spark: SparkSession,
    businesses_path: str,
    reviews_path: str,
    users_path: str,
    output_path: str,
    category: str = DEFAULT_CATEGORY,
    city: str = DEFAULT_CITY,
    k: int = NUM_RECOMMENDATIONS,
    ranks: Sequence[int] = GRID_RANKS,
    regs: Sequence[float] = GRID_REG_PARAMS,
    max_iter: int = DEFAULT_MAX_ITER,
    user_ids: Sequence[str] | None = None,
    business_ids: Sequence[str] | None = None,
    file_format: str = "csv",
) -> RecommenderReport:
    """Run a grid search, refit on all ratings with the best hyperparameters, and write the recommendations.

    The output matches :func:`run_recommender`, except that ``metrics`` holds the grid search trials.
    """

    def train(ratings: DataFrame) -> tuple[Recommender, DataFrame]:
        best_model, trials = tune_recommender(
            *_split_ratings(ratings), ranks, regs, max_iter
        )
        return (
            fit_recommender(ratings, best_model.rank, best_model.reg, max_iter),
            trials,
        )

    with job_output(spark, output_path) as save:
        inputs = _RecommenderInputs.read(
            spark,
            (businesses_path, reviews_path, users_path),
            category,
            city,
            file_format,
        )
        return _train_and_report(
            inputs, train, save, f"{output_path}/model", k, user_ids, business_ids
        )


def run_tuning(
    spark: SparkSession,
    businesses_path: str,
    reviews_path: str,
    users_path: str,
    output_path: str,
    category: str = DEFAULT_CATEGORY,
    city: str = DEFAULT_CITY,
    ranks: Sequence[int] = GRID_RANKS,
    regs: Sequence[float] = GRID_REG_PARAMS,
    max_iter: int = DEFAULT_MAX_ITER,
    file_format: str = "csv",
) -> tuple[Recommender, DataFrame]:
    """Grid search rank and regularisation on a single split, and select the model with the lowest error.

    Returns the best model and the trial results, and writes them to the ``model`` and ``trials`` subdirectories.
    """
    with job_output(spark, output_path) as save:
        inputs = _RecommenderInputs.read(
            spark,
            (businesses_path, reviews_path, users_path),
            category,
            city,
            file_format,
        )
        best_model, trials = tune_recommender(
            *_split_ratings(inputs.ratings()), ranks, regs, max_iter
        )
        return best_model.save(f"{output_path}/model"), save("trials", trials)


def run_list_evaluation(
    spark: SparkSession,
    businesses_path: str,
    reviews_path: str,
    users_path: str,
    output_path: str,
    category: str = DEFAULT_CATEGORY,
    city: str = DEFAULT_CITY,
    k: int = NUM_RECOMMENDATIONS,
    rank: int = DEFAULT_RANK,
    reg: float = DEFAULT_REG_PARAM,
    file_format: str = "csv",
) -> tuple[DataFrame, DataFrame]:
    """Compare the model with a popularity baseline by precision and recall at ``k`` on held-out likes.

    Candidates and ground truth are limited to restaurants in the training set that the user has not rated in it.
    Returns per-user metrics and per-method means, and writes them to the ``per_user`` and ``summary`` subdirectories.
    """
    key_cols = ["user_id", "business_id"]
    with job_output(spark, output_path) as save:
        inputs = _RecommenderInputs.read(
            spark,
            (businesses_path, reviews_path, users_path),
            category,
            city,
            file_format,
        )
        train_df, test_df = _split_ratings(inputs.ratings())
        model = fit_recommender(train_df, rank, reg)
        test_likes = (
            test_df.filter(col("rating").isin(*LIKED_STARS)).select(key_cols).distinct()
        )
        ground_truth = materialize(
            model.predict(test_likes)
            .select(key_cols)
            .subtract(train_df.select(key_cols).distinct())
        )
        users = ground_truth.select("user_id").distinct()
        recs_by_method = {
            "model": model.recommend_for_users(k, users, exclude=train_df),
            "popular": most_rated_unvisited(train_df, users, k),
        }
        metric_dfs = (
            top_k_metrics(recs_by_method[name], ground_truth, k).select(
                lit(name).alias("method"), "*"
            )
            for name in recs_by_method
        )
        per_user = save("per_user", union_all(metric_dfs))
        means = (
            avg(name).alias(name) for name in (f"precision_at_{k}", f"recall_at_{k}")
        )
        return per_user, save(
            "summary",
            per_user.groupBy("method").agg(count("*").alias("n_users"), *means),
        )


def refresh_recommender(
    spark: SparkSession,
    model_path: str,
    reviews_path: str,
    users_path: str,
    output_path: str,
    since: str,
    file_format: str = "csv",
) -> Recommender:
    """Write a copy of a saved model with updated factors for users with reviews received on or after ``since``.

    The reviews must have a ``received_at`` column and include those users' earlier reviews. Restaurant factors
    are unchanged.
    """
    with job_output(spark, output_path):
        model = Recommender.load(spark, model_path)
        reviews, users = read_reviews(spark, reviews_path, file_format), read_users(
            spark, users_path, file_format
        )
        reviews = reviews.drop("text").withColumn(
            "received_at", col("received_at").try_cast("timestamp")
        )
        reviews, users = materialize_if_csv(file_format, reviews, users)
        is_new = utc_date("received_at") >= to_date(lit(since))
        return model.refreshed(
            prepare_ratings(reviews, model.restaurants, users, "received_at"), is_new
        ).save(output_path)


def _split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    return train_test_split(ratings, "review_id", RECOMMENDER_SEED)


def _train_and_report(
    inputs: _RecommenderInputs,
    train: Callable[[DataFrame], tuple[Recommender, DataFrame]],
    save: Callable[[str, DataFrame], DataFrame],
    model_path: str,
    k: int,
    user_ids: Sequence[str] | None,
    business_ids: Sequence[str] | None,
) -> RecommenderReport:
    """Profile the inputs, fit a model with ``train``, and write the profiles, model, metrics and recommendations."""
    spark = inputs.reviews.sparkSession

    def save_sorted(name: str, df: DataFrame, *sort_cols) -> DataFrame:
        return save(name, df.orderBy(*sort_cols)).orderBy(*sort_cols)

    def save_recommendations(
        name: str,
        recommend: Callable,
        ids: Sequence[str] | None,
        id_col: str,
        name_col: str,
    ) -> DataFrame:
        ids_df = (
            None
            if ids is None
            else table_literal(spark, [(id_,) for id_ in ids], f"{id_col} string")
        )
        recommendations = attach_names(
            recommend(k, ids_df), inputs.users, inputs.restaurants
        )
        return save_sorted(
            name, recommendations, name_col, desc("score"), id_col, "rank"
        )

    city_counts = count_by_city(inputs.in_category, "n_restaurants")
    (model, metrics), restaurants_per_city, missing_values = run_concurrently(
        spark,
        lambda: train(inputs.ratings()),
        lambda: save_sorted(
            "restaurants_per_city", city_counts, desc("n_restaurants"), "city"
        ),
        lambda: save(
            "missing_values", profile_joined_nulls(inputs.reviews, inputs.restaurants)
        ),
    )
    recommend_for_restaurants = model.recommend_for_restaurants
    saved_model, *results = run_concurrently(
        spark,
        lambda: model.save(model_path),
        lambda: save("metrics", metrics),
        lambda: save_recommendations(
            "for_users", model.recommend_for_users, user_ids, "user_id", "user_name"
        ),
        lambda: save_recommendations(
            "for_restaurants",
            recommend_for_restaurants,
            business_ids,
            "business_id",
            "restaurant_name",
        ),
    )
    return RecommenderReport(
        saved_model, restaurants_per_city, missing_values, *results
    )
