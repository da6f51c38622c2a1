"""The recommender: non-negative user and restaurant factors, fitted by alternating least squares.

Ratings are rows of ``user_id, business_id, rating``.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from platewise.functions.values import table_literal
from platewise.operators.least_squares import Hyperparameters, RatingBlocks
from platewise.operators.metrics import regression_metrics
from platewise.operators.ranking import assign_dense_ids
from platewise.operators.reviews import (
    join_businesses_and_users,
    filter_reviews_in_scope,
)
from platewise.operators.top_matches import (
    DEFAULT_RECALL,
    find_approx_top_matches,
    dot_product,
    find_top_matches,
)
from platewise.parallel import TaskSize, run_concurrently
from platewise.storage import materialize, save_table, scratch_scope

DEFAULT_RANK = 10
DEFAULT_REG_PARAM = 0.3
DEFAULT_MAX_ITER = 10
NUM_RECOMMENDATIONS = 10
GRID_RANKS = (10, 20)
GRID_REG_PARAMS = (0.01, 0.3, 0.8)

# Skewed keys with more ratings than this are aggregated across several tasks. This affects the plan, not the model.
RATINGS_PER_PARTITION = 100_000

# Each task holds the factors it receives in single precision, so they take at most about 200 MB.
_FACTORS_PER_BLOCK = TaskSize(at_least=60_000, at_most=48_000_000)
_CHECKPOINT_INTERVAL = 4


@dataclass(frozen=True)
class Recommender:
    """A trained model: its hyperparameters and two factor tables, each with a key, ``idx``, ``n_ratings`` and ``factors``."""

    users: DataFrame
    restaurants: DataFrame
    rank: int
    reg: float

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with ``user_id, business_id``, dropping those with an unseen user or restaurant."""
        users = self.users.select("user_id", col("factors").alias("tastes"))
        restaurants = self.restaurants.select(
            "business_id", col("factors").alias("traits")
        )
        joined = join_businesses_and_users(pairs, restaurants, users)
        return joined.select(
            *pairs.columns,
            dot_product("tastes", "traits", self.rank).alias("prediction"),
        )

    def recommend_for_users(
        self,
        k: int = NUM_RECOMMENDATIONS,
        users: DataFrame | None = None,
        exclude: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``user_id, rank, business_id, score`` for all or the given ``users``, omitting ``exclude`` pairs."""
        return _recommend_top_k(
            self.users, self.restaurants, "user_id", "business_id", k, users, exclude
        )

    def recommend_for_restaurants(
        self,
        k: int = NUM_RECOMMENDATIONS,
        restaurants: DataFrame | None = None,
        exclude: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``business_id, rank, user_id, score`` for all or the given ``restaurants``, omitting ``exclude`` pairs."""
        return _recommend_top_k(
            self.restaurants,
            self.users,
            "business_id",
            "user_id",
            k,
            restaurants,
            exclude,
        )

    def recommend_approximately(
        self, k: int = NUM_RECOMMENDATIONS, recall: float = DEFAULT_RECALL
    ) -> DataFrame:
        """Return every user's approximate top ``k`` from a candidate shortlist, at roughly the given ``recall``."""
        queries = self.users.withColumnRenamed("user_id", "owner_id")
        candidates = self.restaurants.withColumnRenamed("business_id", "match_id")
        return find_approx_top_matches(queries, candidates, k, recall).toDF(
            "user_id", "rank", "business_id", "score"
        )

    def refreshed(self, ratings: DataFrame, is_new: Column) -> Recommender:
        """Refit the users who have new ratings on all their ``ratings``, keeping the restaurant factors fixed.

        Ratings of unknown restaurants are dropped. Both tables get a ``refreshed`` flag, and new users are
        indexed after the existing ones.
        """
        ratings = materialize(filter_reviews_in_scope(ratings, self.restaurants))
        affected_users = materialize(
            ratings.filter(is_new).select("user_id").distinct()
        )
        keys = self.restaurants.select("business_id"), affected_users
        matrix = RatingMatrix.of(
            materialize(join_businesses_and_users(ratings, *keys, "left_semi"))
        )
        refitted = matrix.fit_users(
            self.restaurants, Hyperparameters(self.rank, self.reg)
        ).drop("idx")

        next_idx = (self.users.agg(F.max("idx")).first()[0] or 0) + 1
        new_users = assign_dense_ids(
            refitted.join(self.users, "user_id", "left_anti"),
            ["user_id"],
            "idx",
            next_idx,
            "bigint",
        )
        refitted = refitted.join(
            self.users.select("user_id", "idx"), "user_id"
        ).unionByName(new_users)
        unchanged = self.users.join(affected_users, "user_id", "left_anti").withColumn(
            "refreshed", lit(False)
        )
        counts = ratings.groupBy("business_id").count()
        restaurants = self.restaurants.join(counts, "business_id", "left").withColumns(
            {"n_ratings": coalesce("count", "n_ratings"), "refreshed": lit(False)}
        )
        users = unchanged.unionByName(refitted.withColumn("refreshed", lit(True)))
        return replace(self, users=users, restaurants=restaurants.drop("count"))

    def save(self, path: str) -> Recommender:
        """Write the hyperparameters and both factor tables to a new directory, and return the saved model."""
        spark = self.users.sparkSession
        params = table_literal(
            spark, [(self.rank, self.reg)], "factor_rank int, reg double"
        )
        users, restaurants, _ = run_concurrently(
            spark,
            lambda: save_table(self.users, f"{path}/users"),
            lambda: save_table(self.restaurants, f"{path}/restaurants"),
            lambda: save_table(params, f"{path}/settings"),
        )
        return replace(self, users=users, restaurants=restaurants)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommender:
        """Load a model written by :meth:`save`."""
        params = spark.read.parquet(f"{path}/settings").first()
        return cls(
            spark.read.parquet(f"{path}/users"),
            spark.read.parquet(f"{path}/restaurants"),
            *params,
        )


@dataclass(frozen=True)
class RatingMatrix:
    """Rating counts and sums per pair of integer ids, with lookup tables that map the ids back to the original keys."""

    cells: DataFrame
    users: DataFrame
    restaurants: DataFrame

    @classmethod
    def of(
        cls, ratings: DataFrame, ratings_per_part: int = RATINGS_PER_PARTITION
    ) -> RatingMatrix:
        """Build the matrix from ``ratings``, indexing users and restaurants from 1 in key order.

        This takes several passes, so ``ratings`` should be materialized.
        """

        def build_index(key: str) -> DataFrame:
            return assign_dense_ids(
                ratings.groupBy(key).agg(count("*").alias("n_ratings")),
                [key],
                "idx",
                1,
                "bigint",
            )

        spark = ratings.sparkSession
        users, restaurants = run_concurrently(
            spark, lambda: build_index("user_id"), lambda: build_index("business_id")
        )
        key_info = struct(
            "idx", ceil(col("n_ratings") / ratings_per_part).alias("n_parts")
        )
        lookups = restaurants.select(
            "business_id", key_info.alias("item")
        ), users.select("user_id", key_info.alias("user"))
        indexed = join_businesses_and_users(
            ratings.select("user_id", "business_id", "rating"), *lookups
        )
        cells = indexed.groupBy("user", "item").agg(
            count("*").alias("n"), F.sum("rating").alias("total")
        )
        return cls(materialize(cells), users, restaurants)

    def factorize(
        self,
        param_grid: Sequence[Hyperparameters],
        max_iter: int = DEFAULT_MAX_ITER,
        seed: int = 1,
    ) -> list[Recommender]:
        """Fit one model per entry of ``param_grid``. All models share each pass over the ratings."""
        if max_iter < 1:
            raise ValueError("A fit takes at least one iteration.")
        initial_factors = concat(*(_init_factors(rank, seed) for rank, _ in param_grid))
        spark = self.cells.sparkSession
        with scratch_scope(spark) as retain:
            user_blocks, item_blocks = self._sides(param_grid)
            users = item_blocks.parcels(
                item_blocks.requests().withColumn("factors", initial_factors)
            )
            for n_remaining in reversed(range(max_iter)):
                items = item_blocks.solve(users, as_result=n_remaining == 0)
                if n_remaining % _CHECKPOINT_INTERVAL == 0:
                    items = materialize(items)
                users = user_blocks.solve(
                    items, onward=n_remaining > 0, as_result=n_remaining == 0
                )
            tables = run_concurrently(
                spark,
                lambda: retain(
                    _join_factors_to_keys(self.users, user_blocks.factors(users))
                ),
                lambda: retain(
                    _join_factors_to_keys(self.restaurants, item_blocks.factors(items))
                ),
            )
        return [
            Recommender(
                *(
                    table.filter(col("setting") == model_idx).drop("setting")
                    for table in tables
                ),
                rank,
                reg,
            )
            for model_idx, (rank, reg) in enumerate(param_grid)
        ]

    def fit_users(self, restaurants: DataFrame, params: Hyperparameters) -> DataFrame:
        """Solve for the user factors, given fixed ``business_id, factors`` for every restaurant that they rated."""
        user_blocks, _ = self._sides([params])
        item_factors = self.restaurants.join(
            restaurants.select("business_id", "factors"), "business_id"
        )
        solved = user_blocks.solve(
            user_blocks.parcels(item_factors.join(user_blocks.requests(), "idx")),
            onward=False,
            as_result=True,
        )
        return materialize(
            _join_factors_to_keys(self.users, user_blocks.factors(solved)).drop(
                "setting"
            )
        )

    def _sides(self, param_grid: Sequence[Hyperparameters]) -> list[RatingBlocks]:
        spark = self.cells.sparkSession
        ranks = [rank for rank, _ in param_grid]
        n_cells, *max_parts = self.cells.agg(
            count("*"), F.max("user.n_parts"), F.max("item.n_parts")
        ).first()
        cores_per_model = max(
            2, math.ceil(spark.sparkContext.defaultParallelism / len(param_grid))
        )
        parallelism = min(
            cores_per_model, n_cells * sum(ranks) // _FACTORS_PER_BLOCK.at_least
        )
        n_blocks = max(
            1, parallelism, math.ceil(n_cells * max(ranks) / _FACTORS_PER_BLOCK.at_most)
        )

        def assign_block(side: str, other: str) -> Column:
            salt = pmod(xxhash64(f"{other}.idx"), f"{side}.n_parts")
            return ((col(f"{side}.idx") + salt) % n_blocks).cast("int")

        def build_blocks(side: str, other: str, n_parts: int | None) -> RatingBlocks:
            side_cols = [
                assign_block(side, other).alias("block"),
                f"{side}.idx",
                (col(f"{side}.n_parts") > 1).alias("is_split"),
            ]
            other_cols = [
                col(f"{other}.idx").alias("other"),
                assign_block(other, side).alias("other_block"),
            ]
            return RatingBlocks.of(
                self.cells.select(*side_cols, *other_cols, "n", "total"),
                n_blocks,
                (n_parts or 1) > 1,
                param_grid,
            )

        builders = lambda: build_blocks(
            "user", "item", max_parts[0]
        ), lambda: build_blocks("item", "user", max_parts[1])
        return run_concurrently(spark, *builders)


def fit_recommender(
    ratings: DataFrame,
    rank: int = DEFAULT_RANK,
    reg: float = DEFAULT_REG_PARAM,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = 1,
) -> Recommender:
    """Fit a recommender. Repeated ratings of a pair are not deduplicated, and row order does not affect the result."""
    return RatingMatrix.of(ratings).factorize(
        [Hyperparameters(rank, float(reg))], max_iter, seed
    )[0]


def tune_recommender(
    train: DataFrame,
    validation: DataFrame,
    ranks: Sequence[int] = GRID_RANKS,
    regs: Sequence[float] = GRID_REG_PARAMS,
    max_iter: int = DEFAULT_MAX_ITER,
    fits_at_once: int = 6,
) -> tuple[Recommender, DataFrame]:
    """Run a grid search over rank and regularisation, and return the best model and a table of the trials.

    The best model has the lowest validation RMSE, with ties broken by trial order. The table has ``trial,
    factor_rank, reg, n_scored, rmse, is_best``. Up to ``fits_at_once`` trials share their passes over the
    ratings without increasing the task size. Storage for the other models is released.
    """
    spark = train.sparkSession
    grid = [
        Hyperparameters(rank, float(reg))
        for rank, reg in itertools.product(ranks, regs)
    ]
    with scratch_scope(spark) as retain:
        matrix, validation = run_concurrently(
            spark, lambda: RatingMatrix.of(train), lambda: materialize(validation)
        )
        batches = (
            grid[start : start + fits_at_once]
            for start in range(0, len(grid), fits_at_once)
        )
        models = [
            model for batch in batches for model in matrix.factorize(batch, max_iter)
        ]

        def evaluate(model: Recommender) -> tuple[int, float | None]:
            return regression_metrics(model.predict(validation)).first()[:2]

        scores = run_concurrently(
            spark, *(functools.partial(evaluate, model) for model in models)
        )
        best_idx = min(
            range(len(grid)),
            key=lambda i: math.inf if scores[i][1] is None else scores[i][1],
        )
        tables = run_concurrently(
            spark,
            lambda: retain(models[best_idx].users),
            lambda: retain(models[best_idx].restaurants),
        )
    trials = [(i + 1, *grid[i], *scores[i], i == best_idx) for i in range(len(grid))]
    schema = "trial int, factor_rank int, reg double, n_scored bigint, rmse double, is_best boolean"
    return Recommender(*tables, *grid[best_idx]), table_literal(spark, trials, schema)


def attach_names(
    recommendations: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Add ``user_name`` and ``restaurant_name`` to rows with ``user_id, business_id``."""
    restaurant_names = businesses.select(
        "business_id", col("name").alias("restaurant_name")
    )
    user_names = users.select("user_id", col("name").alias("user_name"))
    return join_businesses_and_users(
        materialize(recommendations), restaurant_names, user_names
    )


def _init_factors(rank: int, seed: int) -> Column:
    """Initialise positive factors from a hash of ``idx``. Few values are large, so the vectors start far apart."""

    def sample_factor(position: Column) -> Column:
        return ((xxhash64(lit(seed), "idx", position) / 2.0**63) ** 4).cast("float")

    return transform(sequence(lit(1), lit(rank)), sample_factor)


def _join_factors_to_keys(ids: DataFrame, factors: DataFrame) -> DataFrame:
    return ids.join(factors, "idx").select(
        ids.columns[0], "idx", "n_ratings", "setting", "factors"
    )


def _recommend_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    query_key: str,
    candidate_key: str,
    k: int,
    subset: DataFrame | None,
    exclude: DataFrame | None,
) -> DataFrame:
    if subset is not None:
        queries = queries.join(
            subset.select(query_key).distinct(), query_key, "left_semi"
        )
    if exclude is not None:
        exclude = exclude.select(query_key, candidate_key).toDF("owner_id", "match_id")
    queries = queries.withColumnRenamed(query_key, "owner_id")
    candidates = candidates.withColumnRenamed(candidate_key, "match_id")
    return find_top_matches(queries, candidates, k, exclude).toDF(
        query_key, "rank", candidate_key, "score"
    )
