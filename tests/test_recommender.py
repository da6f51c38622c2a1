"""Tests for the recommender on synthetic ratings, its predefined queries, and the fallback recommendations."""

import collections
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from platewise.operators.baselines import best_rated_unvisited
from platewise.operators.least_squares import (
    Hyperparameters,
    solve_few_pairs,
    solve_non_negative,
)
from platewise.operators.metrics import regression_metrics
from platewise.operators.recommender import (
    RatingMatrix,
    Recommender,
    fit_recommender,
    tune_recommender,
)
from platewise.operators.reviews import prepare_ratings
from platewise.operators.splits import RECOMMENDER_SEED, train_test_split
from platewise.plans import recommendations as queries
from platewise.plans.dataset import Dataset
from tests.support import assert_same_rows, rows, measure_shuffle_write_bytes

RATINGS_SCHEMA = "user_id string, business_id string, rating double"
PAIR_COLUMNS = ("user_id", "business_id")


def has_same_parity(user, restaurant):
    """Return whether both IDs have the same parity, which marks a high rating in the synthetic data."""
    return int(user[1:]) % 2 == int(restaurant[1:]) % 2


@pytest.fixture(scope="module")
def planted(table):
    """Return synthetic training and held-out ratings for 60 users and 20 restaurants, plus one cold-start user."""
    pairs = [
        (f"u{user}", f"r{restaurant}") for user in range(60) for restaurant in range(20)
    ]
    ratings = [(*pair, 5.0 if has_same_parity(*pair) else 1.0) for pair in pairs]
    random.Random(1).shuffle(ratings)
    return table(ratings[240:], RATINGS_SCHEMA), table(
        [*ratings[:240], ("u99", "r0", 3.0)], RATINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(planted):
    """Return a recommender fitted on the synthetic training ratings."""
    return fit_recommender(planted[0])


def test_learns_synthetic_preferences_and_drops_cold_start_users(model, planted):
    metrics = regression_metrics(model.predict(planted[1])).first()
    assert metrics.n_scored == 240
    assert metrics.rmse < 0.6


def test_predictions_are_dot_products_of_non_negative_factors(model, planted):
    users, restaurants = (
        {row[0]: row[-1] for row in rows(df)} for df in (model.users, model.restaurants)
    )
    assert (
        min(min(factors) for factors in [*users.values(), *restaurants.values()]) >= 0
    )
    for user, restaurant, _, prediction in rows(model.predict(planted[1])):
        assert prediction == pytest.approx(np.dot(users[user], restaurants[restaurant]))


def test_keys_are_indexed_from_one_in_sorted_order(model):
    assert [
        idx for _, idx in sorted(rows(model.restaurants.select("business_id", "idx")))
    ] == list(range(1, 21))


def test_user_and_restaurant_recommendations_stay_within_preference_group(model):
    for_users = {
        (user, restaurant): score
        for user, _, restaurant, score in rows(model.recommend_for_users())
    }
    for_restaurants = {
        (user, item): score
        for item, _, user, score in rows(model.recommend_for_restaurants())
    }
    assert (len(for_users), len(for_restaurants)) == (600, 200)
    assert all(has_same_parity(*pair) for pair in for_users)
    assert for_restaurants.items() <= for_users.items()


def test_recommends_for_user_subset(model, table):
    users_df = table([("u3",), ("u3",), ("unknown",)], "user_id string")
    assert rows(model.recommend_for_users(2, users_df).select("user_id", "rank")) == [
        ("u3", 1),
        ("u3", 2),
    ]


def test_save_and_load_preserves_predictions(spark, model, planted, tmp_path):
    model.save(str(tmp_path / "model"))
    assert_same_rows(
        Recommender.load(spark, str(tmp_path / "model")).predict(planted[1]),
        model.predict(planted[1]),
    )


def assert_nnls_optimal(factors, fixed_factors, ratings, reg=0.3):
    """Check the conditions under which non-negative factors minimise the regularised squared error."""
    factors = np.array(factors)
    fixed_factors = np.array(fixed_factors)
    gradient = (
        fixed_factors.T @ (fixed_factors @ factors - ratings) / len(ratings)
        + reg * factors
    )
    assert np.abs(np.minimum(factors, gradient)).max() < 1e-4


def test_non_negative_solutions_are_optimal():
    rng = np.random.default_rng(1)
    fixed_factors = rng.normal(size=(300, 9, 12))
    ratings = rng.normal(size=(300, 9))
    gram = fixed_factors.transpose(0, 2, 1) @ fixed_factors + 0.001 * 9 * np.eye(12)
    for problem in zip(
        solve_non_negative(gram, np.einsum("kpi,kp->ki", fixed_factors, ratings)),
        fixed_factors,
        ratings,
    ):
        assert_nnls_optimal(*problem, reg=0.001)


@pytest.mark.parametrize("n_pairs", [1, 4, 19])
def test_solve_few_pairs_is_exact_with_one_equation_per_pair(monkeypatch, n_pairs):
    rng = np.random.default_rng(2)
    system_sizes = set()
    solve = np.linalg.solve
    fixed_factors = rng.random((200, n_pairs, 20)) ** 4
    counts = rng.integers(1, 4, (200, n_pairs))
    fixed_factors[0], rating_sums = 0, counts * rng.uniform(-1, 5, counts.shape)
    gram = np.einsum(
        "kpi,kp,kpj->kij", fixed_factors, counts, fixed_factors
    ) + 0.01 * counts.sum(axis=1)[:, None, None] * np.eye(20)
    expected = solve_non_negative(
        gram, np.einsum("kpi,kp->ki", fixed_factors, rating_sums)
    )
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda lhs, rhs: system_sizes.add(lhs.shape[1]) or solve(lhs, rhs),
    )
    assert solve_few_pairs(fixed_factors, counts, rating_sums, 0.01) == pytest.approx(
        expected, abs=1e-9
    )
    assert system_sizes == {n_pairs}


def test_model_is_invariant_to_hot_key_splitting_and_row_order(table):
    rng = random.Random(3)
    pairs = [
        (rng.randrange(300), rng.choice([0, rng.randrange(80), rng.randrange(80)]))
        for _ in range(3_000)
    ]
    pairs += [(0, item) for item in range(80)]
    ratings = [
        (f"u{user}", f"r{item}", rng.gauss(2 + (user + item) % 3, 1))
        for user, item in pairs
    ]
    matrix = RatingMatrix.of(
        table(ratings[::-1], RATINGS_SCHEMA).repartition(7), ratings_per_part=50
    )
    param_grid = [
        Hyperparameters(40, 0.01),
        Hyperparameters(10, 0.3),
        Hyperparameters(40, 1),
    ]
    by_user, by_item = matrix._sides(param_grid)
    assert by_user.has_split_keys
    assert (
        by_item.cells.filter("idx = 1").select("block").distinct().count()
        == by_item.n_blocks
        > 1
    )

    split = matrix.factorize(param_grid, max_iter=4)[1]
    unsplit = fit_recommender(table(ratings, RATINGS_SCHEMA), max_iter=4)
    for actual, expected in zip(
        rows(split.users) + rows(split.restaurants),
        rows(unsplit.users) + rows(unsplit.restaurants),
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], abs=1e-5)
    assert sorted(idx for _, idx, *_ in rows(split.restaurants)) == list(range(1, 81))
    factors = {row[0]: row[-1] for row in rows(split.users) + rows(split.restaurants)}
    assert_nnls_optimal(
        factors["u0"],
        *zip(
            *((factors[item], rating) for user, item, rating in ratings if user == "u0")
        ),
    )


def test_grid_search_shuffle_bytes_per_iteration_are_bounded(spark, table, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    rng = random.Random(4)
    ratings = [
        (f"u{n % 2_000}", f"r{rng.randrange(500)}", float(rng.randint(1, 5)))
        for n in range(16_000)
    ]
    matrix = RatingMatrix.of(table(ratings, RATINGS_SCHEMA))
    param_grid = [
        Hyperparameters(rank, reg) for rank in (10, 20) for reg in (0.01, 0.3, 0.8)
    ]
    one_iter_bytes = measure_shuffle_write_bytes(
        spark, lambda: matrix.factorize(param_grid, max_iter=1)
    )
    two_iter_bytes = measure_shuffle_write_bytes(
        spark, lambda: matrix.factorize(param_grid, max_iter=2)
    )
    factor_bytes = (2_000 + 500) * sum(rank for rank, _ in param_grid) * 4
    assert 0 < two_iter_bytes - one_iter_bytes < 2.5 * factor_bytes


def test_refresh_refits_only_users_with_new_ratings(table, model, planted):
    new_ratings = [
        ("u1", "r0", 5.0),
        ("u1", "r0", 5.0),
        ("newcomer", "r3", 4.0),
        ("u2", "unknown", 1.0),
    ]
    ratings = (
        planted[0]
        .withColumn("new", lit(False))
        .union(table(new_ratings, RATINGS_SCHEMA).withColumn("new", lit(True)))
    )
    refreshed = model.refreshed(ratings, col("new"))
    assert_same_rows(
        refreshed.users.filter("NOT refreshed").drop("refreshed"),
        model.users.filter("user_id != 'u1'"),
    )
    item_factors = dict(rows(refreshed.restaurants.select("business_id", "factors")))
    assert item_factors == dict(
        rows(model.restaurants.select("business_id", "factors"))
    )
    refreshed_users = rows(refreshed.users.filter("refreshed"))
    assert [row[:2] for row in refreshed_users] == [("newcomer", 61), ("u1", 2)]
    for user, _, n_ratings, factors, _ in refreshed_users:
        observations = [
            (item_factors[item], rating)
            for reviewer, item, rating, _ in rows(ratings)
            if reviewer == user
        ]
        assert n_ratings == len(observations)
        assert_nnls_optimal(factors, *zip(*observations))


def test_tuning_returns_model_from_best_trial(planted):
    best_model, trials = tune_recommender(
        *planted, ranks=(1, 3), regs=(2, 0.05), max_iter=5, fits_at_once=3
    )
    trial_rows = rows(trials)
    assert [trial[:4] for trial in trial_rows] == [
        (1, 1, 2, 240),
        (2, 1, 0.05, 240),
        (3, 3, 2, 240),
        (4, 3, 0.05, 240),
    ]
    assert [trial[-1] for trial in trial_rows] == [False, False, False, True]
    assert regression_metrics(
        best_model.predict(planted[1])
    ).first().rmse == pytest.approx(min(row[4] for row in trial_rows))


def test_tuning_on_empty_ratings_returns_empty_model_and_selects_first_trial(table):
    empty_df = table([], RATINGS_SCHEMA)
    best_model, trials = tune_recommender(
        empty_df, empty_df, ranks=(2,), regs=(0.1, 0.2)
    )
    assert rows(trials) == [(1, 2, 0.1, 0, None, True), (2, 2, 0.2, 0, None, False)]
    assert (
        rows(best_model.recommend_for_users(exclude=empty_df))
        == rows(best_model.recommend_approximately())
        == []
    )


@pytest.mark.parametrize("page_size", [4, 1_024])
def test_fallback_recommendations_match_brute_force(table, page_size):
    rng = random.Random(2)
    items = [f"r{i:02d}" for i in range(30)]
    visits = {"all": items, "most": items[2:], "none": []} | {
        f"u{n}": rng.sample(items, n) for n in range(1, 30)
    }
    ratings = [
        (user, item, float(rng.randint(4, 5)))
        for user, visited in visits.items()
        for item in visited
    ]
    means = {
        item: statistics.fmean(
            rating for _, rated_item, rating in ratings if rated_item == item
        )
        for item in items
    }
    ranking = sorted(items, key=lambda item: (-means[item], item))
    del visits["u27"]
    expected = [
        (user, rank, item, means[item])
        for user, visited in visits.items()
        for rank, item in enumerate(
            [item for item in ranking if item not in visited][:3], 1
        )
    ]
    users = table([(user,) for user in visits], "user_id string")
    assert_same_rows(
        best_rated_unvisited(
            table(ratings, RATINGS_SCHEMA), users, k=3, page_size=page_size
        ),
        expected,
    )


@pytest.fixture(scope="module")
def rated(spark, data_dir):
    """Return the ``user_id, business_id, rating`` rows of the sample dataset."""
    return rows(
        Dataset(spark, data_dir).ratings.select("user_id", "business_id", "rating")
    )


def compute_mean_ratings(ratings, key_index):
    """Return the mean rating per user (``key_index=0``) or per restaurant (``key_index=1``)."""
    ratings_by_key = collections.defaultdict(list)
    for row in ratings:
        ratings_by_key[row[key_index]].append(row[2])
    return {key: statistics.fmean(values) for key, values in ratings_by_key.items()}


def test_model_outperforms_mean_baseline_on_held_out_reviews(spark, data_dir, rated):
    metrics = queries.recommender_metrics(spark, data_dir).first()
    assert metrics.n_train + metrics.n_heldout == len(rated)
    assert (
        metrics.n_scored
        == queries.baseline_rating_metrics(spark, data_dir).first().n_scored
    )
    assert metrics.rmse < metrics.mean_rmse

    trials = sorted(queries.tune_recommender(spark, data_dir).collect())
    param_grid = [(rank, reg) for rank in (10, 20) for reg in (0.01, 0.3, 0.8)]
    assert [trial[:4] for trial in trials] == [
        (n, *params, metrics.n_scored) for n, params in enumerate(param_grid, 1)
    ]
    assert trials[1].rmse == pytest.approx(metrics.rmse)
    assert [trial for trial in trials if trial.is_best] == [
        min(trials, key=lambda trial: trial.rmse)
    ]


def test_each_held_out_review_is_predicted_once(spark, odd_dir):
    review_ids = [
        row[0] for row in rows(queries.heldout_rating_predictions(spark, odd_dir))
    ]
    assert 0 < len(review_ids) == len(set(review_ids))


def test_exported_factors_fit_the_ratings(spark, data_dir, rated):
    exported = rows(queries.recommender_factors(spark, data_dir))
    factors = {owner_id: vector for _, owner_id, _, vector in exported}
    counts = collections.Counter(
        key for user, item, _ in rated for key in (("user", user), ("restaurant", item))
    )
    assert {(side, owner_id): n for side, owner_id, n, _ in exported} == counts
    errors = [
        np.dot(factors[user], factors[item]) - rating for user, item, rating in rated
    ]
    assert np.sqrt(np.mean(np.square(errors))) < np.std(
        [rating for *_, rating in rated]
    )


@pytest.mark.parametrize(
    ("query", "owner"),
    [(queries.recommend_unvisited_restaurants, 0), (queries.recommend_new_guests, 1)],
)
def test_each_user_or_restaurant_gets_ten_unseen_recommendations(
    spark, data_dir, rated, query, owner
):
    recommended = rows(query(spark, data_dir).select("user_id", "business_id"))
    assert not set(recommended) & {row[:2] for row in rated}
    assert collections.Counter(pair[owner] for pair in set(recommended)) == {
        row[owner]: 10 for row in rated
    }
    means = compute_mean_ratings(rated, 1 - owner)
    assert np.mean([means[pair[1 - owner]] for pair in recommended]) > np.mean(
        [rating for *_, rating in rated]
    )


def test_cold_start_users_get_fallback_recommendations(spark, data_dir, rated):
    known_users = {user for user, *_ in rated}
    all_users = rows(Dataset(spark, data_dir).users.select("user_id"))
    expected = [
        (user, "model" if user in known_users else "best_rated", 10)
        for (user,) in all_users
    ]
    assert_same_rows(
        queries.recommend_with_fallback(spark, data_dir)
        .groupBy("user_id", "source")
        .count(),
        expected,
    )


def test_approximate_recommendations_have_high_recall(spark, data_dir):
    exact_df = fit_recommender(Dataset(spark, data_dir).ratings).recommend_for_users()
    approx_pairs, exact_pairs = (
        set(rows(df.select("user_id", "business_id")))
        for df in (queries.approx_top_recommendations(spark, data_dir), exact_df)
    )
    assert len(approx_pairs) == len(exact_pairs)
    assert len(approx_pairs & exact_pairs) > 0.98 * len(exact_pairs)


def test_unparseable_ratings_get_plausible_predictions(spark, data_dir, rated):
    predictions = queries.predict_missing_ratings(spark, data_dir)
    assert predictions.join(Dataset(spark, data_dir).ratings, "review_id").isEmpty()
    mean_rating = statistics.fmean(rating for *_, rating in rated)
    assert predictions.agg(avg("prediction")).first()[0] == pytest.approx(
        mean_rating, abs=1
    )
    means = compute_mean_ratings(rated, 1)
    scored = rows(predictions.select("business_id", "prediction"))
    assert (
        statistics.correlation(
            *zip(*((means[item], prediction) for item, prediction in scored))
        )
        > 0
    )


def test_users_active_in_latest_month_get_optimal_factors(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    ratings = prepare_ratings(
        dataset.reviews, dataset.restaurants, dataset.users, "received_at"
    )
    ratings = rows(ratings.select(*PAIR_COLUMNS, "rating", "received_at"))
    latest_month = max(row[3] for row in ratings).timetuple()[:2]
    known_items = {
        item
        for _, item, _, received_at in ratings
        if received_at.timetuple()[:2] < latest_month
    }
    eligible_ratings = [row for row in ratings if row[1] in known_items]
    active_users = {
        user
        for user, *_, received_at in eligible_ratings
        if received_at.timetuple()[:2] == latest_month
    }

    result = {
        row.owner_id: row
        for row in queries.refresh_user_factors(spark, data_dir).collect()
    }
    counts = collections.Counter(key for row in eligible_ratings for key in row[:2])
    assert {key: row.n_ratings for key, row in result.items()} == counts
    assert (
        {key for key, row in result.items() if row.refreshed} == active_users != set()
    )
    for user in active_users:
        observations = [
            (result[item].factors, rating)
            for reviewer, item, rating, _ in eligible_ratings
            if reviewer == user
        ]
        assert_nnls_optimal(result[user].factors, *zip(*observations))


def test_precision_and_recall_use_held_out_positive_ratings(spark, data_dir):
    splits = train_test_split(
        Dataset(spark, data_dir).ratings, "review_id", RECOMMENDER_SEED
    )
    train, heldout = (rows(df.select(*PAIR_COLUMNS, "rating")) for df in splits)
    fitted_model = fit_recommender(splits[0])
    visited = {row[:2] for row in train}
    factors = {
        row[0]: row[-1]
        for row in rows(fitted_model.users) + rows(fitted_model.restaurants)
    }
    counts = collections.Counter(item for _, item, _ in train)
    relevant_pairs = {
        row[:2]
        for row in heldout
        if row[2] in (3, 4, 5) and factors.keys() >= set(row[:2])
    } - visited

    expected = []
    for user, n_targets in collections.Counter(
        user for user, _ in relevant_pairs
    ).items():
        model_scores = {item: np.dot(factors[user], factors[item]) for item in counts}
        for method, scores in (("model", model_scores), ("popular", counts)):
            unvisited = sorted(
                (-score, item)
                for item, score in scores.items()
                if (user, item) not in visited
            )
            recommended = [item for _, item in unvisited[:10]]
            n_hits = sum((user, item) in relevant_pairs for item in recommended)
            expected.append(
                (
                    method,
                    user,
                    n_targets,
                    recommended,
                    n_hits,
                    n_hits / 10,
                    n_hits / n_targets,
                )
            )
    assert_same_rows(queries.heldout_list_quality(spark, data_dir), expected)
