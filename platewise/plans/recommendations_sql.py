"""DuckDB SQL equivalents of the queries in :mod:`platewise.plans.recommendations` that need no fitted model."""

from platewise.plans.dataset_sql import RATINGS_CTE, RESTAURANTS_CTE, STARS

SCOPE_RESTAURANTS = f"""
WITH {RESTAURANTS_CTE}
SELECT business_id, (row_number() OVER (ORDER BY business_id))::INTEGER AS item_idx, name, city, categories
FROM restaurants
"""

DENSE_USER_IDS = """
SELECT user_id, (row_number() OVER (ORDER BY user_id))::INTEGER AS user_idx, name AS user_name FROM reviewers
"""

BUILD_RATINGS = f"""
WITH {RATINGS_CTE}
SELECT user_idx, item_idx, user_name, name AS item_name, rating
FROM ratings JOIN ({SCOPE_RESTAURANTS}) USING (business_id) JOIN ({DENSE_USER_IDS}) USING (user_id)
"""

INCREMENTAL_USER_IDS = """
WITH arrivals AS (
    SELECT user_id, min(year(timezone('UTC', received_at)))::INTEGER AS first_year
    FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, (row_number() OVER (ORDER BY first_year, user_id))::INTEGER AS user_idx, first_year FROM arrivals
"""

MERGE_LATEST_RATINGS = f"""
SELECT user_id, business_id, review_id, {STARS} AS rating, timezone('UTC', posted_at) AS posted_at
FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY posted_at DESC NULLS LAST, review_id DESC) = 1
"""

_HELD_OUT_CTE = f"""{RATINGS_CTE},
train AS (SELECT * FROM ratings WHERE NOT held_out),
heldout AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_seen,
        business_id IN (SELECT business_id FROM train) AS restaurant_seen
    FROM ratings WHERE held_out
)"""

COLD_START_REPORT = f"""
WITH {_HELD_OUT_CTE},
outcomes(outcome, user_seen, restaurant_seen) AS (
    VALUES ('scored', true, true), ('new_user', false, true), ('new_restaurant', true, false),
        ('both_new', false, false)
)
SELECT outcome, count(review_id) AS n_ratings, n_ratings / nullif((SELECT count(*) FROM heldout), 0) AS share
FROM outcomes LEFT JOIN heldout USING (user_seen, restaurant_seen) GROUP BY outcome
"""

BASELINE_RATING_METRICS = f"""
WITH {_HELD_OUT_CTE},
means AS (SELECT business_id, avg(rating) AS prediction FROM train GROUP BY business_id)
SELECT count(*) AS n_scored, sqrt(avg((rating - prediction) ** 2)) AS rmse,
    1 - rmse ** 2 / nullif(var_pop(rating), 0) AS r2
FROM heldout JOIN means USING (business_id) WHERE user_seen
"""

BEST_RATED_UNVISITED = f"""
WITH {RATINGS_CTE},
means AS (SELECT business_id, avg(rating) AS mean_rating FROM ratings GROUP BY business_id HAVING count(*) >= 5)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(mean_rating, 9) DESC, business_id))::INTEGER AS rank,
    business_id, mean_rating
FROM (SELECT * FROM reviewers, means) ANTI JOIN ratings USING (user_id, business_id)
QUALIFY rank <= 10
"""
