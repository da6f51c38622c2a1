"""DuckDB SQL equivalents of the queries in :mod:`platewise.plans.quality`."""

from platewise.plans.dataset_sql import (
    HAS_VALID_STARS,
    HAS_VOTES,
    LABELLED_CTE,
    RESTAURANTS_CTE,
    STARS,
    parse_date,
    is_held_out,
    parse_int,
)


def _null_profile_query(table: str) -> str:
    return f"""
    SELECT column_name, (SELECT count(*) FROM {table}) AS n_rows, n_missing
    FROM (
        SELECT count(CASE WHEN lower(trim(coalesce(COLUMNS(*)::VARCHAR, 'nan'), ' ')) = 'nan' THEN 1 END)
        FROM {table}
    ) UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))"""


TABLE_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({_null_profile_query(table)})"
    for table in ("businesses", "reviews", "reviewers")
)

JOINED_NULL_PROFILE = f"""
WITH {RESTAURANTS_CTE},
joined AS (
    SELECT review_id, user_id, business_id, stars, text, useful, funny, cool, name, is_open, categories
    FROM reviews JOIN restaurants USING (business_id)
)
{_null_profile_query("joined")}
"""

REVIEW_FUNNEL_COUNTS = f"""
WITH {RESTAURANTS_CTE},
accepted AS (SELECT * FROM reviews WHERE {HAS_VOTES} AND {HAS_VALID_STARS})
SELECT 'businesses' AS stage, count(*) AS n_rows FROM businesses
UNION ALL SELECT 'restaurants', count(*) FROM businesses WHERE contains(categories, 'Restaurants')
UNION ALL SELECT 'city_restaurants', count(*) FROM restaurants
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'complete', count(*) FROM reviews WHERE {HAS_VOTES}
UNION ALL SELECT 'valid_stars', count(*) FROM accepted
UNION ALL SELECT 'in_scope', count(*) FROM accepted SEMI JOIN restaurants USING (business_id)
"""

KEY_INTEGRITY_REPORT = """
SELECT 'repeated_rows' AS finding, count(*) - count(DISTINCT review_id) AS n FROM reviews
UNION ALL SELECT 'null_user', count(*) FROM reviews WHERE user_id IS NULL
UNION ALL SELECT 'null_business', count(*) FROM reviews WHERE business_id IS NULL
UNION ALL SELECT 'unknown_user', count(user_id) FROM reviews ANTI JOIN reviewers USING (user_id)
UNION ALL SELECT 'unknown_business', count(business_id) FROM reviews ANTI JOIN businesses USING (business_id)
UNION ALL SELECT 'idle_reviewers', count(*) FROM reviewers ANTI JOIN reviews USING (user_id)
UNION ALL SELECT 'unreviewed_businesses', count(*) FROM businesses ANTI JOIN reviews USING (business_id)
UNION ALL SELECT 'repeat_pairs', count(*) FROM (
    SELECT 1 FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    GROUP BY user_id, business_id HAVING count(DISTINCT review_id) > 1
)
"""

TOP_RESTAURANT_CITIES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, city NULLS FIRST))::INTEGER AS rank,
    city, count(*) AS n_restaurants
FROM businesses WHERE contains(categories, 'Restaurants')
GROUP BY city QUALIFY rank <= 20
"""

REVIEWS_PER_CITY = """
SELECT city, count(*) AS n_reviews, count(DISTINCT business_id) AS n_restaurants
FROM reviews JOIN businesses USING (business_id) WHERE contains(categories, 'Restaurants')
GROUP BY city
"""

EXACT_USERS_PER_CITY = """
SELECT city, count(DISTINCT user_id) AS n_users
FROM reviews JOIN businesses USING (business_id) WHERE contains(categories, 'Restaurants') AND user_id IS NOT NULL
GROUP BY city
"""

LABEL_BALANCE_BY_CITY = f"""
WITH {LABELLED_CTE}
SELECT city, count(*) AS n_documents, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (rating = 3) AS n_neutral, avg(label) AS positive_share
FROM labelled JOIN businesses USING (business_id) WHERE contains(categories, 'Restaurants')
GROUP BY city
"""

VALID_REVIEWS = f"""
SELECT review_id, user_id, business_id, {STARS} AS stars FROM reviews WHERE {HAS_VOTES} AND {HAS_VALID_STARS}
"""

USEFUL_REVIEWS_IN_SCOPE = f"""
WITH {RESTAURANTS_CTE}
SELECT review_id, user_id, business_id, {STARS} AS stars, {parse_int("useful")} AS useful, text
FROM reviews SEMI JOIN restaurants USING (business_id)
WHERE {HAS_VOTES} AND {HAS_VALID_STARS} AND {parse_int("useful")} >= 1
"""

REVIEWS_WITH_NAMES = f"""
SELECT review_id, user_id, business_id, u.name AS user_name, b.name AS business_name, city, {STARS} AS rating
FROM reviews JOIN businesses b USING (business_id) JOIN reviewers u USING (user_id)
"""

LATEST_REVIEWS_PREVIEW = """
SELECT (row_number() OVER (ORDER BY posted_at DESC NULLS LAST, review_id))::INTEGER AS rank, *
FROM (SELECT DISTINCT review_id, business_id, timezone('UTC', posted_at) AS posted_at, stars, text FROM reviews)
QUALIFY rank <= 20
"""

TRAIN_TEST_SPLIT = f"""
SELECT DISTINCT review_id,
    if({is_held_out("review_id", 1)}, 'test', 'train') AS recommender_split,
    if({is_held_out("review_id", 42)}, 'test', 'train') AS sentiment_split
FROM reviews
"""

_FIELDS = [
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "date",
    "text",
    "useful",
    "funny",
    "cool",
]
_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * len(_FIELDS))

PARSE_REVIEW_RECORDS = f"""
WITH checked AS (
    SELECT record_id, record,
        CASE WHEN record = '{",".join(_FIELDS)}' THEN 'header'
            WHEN NOT regexp_full_match(record, '{_RECORD_PATTERN}') THEN 'malformed' END AS defect
    FROM review_records
),
split AS (
    SELECT record_id, defect, unnest(regexp_extract(if(defect IS NULL, record, NULL), '^{_RECORD_PATTERN}$', {_FIELDS}))
    FROM checked
),
fields AS (
    SELECT record_id, defect,
        nullif(replace(regexp_replace(COLUMNS({_FIELDS}), '^"|"$', '', 'g'), '""', '"'), '')
    FROM split
)
SELECT record_id,
    coalesce(defect, CASE WHEN NOT {HAS_VOTES} THEN 'incomplete' WHEN {HAS_VALID_STARS} THEN 'ok'
        ELSE 'bad_stars' END) AS status,
    review_id, user_id, business_id, {STARS} AS stars, {parse_date("date")} AS review_date, text
FROM fields
"""
