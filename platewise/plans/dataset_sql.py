"""DuckDB CTEs equivalent to the derived DataFrames in :mod:`platewise.plans.dataset`."""


def parse_finite_double(column: str) -> str:
    """Return SQL that casts a string column to a finite double, or null if invalid."""
    cast_expr = f"try_cast(trim({column}, ' ') AS DOUBLE)"
    return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"


def parse_int(column: str) -> str:
    """Return SQL that casts a string column to a 32-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN try_cast({column} AS INTEGER) END"


def parse_date(column: str) -> str:
    """Return SQL that casts a ``yyyy-MM-dd`` string column to a date, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') THEN try_cast({column} AS DATE) END"


def is_held_out(key: str, seed: int) -> str:
    """Return a SQL predicate that is true for keys that hash into the 20% held-out set."""
    return f"md5('{seed}:' || {key}) > 'cccccccd'"


STARS = parse_finite_double("stars")

HAS_VOTES = "(useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL)"

HAS_VALID_STARS = f"({STARS} > 0 AND {STARS} <> 8)"

RESTAURANTS_CTE = """
restaurants AS (
    SELECT * FROM businesses WHERE contains(categories, 'Restaurants') AND contains(city, 'Toronto')
)"""

RATINGS_CTE = f"""{RESTAURANTS_CTE},
ratings AS (
    SELECT review_id, user_id, business_id, {STARS} AS rating, {is_held_out("review_id", 1)} AS held_out
    FROM reviews SEMI JOIN restaurants USING (business_id) SEMI JOIN reviewers USING (user_id)
    WHERE rating IS NOT NULL
)"""

LABELLED_CTE = f"""
labelled AS (
    SELECT DISTINCT review_id, business_id, text, posted_at, {STARS} AS rating,
        ({STARS} >= 4)::INTEGER AS label, {is_held_out("review_id", 42)} AS held_out
    FROM reviews WHERE {HAS_VOTES} AND {HAS_VALID_STARS}
)"""

DOCUMENTS_CTE = f"""{RESTAURANTS_CTE}, {LABELLED_CTE},
corpus AS (SELECT * FROM labelled SEMI JOIN restaurants USING (business_id))"""

TEXTS_CTE = """
corpus AS (SELECT DISTINCT review_id, text FROM reviews)"""

ALL_LIKES_CTE = f"""
all_likes AS (
    SELECT user_id, business_id, city, regexp_replace(name, '[^a-zA-Z0-9]', '', 'g') AS item
    FROM reviews JOIN businesses USING (business_id)
    WHERE contains(categories, 'Restaurants') AND user_id IS NOT NULL AND {HAS_VOTES} AND {STARS} IN (3, 4, 5)
)"""

LIKES_CTE = f"""{ALL_LIKES_CTE},
likes AS (SELECT user_id, item FROM all_likes WHERE contains(city, 'Toronto') AND item <> '')"""

BASKETS_CTE = r"""
baskets AS (
    SELECT line_id, file_name,
        [trim(name, ' ') FOR name IN string_split(regexp_replace(line, '["\[\]]', '', 'g'), ',')
            IF trim(name, ' ') <> ''] AS names,
        list_sort(list_distinct(names)) AS items
    FROM basket_lines
)"""
