"""DuckDB SQL equivalents of the queries in :mod:`platewise.plans.baskets`."""

from platewise.plans.dataset_sql import (
    ALL_LIKES_CTE,
    BASKETS_CTE,
    LIKES_CTE,
    is_held_out,
)

_AUTO_MIN_COUNT = "(SELECT greatest(min(n), 2) FROM (SELECT count(*) AS n FROM entries GROUP BY item))"


def itemsets_cte(baskets_table: str, min_count: str = _AUTO_MIN_COUNT) -> str:
    """Build the ``itemsets`` CTE by recursively extending each frequent itemset with basket items that sort after it."""
    return f"""
entries AS (SELECT line_id, unnest(items) AS item FROM {baskets_table}),
occurrences(line_id, members) AS (
    SELECT line_id, [item] FROM entries QUALIFY count(*) OVER (PARTITION BY item) >= {min_count}
    UNION ALL
    SELECT line_id, list_append(members, item) FROM occurrences JOIN entries USING (line_id)
    WHERE item > members[-1] QUALIFY count(*) OVER (PARTITION BY members, item) >= {min_count}
),
itemsets AS (SELECT members, count(*) AS n_baskets FROM occurrences GROUP BY members)"""


def rules_cte(itemsets_table: str) -> str:
    """Build the ``rules`` CTE by joining each itemset to its proper subsets."""
    return f"""
rules AS (
    SELECT array_to_string(part.members, ',') AS antecedent,
        array_to_string([name FOR name IN whole.members IF NOT list_contains(part.members, name)], ',') AS consequent,
        whole.n_baskets, part.n_baskets AS n_antecedent, 100 * whole.n_baskets / part.n_baskets AS confidence_pct,
        part.members AS premise, whole.members AS members
    FROM (SELECT *, unnest(members) AS member FROM {itemsets_table}) whole
    JOIN {itemsets_table} part ON part.members[1] = whole.member
    WHERE len(part.members) < len(whole.members) AND list_has_all(whole.members, part.members)
)"""


def _matches_cte(itemsets_table: str, baskets_table: str = "baskets") -> str:
    return f"""
matches AS (
    SELECT * FROM {itemsets_table} JOIN (SELECT line_id, items, unnest(items) AS item FROM {baskets_table}) ON item = members[1]
    WHERE list_has_all(items, members)
)"""


_ITEMSET_COLUMNS = "array_to_string(members, ',') AS itemset, len(members)::INTEGER AS set_size, n_baskets"

_BUNDLES_CTE = f"""{BASKETS_CTE},
chosen AS (SELECT bundle_id, list_sort(list_distinct(item_names)) AS members FROM bundles WHERE len(members) > 0),
{_matches_cte("chosen")}"""

_LIKED_BASKETS_CTE = f"""{LIKES_CTE},
liked AS (SELECT user_id AS line_id, list(DISTINCT item) AS items FROM likes GROUP BY user_id)"""

BUILD_BASKETS = f"""
WITH {LIKES_CTE}
SELECT user_id, string_agg(item, ',' ORDER BY item) AS item_names, count(*)::INTEGER AS n_names,
    count(DISTINCT item)::INTEGER AS n_distinct
FROM likes GROUP BY user_id
"""

CITY_BASKETS = f"""
WITH {ALL_LIKES_CTE}
SELECT city, user_id, string_agg(DISTINCT item, ',' ORDER BY item) AS item_names,
    count(DISTINCT item)::INTEGER AS n_distinct
FROM all_likes WHERE city IS NOT NULL AND item <> '' GROUP BY city, user_id
"""

READ_BASKET_SHARDS = f"""
WITH {BASKETS_CTE}
SELECT line_id, file_name, coalesce(array_to_string(names, ','), '') AS item_names,
    len(names)::INTEGER AS n_names, len(items)::INTEGER AS n_distinct
FROM baskets
"""

BASKET_SIZE_DISTRIBUTION = f"""
WITH {BASKETS_CTE}
SELECT basket_size, count(*) AS n_baskets,
    sum(count(*)) OVER (ORDER BY basket_size DESC) / sum(count(*)) OVER () AS share_at_least
FROM (SELECT len(items)::INTEGER AS basket_size FROM baskets) GROUP BY basket_size
"""

ITEM_SUPPORT = f"""
WITH {BASKETS_CTE}
SELECT item, count(DISTINCT line_id) AS n_baskets, count(*) AS n_occurrences
FROM (SELECT line_id, unnest(names) AS item FROM baskets) GROUP BY item
"""

FREQUENT_LIKED_ITEMS = f"""
WITH {LIKES_CTE}
SELECT *, greatest(min(n_baskets) OVER (), 2) AS min_count
FROM (SELECT item, count(DISTINCT user_id) AS n_baskets FROM likes GROUP BY item)
QUALIFY n_baskets >= min_count
"""

CO_LIKED_RESTAURANTS = f"""
WITH {ALL_LIKES_CTE},
fans AS (SELECT DISTINCT user_id, business_id FROM all_likes WHERE contains(city, 'Toronto')),
shared AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS n_users
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY ALL HAVING n_users >= 2
)
SELECT business_id, (row_number() OVER (PARTITION BY business_id ORDER BY n_users DESC, other_id))::INTEGER AS rank,
    other_id, n_users, 100 * n_users / n_fans AS confidence_pct
FROM shared JOIN (SELECT business_id, count(*) AS n_fans FROM fans GROUP BY ALL) USING (business_id)
QUALIFY rank <= 10
"""

BUNDLE_SUPPORT = f"""
WITH {_BUNDLES_CTE}
SELECT bundle_id, array_to_string(members, ',') AS itemset, count(line_id) AS n_baskets
FROM chosen LEFT JOIN matches USING (bundle_id, members) GROUP BY bundle_id, members
"""

BUNDLE_BASKET_MATCHES = f"""
WITH {_BUNDLES_CTE}
SELECT bundle_id, line_id,
    coalesce(array_to_string([name FOR name IN items IF NOT list_contains(members, name)], ','), '') AS other_names,
    len(items) > len(members) AS is_proper
FROM matches
"""

BUNDLE_EXTENSIONS = f"""
WITH {_BUNDLES_CTE},
extended AS (
    SELECT line_id, list_sort(list_append(members, added)) AS members
    FROM (SELECT line_id, members, unnest(items) AS added FROM matches) WHERE NOT list_contains(members, added)
)
SELECT {_ITEMSET_COLUMNS} FROM (SELECT members, count(DISTINCT line_id) AS n_baskets FROM extended GROUP BY members)
WHERE n_baskets >= 2
"""

FREQUENT_ITEMSETS = f"WITH RECURSIVE {BASKETS_CTE}, {itemsets_cte('baskets')} SELECT {_ITEMSET_COLUMNS} FROM itemsets"

MAXIMAL_ITEMSETS = f"""
WITH RECURSIVE {BASKETS_CTE}, {itemsets_cte("baskets")}, {rules_cte("itemsets")}
SELECT {_ITEMSET_COLUMNS} FROM itemsets ANTI JOIN rules ON premise = itemsets.members
"""

ITEMSET_LEVEL_SUMMARY = f"""
WITH RECURSIVE {_LIKED_BASKETS_CTE}, {itemsets_cte("liked")}
SELECT set_size, count(*) AS n_itemsets, max(n_baskets) AS top_count,
    (count(*) * (2 ** set_size - 2))::BIGINT AS n_rules
FROM (SELECT {_ITEMSET_COLUMNS} FROM itemsets) GROUP BY set_size
"""

RULES_FROM_REVIEWS = f"""
WITH RECURSIVE {_LIKED_BASKETS_CTE}, {itemsets_cte("liked")}, {rules_cte("itemsets")}
SELECT antecedent, consequent, n_baskets, confidence_pct FROM rules
"""

CONFIDENT_RULES = f"""
WITH RECURSIVE {BASKETS_CTE}, {itemsets_cte("baskets", "5")}, {rules_cte("itemsets")}
SELECT antecedent, consequent, n_baskets, n_antecedent, confidence_pct FROM rules WHERE confidence_pct >= 50
"""

LIKED_RULE_LIFT = f"""
WITH RECURSIVE {_LIKED_BASKETS_CTE}, {itemsets_cte("liked", "5")}, {rules_cte("itemsets")}
SELECT antecedent, consequent, rules.n_baskets, n_antecedent, confidence_pct,
    rules.n_baskets * (SELECT count(*) FROM liked) / (n_antecedent * itemsets.n_baskets) AS lift
FROM rules JOIN itemsets ON consequent = array_to_string(itemsets.members, ',')
"""

VISIT_COUNT_RULES = f"""
WITH RECURSIVE {BASKETS_CTE},
visits AS (
    SELECT [item] AS members, count(*) AS n_baskets FROM (SELECT unnest(names) AS item FROM baskets) GROUP BY item
),
{itemsets_cte("baskets", "(SELECT greatest(min(n_baskets), 2) FROM visits)")},
recounted AS (SELECT * FROM visits UNION ALL SELECT * FROM itemsets WHERE len(members) > 1),
{rules_cte("recounted")}
SELECT antecedent, consequent, confidence_pct FROM rules
"""

HELDOUT_RULE_CONFIDENCE = f"""
WITH RECURSIVE {BASKETS_CTE},
train AS (SELECT * FROM baskets WHERE NOT {is_held_out("line_id", 1)}),
heldout AS (SELECT * FROM baskets WHERE {is_held_out("line_id", 1)}),
{itemsets_cte("train")}, {rules_cte("itemsets")}, {_matches_cte("itemsets", "heldout")},
confirmed AS (SELECT members, count(line_id) AS n FROM itemsets LEFT JOIN matches USING (members) GROUP BY members)
SELECT antecedent, consequent, confidence_pct AS train_pct, part.n AS n_heldout,
    100 * whole.n / nullif(part.n, 0) AS heldout_pct
FROM rules JOIN confirmed part ON part.members = premise JOIN confirmed whole ON whole.members = rules.members
"""

RULE_BASED_SUGGESTIONS = f"""
WITH RECURSIVE {BASKETS_CTE}, {itemsets_cte("baskets", "5")}, {rules_cte("itemsets")},
kept AS (
    SELECT premise AS members, consequent, confidence_pct FROM rules
    WHERE confidence_pct >= 50 AND len(rules.members) = len(premise) + 1
),
{_matches_cte("kept")},
best AS (
    SELECT line_id, consequent AS item, max(confidence_pct) AS confidence_pct
    FROM matches WHERE NOT list_contains(items, consequent) GROUP BY line_id, consequent
)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY confidence_pct DESC, item))::INTEGER AS rank,
    item, confidence_pct
FROM best QUALIFY rank <= 10
"""
