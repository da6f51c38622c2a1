"""DuckDB SQL equivalents of the queries in :mod:`platewise.plans.sentiment` that need no fitted model."""

from platewise.plans.dataset_sql import DOCUMENTS_CTE, LABELLED_CTE
from platewise.plans.text_sql import WORDS_CTE, strip_non_letters

POLAR_TERMS_BY_SHARE = f"""
WITH {DOCUMENTS_CTE}, {WORDS_CTE},
weights AS (
    SELECT term,
        count(*) FILTER (label = 1) / (SELECT greatest(count(*), 1) FROM corpus WHERE label = 1)
        - count(*) FILTER (label = 0) / (SELECT greatest(count(*), 1) FROM corpus WHERE label = 0) AS weight
    FROM (SELECT label, unnest(list_distinct(terms)) AS term FROM words) GROUP BY term
)
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY direction * round(weight, 9), term))::INTEGER AS rank,
    term, weight
FROM weights, (VALUES ('negative', 1), ('positive', -1)) AS sides(side, direction)
QUALIFY rank <= 25
"""

CURATED_PHRASE_SENTIMENT = f"""
WITH {LABELLED_CTE},
cleaned AS (SELECT label, {strip_non_letters("lower(text)")} AS text FROM labelled)
SELECT phrase_no, phrase, count(label) AS n_documents, count(*) FILTER (label = 1) AS n_positive,
    avg(label) AS positive_share
FROM curated_phrases LEFT JOIN cleaned ON contains(text, phrase)
GROUP BY phrase_no, phrase
"""

_SCORED_CTE = f"""{DOCUMENTS_CTE},
shares AS (SELECT business_id, sum(label) / count(*) AS score FROM corpus WHERE NOT held_out GROUP BY ALL),
scored AS (SELECT label, score FROM corpus JOIN shares USING (business_id) WHERE held_out)"""

BASELINE_SENTIMENT_METRICS = f"""
WITH {_SCORED_CTE},
outcomes AS (
    SELECT count(*) FILTER (score > 0.5 AND label = 1) AS tp, count(*) FILTER (score > 0.5 AND label = 0) AS fp,
        count(*) FILTER (score <= 0.5 AND label = 1) AS fn, count(*) FILTER (score <= 0.5 AND label = 0) AS tn
    FROM scored
),
rates AS (
    SELECT *, tp / (tp + fp) AS p, tp / (tp + fn) AS r, tn / (tn + fp) AS s, (tp + fn) / (tp + fp + fn + tn) AS b,
        tp + fn > 0 AND tn + fp > 0 AS both_labels
    FROM outcomes
)
SELECT tp, fp, fn, tn,
    if(both_labels, b * 2 * tp / (2 * tp + fp + fn) + (1 - b) * 2 * tn / (2 * tn + fp + fn), NULL) AS f1,
    if(both_labels, (r + s) / 2, NULL) AS auroc,
    if(both_labels, if(tp + fp = 0 OR tn + fn = 0, b, r * p + (1 - r) * (p + b) / 2), NULL) AS aupr
FROM rates
"""

_CURVE_CTE = f"""{_SCORED_CTE},
points AS (
    SELECT row_number() OVER falling AS rank, score AS threshold,
        (sum(sum(label)) OVER falling)::BIGINT AS tp, (sum(sum(1 - label)) OVER falling)::BIGINT AS fp
    FROM scored GROUP BY score WINDOW falling AS (ORDER BY score DESC)
),
curve AS (
    SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / (tp + fp) AS ppv
    FROM points
)"""

BASELINE_THRESHOLD_CURVE = f"WITH {_CURVE_CTE} SELECT * FROM curve"

BASELINE_CURVE_AREAS = f"""
WITH {_CURVE_CTE},
trapezoids AS (
    SELECT (fpr - lag(fpr, 1, 0) OVER steps) * (tpr + lag(tpr, 1, 0) OVER steps) / 2 AS under_roc,
        (tpr - lag(tpr, 1, 0) OVER steps) * (ppv + lag(ppv, 1, ppv) OVER steps) / 2 AS under_pr
    FROM curve WINDOW steps AS (ORDER BY rank)
)
SELECT (SELECT count(*) FROM scored) AS n_scored, sum(under_roc) AS auroc,
    if(auroc IS NULL, NULL, sum(under_pr)) AS aupr
FROM trapezoids
"""
