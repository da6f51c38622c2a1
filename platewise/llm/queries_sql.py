"""Equivalent DuckDB queries for the corpus reports that can be expressed in SQL."""

from platewise.llm.boilerplate import MAX_RATIO, MIN_PAGES

DOCUMENTS_WITHOUT_BOILERPLATE = f"""
WITH lines AS (
    SELECT DISTINCT doc_id, source, trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(13)) AS line
    FROM documents
),
hosts AS (SELECT source, count(*) AS n_pages FROM documents GROUP BY source),
frequent AS (
    SELECT source, line
    FROM lines JOIN hosts USING (source)
    WHERE line <> ''
    GROUP BY source, line, n_pages
    HAVING count(*) >= {MIN_PAGES} AND count(*) / n_pages > {MAX_RATIO}::DOUBLE
),
boilerplate AS (SELECT source, list(line) AS listed FROM frequent GROUP BY source),
cleaned AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS written, list_filter(
        written, lambda line: NOT coalesce(list_contains(listed, trim(line, ' ' || chr(9) || chr(13))), false)
    ) AS kept
    FROM documents LEFT JOIN boilerplate USING (source)
)
SELECT doc_id, source, CASE WHEN len(kept) = 0 THEN '' ELSE array_to_string(kept, chr(10)) END AS text,
       coalesce(len(written) - len(kept), 0)::INTEGER AS n_lines_removed
FROM cleaned
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\t-\r\x1c-\x20\x85\pZ]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
),
classes AS (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id),
degrees AS (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id)
SELECT doc_id, class_id, coalesce(n_links, 0) AS n_links, doc_id = class_id AS kept
FROM classes LEFT JOIN degrees USING (doc_id)
"""
