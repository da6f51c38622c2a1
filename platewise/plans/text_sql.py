"""DuckDB SQL equivalents of the queries in :mod:`platewise.plans.text`."""

from platewise.plans.dataset_sql import DOCUMENTS_CTE, TEXTS_CTE

# Spark's default English stop words, excluding those with apostrophes, which never occur in cleaned text.
STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
herself it its itself they them their theirs themselves what which who whom this that these those am is
are was were be been being have has had having do does did doing a an the and but if or because as until
while of at by for with about against between into through during before after above below to from up
down in out on off over under again further then once here there when where why how all any both each
few more most other some such no nor not only own same so than too very s t can will just don should now
cannot could ought would
""".split()


def strip_non_letters(text: str) -> str:
    """Return SQL that removes ASCII punctuation, digits, line breaks and tabs."""
    return rf"regexp_replace({text}, '[[:punct:]0-9\r\n\t]', '', 'g')"


def _tokens_expr(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^[:space:]]+')"


def _terms_expr(text: str) -> str:
    return f"[token FOR token IN {_tokens_expr(text)} IF NOT list_contains({STOP_WORDS}, token)]"


def _ngrams_expr(n: int) -> str:
    concat_expr = " || ' ' || ".join(f"tokens[i + {offset}]" for offset in range(n))
    return f"[{concat_expr} FOR i IN generate_series(1, len(tokens) - {n - 1})]"


def _merge_phrases_cte(phrases_source: str, order_by: str) -> str:
    return f"""
merged AS (
    SELECT review_id,
        list_reduce(listed, lambda so_far, phrase: replace(so_far, phrase, replace(phrase, ' ', '_')), cleaned)
            AS merged_text
    FROM words, (SELECT coalesce(list(phrase ORDER BY {order_by}), []) AS listed FROM {phrases_source})
)"""


def _vocabulary_cte(terms_table: str) -> str:
    return f"""
frequencies AS (
    SELECT review_id, term, count(*) AS tf FROM (SELECT review_id, unnest(terms) AS term FROM {terms_table}) GROUP BY ALL
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INTEGER AS term_index,
        sum(tf)::BIGINT AS n_occurrences, count(*) AS df,
        ln(((SELECT count(*) FROM corpus) + 1) / (count(*) + 1)) AS idf
    FROM frequencies GROUP BY term QUALIFY term_index < 262144
)"""


WORDS_CTE = f"""
words AS (
    SELECT *, {_tokens_expr("cleaned")} AS tokens, {_terms_expr("cleaned")} AS terms
    FROM (SELECT *, {strip_non_letters("lower(text)")} AS cleaned FROM corpus)
)"""

TRIGRAMS_CTE = f"""{WORDS_CTE},
trigrams AS (
    SELECT trigram, count(*) AS n_occurrences FROM (SELECT unnest({_ngrams_expr(3)}) AS trigram FROM words) GROUP BY ALL
)"""

_PHRASES_CTE = f"""{DOCUMENTS_CTE}, {TRIGRAMS_CTE},
phrases AS (
    SELECT (row_number() OVER (ORDER BY n_occurrences DESC, trigram))::INTEGER AS rank,
        trigram AS phrase, n_occurrences
    FROM trigrams WHERE n_occurrences > 50
)"""

BUILD_LABELLED_TEXT = f"WITH {DOCUMENTS_CTE} SELECT review_id, {strip_non_letters('text')} AS text, label FROM corpus"

_SPACED_TEXT_EXPR = r"regexp_replace(lower(text), '[\r\n\t]', ' ', 'g')"

CLEAN_REVIEW_TEXT = f"""
WITH {TEXTS_CTE}
SELECT review_id, {strip_non_letters("text")} AS stripped, {strip_non_letters("lower(text)")} AS normalized,
    {strip_non_letters(_SPACED_TEXT_EXPR)} AS spaced
FROM corpus
"""

TOKENIZE_REVIEWS = f"""
WITH {TEXTS_CTE}, {WORDS_CTE}
SELECT review_id, coalesce(array_to_string(tokens, ' '), '') AS tokens,
    coalesce(array_to_string(terms, ' '), '') AS terms,
    len(tokens)::INTEGER AS n_tokens, len(terms)::INTEGER AS n_terms
FROM words
"""

REVIEW_TRIGRAMS = f"""
WITH {TEXTS_CTE}, {WORDS_CTE}
SELECT review_id, coalesce(array_to_string({_ngrams_expr(3)}, '|'), '') AS trigrams,
    greatest(len(tokens) - 2, 0)::INTEGER AS n_trigrams
FROM words
"""

ALL_TRIGRAM_COUNTS = f"WITH {TEXTS_CTE}, {TRIGRAMS_CTE} SELECT * FROM trigrams"

TRIGRAM_COUNTS = f"{ALL_TRIGRAM_COUNTS} WHERE n_occurrences > 50"

EXACT_NGRAM_CARDINALITY = f"WITH {TEXTS_CTE}, {WORDS_CTE}" + " UNION ALL ".join(f"""
    SELECT {n} AS n, count(*) AS n_occurrences, count(DISTINCT ngram) AS n_distinct
    FROM (SELECT unnest({_ngrams_expr(n)}) AS ngram FROM words)""" for n in (1, 2, 3))

PHRASE_DICTIONARY = f"WITH {_PHRASES_CTE} SELECT * FROM phrases WHERE rank <= 40"

MERGE_CURATED_PHRASES = f"WITH {TEXTS_CTE}, {WORDS_CTE}, {_merge_phrases_cte('curated_phrases', 'phrase_no')} SELECT * FROM merged"

MERGE_FREQUENT_PHRASES = (
    f"WITH {_PHRASES_CTE}, {_merge_phrases_cte('phrases', 'rank')} SELECT * FROM merged"
)

_PLAIN_VOCABULARY_CTE = f"{TEXTS_CTE}, {WORDS_CTE}, {_vocabulary_cte('words')}"

TERM_VOCABULARY = f"WITH {_PLAIN_VOCABULARY_CTE} SELECT term, term_index, n_occurrences FROM vocabulary"

TERM_FREQUENCIES = f"WITH {_PLAIN_VOCABULARY_CTE} SELECT * FROM frequencies SEMI JOIN vocabulary USING (term)"

INVERSE_DOCUMENT_FREQUENCIES = (
    f"WITH {_PLAIN_VOCABULARY_CTE} SELECT term, df, idf FROM vocabulary"
)

BUILD_TFIDF_FEATURES = f"""
WITH {_PHRASES_CTE}, {_merge_phrases_cte("phrases WHERE rank <= 40", "rank")},
merged_terms AS (SELECT review_id, {_terms_expr("merged_text")} AS terms FROM merged),
{_vocabulary_cte("merged_terms")}
SELECT review_id, term, tf, tf * idf AS tfidf FROM frequencies JOIN vocabulary USING (term)
"""

RESTAURANT_KEYWORDS = f"""
WITH {DOCUMENTS_CTE}, {WORDS_CTE},
occurrences AS (SELECT review_id, business_id, unnest(terms) AS term FROM words),
term_weights AS (
    SELECT term, ln(((SELECT count(*) FROM corpus) + 1) / (count(DISTINCT review_id) + 1)) AS idf
    FROM occurrences GROUP BY term
),
weighed AS (
    SELECT business_id, term, count(*) * any_value(idf) AS weight
    FROM occurrences JOIN term_weights USING (term) GROUP BY business_id, term
)
SELECT business_id,
    (row_number() OVER (PARTITION BY business_id ORDER BY round(weight, 9) DESC, term))::INTEGER AS rank,
    term, weight
FROM weighed QUALIFY rank <= 10
"""
