"""Tests for phrases, TF-IDF and sketches, compared against plain Python and MLlib."""

import collections
import random

import pytest
from pyspark.ml.feature import IDF
from pyspark.sql.functions import col, when

from platewise.functions.text import remove_stop_words, tokenize
from platewise.operators import phrases, sketches
from platewise.plans import quality, quality_sql, text, text_sql
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows,
    run_sql,
    measure_shuffle_write_bytes,
)

DOCUMENTS_SCHEMA = "review_id int, text string"
WORDS = ["a", "a", "b", "ab", "ba", "é🍜", ""]


def generate_texts(seed, n_texts=80):
    """Generate random texts from a vocabulary small enough that phrases overlap, chain and match inside words."""
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(WORDS, k=rng.randint(0, 25))) for _ in range(n_texts)
    ] + [None]


def generate_phrases(seed):
    """Generate phrases of two to four words, including a duplicate and one that extends a merged phrase."""
    rng = random.Random(seed)
    random_phrases = [
        " ".join(rng.choices(WORDS, k=rng.choice([2, 3, 3, 3, 4]))) for _ in range(25)
    ]
    return ["a b a", "b_a a", "a b a", *random_phrases]


@pytest.mark.parametrize(
    ("inline", "hashed"),
    [(64, 0), (20, 10_000), (0, 0)],
    ids=["inlined", "hashed", "joined"],
)
def test_all_merge_strategies_match_sequential_replace(
    table, monkeypatch, inline, hashed
):
    monkeypatch.setattr(phrases, "INLINE_PHRASES", inline)
    monkeypatch.setattr(phrases, "HASHED_PHRASES", hashed)
    texts = generate_texts(1)
    phrase_list = [*generate_phrases(2), "ab", ""]
    expected = texts
    for phrase in phrase_list:
        expected = [
            value and value.replace(phrase, phrase.replace(" ", "_"))
            for value in expected
        ]

    dictionary = table(list(enumerate(phrase_list))[::-1], "rank int, phrase string")
    merged = phrases.merge_phrases(
        table(list(enumerate(texts)), DOCUMENTS_SCHEMA), dictionary
    )
    assert ("Join" in get_physical_plan(merged)) == (inline == 0)
    assert_same_rows(merged, enumerate(expected))


@pytest.mark.usefixtures("no_broadcast")
def test_dictionary_join_does_not_shuffle_per_occurrence(spark, table, monkeypatch):
    for name, value in {
        "INLINE_PHRASES": 0,
        "HASHED_PHRASES": 0,
        "TEXTS_PER_BATCH": 1_500,
    }.items():
        monkeypatch.setattr(phrases, name, value)
    rng = random.Random(7)
    words = ["soup", "was", "very", "good", "and", "hot"]
    texts = [" ".join(rng.choices(words, k=100)) for _ in range(4_000)]
    phrase_list = [" ".join(rng.choices(words, k=3)) for _ in range(100)]
    documents = table(
        [(key % 7 or None, value) for key, value in enumerate(texts)], DOCUMENTS_SCHEMA
    ).coalesce(1)
    dictionary = table(list(enumerate(phrase_list)), "rank int, phrase string")
    merged = []
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: merged.extend(rows(phrases.merge_phrases(documents, dictionary)))
    )
    assert 0 < shuffle_bytes < sum(map(len, texts))
    for phrase in phrase_list:
        texts = [value.replace(phrase, phrase.replace(" ", "_")) for value in texts]
    assert_same_rows(
        merged, [(key % 7 or None, value) for key, value in enumerate(texts)]
    )


@pytest.mark.parametrize(
    "n_phrases",
    [phrases.INLINE_PHRASES, phrases.INLINE_PHRASES + 1],
    ids=["inlined", "joined"],
)
def test_find_phrases_matches_substring_search(table, n_phrases):
    texts = generate_texts(3)
    phrase_list = [
        "b",
        "ba",
        "🍜",
        "",
        "absent",
        *generate_phrases(4),
        *generate_phrases(5),
        *generate_phrases(6),
    ][:n_phrases]
    dictionary = table(list(enumerate(phrase_list)), "rank int, phrase string")
    actual = phrases.find_phrases(
        table(list(enumerate(texts)), DOCUMENTS_SCHEMA), dictionary, "review_id"
    )
    non_null_texts = [
        (key, value) for key, value in enumerate(texts) if value is not None
    ]
    expected = {
        (key, phrase)
        for key, value in non_null_texts
        for phrase in phrase_list
        if phrase in value
    }
    assert_same_rows(actual, expected)


def test_dictionary_ranks_by_count_then_phrase(table):
    documents = table(
        [(1, "x y x y x"), (2, "b  c b"), (3, "x"), (4, None)], DOCUMENTS_SCHEMA
    )
    ranked = [(1, "x y", 2), (2, "y x", 2), (3, "b c", 1), (4, "c b", 1)]
    assert (
        rows(phrases.build_phrase_dictionary(documents, n=2, min_count=1, top_k=None))
        == ranked
    )
    assert (
        rows(phrases.build_phrase_dictionary(documents, n=2, min_count=1, top_k=3))
        == ranked[:3]
    )
    assert (
        rows(phrases.build_phrase_dictionary(documents, n=2, min_count=2)) == ranked[:2]
    )


def test_heavy_hitter_error_bounds_hold_when_sketch_overflows(spark):
    row_id = col("id")
    value = (
        when(row_id < 60_000, "hot")
        .when(row_id < 62_000, "border")
        .when(row_id < 63_590, "below")
    )
    values_df = spark.range(0, 200_000, numPartitions=4).select(
        value.otherwise(row_id.cast("string")).alias("value")
    )
    estimated = dict(
        rows(
            sketches.find_heavy_hitters(
                values_df, "value", min_share=0.01, max_error=0.002
            )
        )
    )
    assert estimated == pytest.approx({"hot": 60_000, "border": 2_000}, abs=400)
    assert (
        rows(
            sketches.find_heavy_hitters(
                values_df.filter("value = 'absent'"), "value", 0.01, 0.002
            )
        )
        == []
    )


def test_frequent_trigram_estimates_are_within_error_bounds(spark, data_dir):
    exact = dict(rows(run_sql(text_sql.ALL_TRIGRAM_COUNTS, data_dir)))
    total = sum(exact.values())
    estimated = dict(rows(text.approx_frequent_trigrams(spark, data_dir)))
    assert estimated.keys() >= {
        trigram for trigram, count in exact.items() if count >= 0.0005 * total
    }
    assert all(exact[trigram] >= 0.0004 * total for trigram in estimated)
    assert all(
        abs(count - exact[trigram]) <= 0.0001 * total
        for trigram, count in estimated.items()
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (text.approx_ngram_cardinality, text_sql.EXACT_NGRAM_CARDINALITY),
        (quality.approx_users_per_city, quality_sql.EXACT_USERS_PER_CITY),
    ],
    ids=["ngrams", "users"],
)
def test_approx_distinct_counts_are_within_five_percent(
    spark, request, query, statement, tables
):
    input_dir = request.getfixturevalue(tables)
    estimated = {row[:-1]: row[-1] for row in rows(query(spark, input_dir))}
    exact = {row[:-1]: row[-1] for row in rows(run_sql(statement, input_dir))}
    assert estimated == pytest.approx(exact, rel=0.05)
