"""Tests for batched text operations, compared against the column functions and MLlib."""

import random
import re

import pytest
from pyspark.sql.functions import desc

from platewise.functions import text_batches
from platewise.functions.text import fuse_phrases, tokenize
from platewise.functions.values import array_literal
from platewise.operators import phrases
from tests.support import assert_same_rows, override_conf, rows


@pytest.fixture(params=["false", "true"], ids=["strings", "large-strings"])
def documents(spark, table, monkeypatch, request):
    """Yield synthetic documents with varied whitespace, lowering the batch size to force many small batches."""
    monkeypatch.setattr(text_batches, "BATCH_BYTES", 300)
    rng = random.Random(1)
    fragments = [
        "x",
        "y",
        "the",
        "é🍜",
        "_",
        "\0",
        "\xa0",
        "\x1f",
        *"\t\n\v\f\r",
        *" " * 8,
    ]
    texts = [
        None,
        "",
        " ",
        "the",
        "x",
        " y",
        *("".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(100)),
    ]
    with override_conf(
        spark, "spark.sql.execution.arrow.useLargeVarTypes", request.param
    ):
        yield table(
            list(enumerate([*texts, None])), "review_id int, text string"
        ).coalesce(2)


@pytest.mark.parametrize(("n", "nominees"), [(1, 20), (3, 5), (3, 5_000), (40, 5)])
def test_top_ngrams_are_independent_of_candidate_count(
    documents, monkeypatch, n, nominees
):
    monkeypatch.setattr(phrases, "NOMINEES", nominees)
    expected = (
        phrases.ngram_counts(documents, n)
        .orderBy(desc("n_occurrences"), "ngram")
        .limit(3)
    )
    assert_same_rows(
        phrases.build_phrase_dictionary(documents, n, min_count=1, top_k=3).drop(
            "rank"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("n_late", "winner"), [(4, ("x y", 5)), (5, ("a b", 5)), (6, ("a b", 6))]
)
def test_phrase_missing_from_initial_sample_can_rank_first(
    table, monkeypatch, n_late, winner
):
    monkeypatch.setattr(phrases, "NOMINATING_TEXTS", 5)
    monkeypatch.setattr(text_batches, "BATCH_BYTES", 1)
    texts_df = table([("x y",)] * 5 + [("a b",)] * n_late, "text string").coalesce(1)
    assert rows(phrases.build_phrase_dictionary(texts_df, 2, min_count=1, top_k=1)) == [
        (1, *winner)
    ]


def test_phrases_are_not_merged_across_document_boundaries(table, documents):
    phrase_list = ["x y", "  ", "_ x", "\0 ", "🍜 the"]
    merged = phrases.merge_phrases(
        documents, table(list(enumerate(phrase_list)), "rank int, phrase string")
    )
    assert_same_rows(
        merged,
        documents.withColumn(
            "text", fuse_phrases("text", array_literal(phrase_list, "string"))
        ),
    )
