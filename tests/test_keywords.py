"""Tests for per-group TF-IDF keywords: results against a Python reference, partition sizes and shuffle volume."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from platewise.functions.text import english_stop_words
from platewise.operators import keywords
from tests.support import assert_same_rows, capture_stage_metrics, rows

DOCUMENTS_SCHEMA = "place string, text string"


def generate_documents(places, n_words=40):
    """Generate one synthetic document per entry in ``places``, sampling words from a Zipf distribution."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    return [
        (place, " ".join(rng.choices(vocabulary, weights, k=n_words)))
        for place in places
    ]


def brute_force_top_keywords(documents, k):
    """Compute TF-IDF for every term in every group and yield the top ``k`` terms per group."""
    doc_freq = collections.Counter()
    term_counts_by_place = collections.defaultdict(collections.Counter)
    for place, text in documents:
        terms = [
            word for word in (text or "").split() if word not in english_stop_words()
        ]
        doc_freq.update(set(terms))
        term_counts_by_place[place].update(terms)
    for place, term_counts in term_counts_by_place.items():
        weights = {
            term: count * math.log((len(documents) + 1) / (doc_freq[term] + 1))
            for term, count in term_counts.items()
        }
        for rank, term in enumerate(
            sorted(weights, key=lambda term: (-round(weights[term], 9), term))[:k], 1
        ):
            yield place, rank, term, weights[term]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(
    ("common_terms", "part_bytes"), [(1_000, 2**20), (25, 2_000), (1, 1)]
)
def test_keywords_are_independent_of_common_term_and_split_thresholds(
    table, monkeypatch, common_terms, part_bytes
):
    for name, value in {
        "COMMON_TERMS": common_terms,
        "TEXT_BYTES_PER_PART": part_bytes,
        "SPLIT_GROUPS": 5,
    }.items():
        monkeypatch.setattr(keywords, name, value)
    documents = generate_documents(
        ["hot"] * 60 + [None] * 20 + [f"p{i % 12}" for i in range(50)] + [""]
    )
    documents += documents[:1] * 9
    documents += [
        ("tied", "é z y x B"),
        ("hot", None),
        (None, None),
        ("mute", " "),
        ("dull", "the"),
    ]
    keywords_df = keywords.group_keywords(
        table(documents, DOCUMENTS_SCHEMA), "place", k=3
    )
    assert keywords_df.dtypes == [
        ("place", "string"),
        ("rank", "int"),
        ("term", "string"),
        ("weight", "double"),
    ]
    assert_same_rows(keywords_df, brute_force_top_keywords(documents, 3))


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(
    "documents", [[], [("a", None), (None, None)]], ids=["no_rows", "no_texts"]
)
def test_returns_no_keywords_when_input_has_no_terms(table, documents):
    assert (
        rows(keywords.group_keywords(table(documents, DOCUMENTS_SCHEMA), "place")) == []
    )


@pytest.mark.usefixtures("no_broadcast")
def test_non_candidate_terms_are_pruned_before_shuffle_or_write(spark, table):
    documents = generate_documents([f"p{i}" for i in range(500)], n_words=200)
    n_pairs = sum(len(set(text.split())) for _, text in documents)
    with capture_stage_metrics(spark) as stages:
        assert_same_rows(
            keywords.group_keywords(table(documents, DOCUMENTS_SCHEMA), "place"),
            brute_force_top_keywords(documents, 10),
        )
    assert (
        0
        < max(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
        < n_pairs / 4
    )


@pytest.mark.parametrize("hot", ["hot", None])
def test_repartition_scales_with_text_size_and_splits_skewed_group(
    table, monkeypatch, hot
):
    monkeypatch.setattr(keywords, "TEXT_BYTES_PER_PART", 1_000)
    monkeypatch.setattr(keywords, "TEXT_BYTES_PER_TASK", 8_000)
    documents = generate_documents([hot] * 1_000 + [f"p{i}" for i in range(3_000)])
    repartitioned_df = keywords._repartition_by_group(
        table(documents, "group string, text string")
    )
    partition_sizes = dict(
        rows(repartitioned_df.groupBy(spark_partition_id()).agg(F.sum(length("text"))))
    ).values()
    assert sum(partition_sizes) == sum(len(text) for _, text in documents)
    assert len(partition_sizes) >= sum(partition_sizes) / 8_000
    assert max(partition_sizes) < 2 * 8_000
