"""Tests for block-max search against exhaustive scoring, and for toxicity scores on held-out synthetic texts."""

import collections
import math
import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import explode

from platewise.llm.block_max import BlockMaxIndex
from platewise.llm.queries import document_toxicity
from platewise.llm.toxicity import WILDCARD_TERM, STEM_LETTERS, fit_toxicity_model
from tests.llm.corpus import read_rows
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ["grobnik", "grobnika", "zwarf", "plix"]


def generate_labelled_texts(seed, n_texts):
    """Generate random texts and their labels. Every fifth text is toxic and contains two made-up insults."""
    rng = random.Random(seed)
    neutral_words = [
        "".join(random.Random(i).choices(string.ascii_lowercase, k=6))
        for i in range(400)
    ]
    labels = [int(i % 5 == 0) for i in range(n_texts)]
    return [
        " ".join(
            rng.choices(neutral_words, k=60) + rng.choices(TOXIC_WORDS, k=2 * label)
        )
        for label in labels
    ], labels


def collect_predictions(model, docs):
    """Collect the model's predictions, ordered by document ID."""
    return [
        row.verdict
        for row in docs.select("doc_id", model.score("text").alias("verdict"))
        .sort("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(documents, table):
    """Return a model trained on a sample of the 300 labelled texts in a 400-text corpus."""
    texts, labels = generate_labelled_texts(1, 400)
    return fit_toxicity_model(
        documents(texts),
        table(enumerate(labels[:300]), LABELS_SCHEMA),
        examples_per_label=100,
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_search_matches_brute_force_and_breaks_ties_by_row_index(block_size):
    rng = np.random.default_rng(block_size)
    matrix, queries = (
        rng.integers(1, 4, (n, 12)) * (rng.random((n, 12)) < 0.2) / 4
        for n in (900, 100)
    )
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], 12, block_size)
    for query in queries:
        scores = matrix @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row] > 0
        ]
        actual_rows, actual_scores = index.search(
            np.flatnonzero(query), query[query > 0], 7
        )
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected_rows,
            scores[expected_rows].tolist(),
        )


def test_classifies_held_out_texts_including_unseen_word_forms(documents, model):
    texts, labels = generate_labelled_texts(2, 100)
    text_with_toxic_suffix = " ".join([texts[1]] * 3_000) + " ZWARF! Plix, grobnik" * 3
    predictions = collect_predictions(
        model, documents([*texts, "what grobnikovs", text_with_toxic_suffix])
    )
    assert [int(prediction.score >= 0.5) for prediction in predictions] == [
        *labels,
        1,
        1,
    ]


def test_evidence_has_exact_cosine_similarities_using_corpus_wide_idf(documents, model):
    texts, labels = generate_labelled_texts(1, 400)
    vocabulary = set(model.space.terms.to_pylist())

    def count_terms(text):
        stems = [
            f"{word[:n]}-"
            for word in text.split()
            for n in STEM_LETTERS
            if len(word) >= n
        ]
        wildcards = [WILDCARD_TERM] * (len(text.split()) + 1)
        return collections.Counter(
            term for term in text.split() + stems + wildcards if term in vocabulary
        )

    doc_freqs = collections.Counter(
        term for text in texts for term in count_terms(text)
    )

    def compute_tfidf(text):
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(401 / (1 + doc_freqs[t])))
            for t, n in count_terms(text).items()
        }
        return collections.Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    text = "zwarf plix plix grobnik"
    cosines = {
        doc_id: sum(
            compute_tfidf(texts[doc_id])[term] * query_weight
            for term, query_weight in compute_tfidf(text).items()
        )
        for doc_id in model.ids
    }
    (prediction,) = collect_predictions(model, documents([text]))
    assert [neighbour.similarity for neighbour in prediction.evidence] == pytest.approx(
        sorted(cosines.values())[::-1][: model.k]
    )
    for doc_id, label, similarity in prediction.evidence:
        assert (label, similarity) == (labels[doc_id], pytest.approx(cosines[doc_id]))


def test_scores_reflect_class_priors_of_all_labels_not_of_sample(documents, table):
    texts, labels = generate_labelled_texts(3, 2_000)
    noisy_labels = [int(label or i % 20 == 1) for i, label in enumerate(labels)]
    fitted_model = fit_toxicity_model(
        documents(texts),
        table(enumerate(noisy_labels), LABELS_SCHEMA),
        examples_per_label=500,
    )
    assert collect_predictions(fitted_model, documents([""]))[0].score == pytest.approx(
        100 / 1_600, abs=0.02
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(3, 0), (None, 1), (4, None), (5, 7)], [(0, 0), (50, 1), (50, 0), (99, 1)]],
)
def test_edge_case_documents_and_labels_produce_valid_scores(
    documents, table, with_clashes, odd_docs, odd_rows, labels
):
    fitted_model = fit_toxicity_model(
        odd_docs, with_clashes(table(labels, LABELS_SCHEMA))
    )
    assert [
        0 <= prediction.score <= 1
        for prediction in collect_predictions(fitted_model, odd_docs)
    ] == [True] * len(odd_rows)
    assert collect_predictions(fitted_model, documents([])) == []


def test_report_is_accurate_without_label_leakage(spark, data_dir):
    true_labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    report = document_toxicity(spark, data_dir)
    assert not held_out_ids & {
        doc_id for (doc_id,) in rows(report.select(explode("evidence.doc_id")))
    }
    held_out_rows = [
        row for row in report.collect() if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in held_out_rows
    ) >= 0.95 * len(held_out_ids)
