"""Tests for language identification, evaluated by accuracy on held-out texts in synthetic languages."""

import random
import zlib

import pytest
from pyspark.sql.functions import col, when

from platewise.llm.language import UNDETERMINED, fit_language_model
from platewise.llm.queries import document_languages
from tests.llm.corpus import read_rows
from tests.support import assert_same_rows, rows

LABELLED_SCHEMA = "text string, lang string"

# Synthetic syllables. The three languages with Romance codes differ in only one of their eight syllables.
SHARED_SYLLABLES = ["ma", "ri", "to", "le", "sa", "pu", "ne"]
SYLLABLES = {
    "es": [*SHARED_SYLLABLES, "ción"],
    "pt": [*SHARED_SYLLABLES, "ção"],
    "it": [*SHARED_SYLLABLES, "zio"],
    "de": ["sch", "ung", "ei", "ge", "ber"],
    "xx": ["ко", "ша", "ры", "би"],
}


def generate_samples(seed, n_per_language):
    """Generate synthetic ``(text, lang)`` rows for every language."""
    rng = random.Random(seed)
    return [
        (" ".join("".join(rng.choices(syllables, k=3)) for _ in range(30)), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def model(table):
    """Return a model trained on the synthetic languages."""
    return fit_language_model(
        table(
            [
                *generate_samples(1, 40),
                (None, "fr"),
                ("123", "fr"),
                ("unlabelled", None),
            ],
            LABELLED_SCHEMA,
        )
    )


def collect_predictions(model, docs):
    """Collect predictions as ``(text, lang, family, score)`` tuples."""
    predictions_df = docs.select("text", model.identify("text").alias("found"))
    return rows(
        predictions_df.select("text", "found.lang", "found.family", "found.score")
    )


def test_distinguishes_similar_languages_within_family(table, model):
    true_labels = dict(generate_samples(2, 40))
    predictions = collect_predictions(
        model, table(true_labels.items(), LABELLED_SCHEMA)
    )
    assert sum(
        lang == true_labels[text] for text, lang, *_ in predictions
    ) >= 0.95 * len(true_labels)
    assert {
        family
        for text, _, family, _ in predictions
        if true_labels[text] in ("es", "pt", "it")
    } == {"Romance"}
    assert set(model.contests["Romance"].duels) == {
        ("es", "it"),
        ("es", "pt"),
        ("it", "pt"),
    }


def test_prediction_uses_full_text(documents, model):
    text_by_language = {lang: text for text, lang in generate_samples(3, 1)}
    text = " ".join([text_by_language["de"]] * 1_000 + [text_by_language["xx"]] * 4_000)
    assert collect_predictions(model, documents([text]))[0][1] == "xx"


def test_texts_without_letters_are_undetermined(model, odd_docs, odd_rows):
    predictions = collect_predictions(model, odd_docs)
    assert len(predictions) == len(odd_rows)
    for text, lang, _, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (lang, score) == (UNDETERMINED, 0)
        )


def test_filter_drops_unknown_scripts_and_letterless_texts_but_keeps_mixed_languages(
    documents, with_clashes, model
):
    spanish, portuguese, _, german, _ = (text for text, _ in generate_samples(4, 1))
    docs = with_clashes(
        documents([german, f"{spanish} {portuguese}", "拉面很好吃", "42", None])
    )
    assert_same_rows(model.keep_identified(docs), docs.filter("doc_id < 2"))


def test_sampled_model_is_invariant_to_duplicates_and_partitioning(table):
    examples = generate_samples(5, 20)
    duplicated_df = table(
        examples[::-1] + examples[:1] * 50, LABELLED_SCHEMA
    ).repartition(5)
    baseline_model, duplicated_model = (
        fit_language_model(docs, examples_per_class=10)
        for docs in (table(examples, LABELLED_SCHEMA), duplicated_df)
    )
    assert collect_predictions(baseline_model, duplicated_df) == collect_predictions(
        duplicated_model, duplicated_df
    )


def test_fit_handles_empty_and_single_language_input(documents, odd_docs):
    docs = documents(["words", "1"])
    empty_model = fit_language_model(documents([]))
    assert [row[1] for row in collect_predictions(empty_model, docs)] == [
        UNDETERMINED
    ] * 2
    assert rows(empty_model.keep_identified(docs).select("text")) == [("words",)]
    assert [
        row[1] for row in collect_predictions(fit_language_model(odd_docs), docs)
    ] == [UNDETERMINED, "en"]


def test_report_is_accurate_without_label_leakage(spark, data_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_lang = when(col("doc_id").isin(*held_out_ids), "wrong").otherwise(
        col("lang")
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in report) == sorted(true_labels)
    assert {row.doc_id for row in report if row.held_out} == held_out_ids
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in report if row.held_out
    ) >= 0.98 * len(held_out_ids)
