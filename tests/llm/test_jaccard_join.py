"""Tests for the Jaccard similarity join, validated against a brute-force all-pairs comparison of shingle sets."""

import itertools
import random

import numpy as np
import pytest

from platewise.llm import queries, queries_sql
from platewise.llm.jaccard_join import (
    N_HASHES,
    BayesianFilter,
    posterior_tail_probability,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    build_expected_clusters,
    jaccard,
    generate_text,
    shingles,
)
from tests.support import assert_matches_sql, assert_same_rows, rows


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in a text."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def cluster_brute_force(texts):
    """Cluster texts by all-pairs Jaccard similarity, using their list indices as IDs."""
    shingle_sets = list(map(shingles, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    return build_expected_clusters(
        range(len(texts)),
        [(a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8],
    )


def test_posterior_matches_beta_distribution_tail():
    similarity = np.linspace(0, 1, 200_001)
    likelihood = similarity**24 * (1 - similarity) ** 8
    assert posterior_tail_probability(0.8, 24, 32) == pytest.approx(
        likelihood[similarity >= 0.8].sum() / likelihood.sum(), 1e-3
    )


@pytest.mark.parametrize(("similarity", "share_kept"), [(0.4, 0), (0.8, 1)])
def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold(
    similarity, share_kept
):
    n_pairs = 5_000
    mismatches = np.random.default_rng(1).random((n_pairs, N_HASHES)) > similarity
    signatures = np.vstack([mismatches, np.zeros((1, N_HASHES))])
    candidates, _ = BayesianFilter.calibrated(0.8, 1e-6).prune(
        signatures, np.arange(n_pairs), np.full(n_pairs, n_pairs)
    )
    assert len(candidates) == share_kept * n_pairs


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("block_size", [5, 512])
def test_clusters_and_links_match_brute_force(documents, block_size):
    near_duplicates = [
        replace_random_words(generate_text(1, 150), seed, seed % 4)
        for seed in range(120)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(12),
            lambda text, seed: replace_random_words(text, seed, 2),
            initial=generate_text(2, 150),
        )
    )
    shared_prefix_texts = [
        f"{generate_text(3, 70)} {generate_text(seed, 10 + seed % 20)}"
        for seed in range(100, 160)
    ]
    at_and_below_threshold = [
        generate_text(4, 14),
        generate_text(4, 12),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    texts = [
        *near_duplicates,
        *edit_chain,
        *shared_prefix_texts,
        *at_and_below_threshold,
        *EDGE_CASE_TEXTS * 2,
        "Two  Words",
        "two words\n",
    ]
    random.Random(6).shuffle(texts)
    assert_same_rows(
        cluster_by_jaccard(documents(texts).repartition(4), block_size=block_size),
        cluster_brute_force(texts),
    )


@pytest.mark.usefixtures("either_join")
def test_two_dense_groups_with_duplicates_and_borderline_texts_match_brute_force(
    documents,
):
    first_base = generate_text(1, 400)
    second_base = replace_random_words(generate_text(1, 400), 0, 7)
    near_duplicates = [
        replace_random_words(text, seed, 1)
        for text in (first_base, second_base)
        for seed in range(1, 70)
    ]
    borderline_texts = [
        replace_random_words(first_base, seed, 3 + seed % 8) for seed in range(100, 130)
    ]
    texts = [*near_duplicates, *near_duplicates[::9], *borderline_texts]
    random.Random(7).shuffle(texts)
    docs = documents(texts)
    assert_same_rows(
        cluster_by_jaccard(docs.union(docs), block_size=6), cluster_brute_force(texts)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    table, with_clashes, odd_rows
):
    long_text = max((row[1] or "" for row in odd_rows), key=len)
    near_duplicate_row = (60, replace_random_words(long_text, 1, 500), None, None, None)
    shared_prefix_row = (
        61,
        long_text[: len(long_text) // 2] + generate_text(7, 75_000),
        None,
        None,
        None,
    )
    docs = with_clashes(
        table([*odd_rows, near_duplicate_row, shared_prefix_row], DOCUMENTS_SCHEMA)
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        with_clashes(table({*odd_rows, shared_prefix_row}, DOCUMENTS_SCHEMA)),
    )


def test_empty_input_returns_no_clusters(documents):
    assert rows(cluster_by_jaccard(documents([]))) == []


def test_report_matches_reference_sql(spark, data_dir):
    report = queries.near_duplicate_documents(spark, data_dir)
    assert_matches_sql(report, queries_sql.NEAR_DUPLICATE_DOCUMENTS, data_dir)
