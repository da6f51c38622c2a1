"""Tests for text fingerprints, validated against the exact Jaccard similarity of shingle sets."""

import numpy as np
import pytest

from platewise.llm.fingerprints import Fingerprinter, as_hex, densify
from tests.llm.corpus import jaccard, generate_text, shingles
from tests.support import rows


def estimate_similarities(table, fingerprinter, pairs):
    """Estimate the similarity of each pair of texts."""
    pairs_df = table(
        [(key, *pair) for key, pair in enumerate(pairs)], "key int, a string, b string"
    )
    fingerprints_df = pairs_df.withColumns(
        {column: fingerprinter.fingerprint(column) for column in "ab"}
    )
    return np.array(
        [
            value
            for _, value in sorted(
                rows(fingerprints_df.select("key", fingerprinter.likeness("a", "b")))
            )
        ]
    )


@pytest.mark.parametrize(
    ("bits", "n_words"), [(4, 12), (4, 900), (1, 200), (2, 200), (8, 200)]
)
def test_estimates_are_unbiased_for_sparse_and_full_bins(table, bits, n_words):
    overlaps = [seed * n_words // 200 for seed in range(200)]
    pairs = [
        (
            generate_text(i, n_words),
            f"{generate_text(i, n)} {generate_text(1_000 + i, n_words - n)}",
        )
        for i, n in enumerate(overlaps)
    ]
    errors = estimate_similarities(table, Fingerprinter(bits=bits), pairs) - [
        jaccard(*map(shingles, pair)) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015
    assert errors.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(table):
    assert (
        estimate_similarities(
            table, Fingerprinter(), [(f"left {n}", f"right {n}") for n in range(200)]
        ).max()
        < 0.1
    )


def test_densify_fills_empty_bins_from_first_nonempty_donor():
    rng = np.random.default_rng(1)
    empty = np.iinfo(np.uint64).max
    minima = rng.integers(0, 1_000, (50, 32)).astype(np.uint64)
    minima[:, 1:][rng.random((50, 31)) < np.linspace(0, 1, 50)[:, None]] = empty
    donors = np.array([rng.permutation(32) for _ in range(32)])
    expected = [
        [
            next(row[d] for d in (bin_idx, *donors[bin_idx]) if row[d] != empty)
            for bin_idx in range(32)
        ]
        for row in minima
    ]
    assert (densify(minima, donors) == expected).all()


def test_fingerprints_depend_on_words_and_not_on_partitioning(
    documents, odd_docs, odd_rows
):
    def collect_hex_fingerprints(docs):
        return rows(
            docs.withColumn("bits", Fingerprinter().fingerprint("text")).select(
                "text", as_hex("bits")
            )
        )

    actual = collect_hex_fingerprints(odd_docs)
    assert len(actual) == len(odd_rows)
    assert actual == collect_hex_fingerprints(odd_docs.repartition(7))
    assert {len(fingerprint) for _, fingerprint in actual} == {256}
    assert len({fingerprint for _, fingerprint in actual}) == len(
        {tuple((text or "").split()) for text, _ in actual}
    )
    assert collect_hex_fingerprints(documents([])) == []


def test_long_text_is_not_truncated(table):
    prefix = generate_text(1, 100_000)
    assert estimate_similarities(
        table, Fingerprinter(), [(prefix, f"{prefix} {generate_text(2, 100_000)}")]
    ) == pytest.approx(0.5, abs=0.12)
