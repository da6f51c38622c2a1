"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' shingle sets.

Uses one-permutation hashing: each shingle is hashed once, the hash selects a bin, and each bin keeps its
minimum hash. An empty bin is filled from the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only the lowest bits of
each bin are stored, and the estimate corrects for the resulting random collisions (Li and König, "b-Bit
Minwise Hashing", 2010).
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    zip_with,
)

from platewise.functions.values import ColumnOrName
from platewise.llm.batches import map_texts
from platewise.llm.words import SHINGLE_WORDS, mix64, random_uint64, shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of ``n_bins * bits`` bits. Only fingerprints built with the same settings are comparable."""

    n_bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or not 0 < self.n_bins <= 4096
            or self.n_bins * self.bits % 64
        ):
            raise ValueError(
                "Up to 4096 bins of 1, 2, 4 or 8 bits must fill whole 64-bit words."
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of the full text as an array of 64-bit words, ignoring case and spacing.

        A text shorter than a shingle counts as one shingle. Null, empty and blank texts have the same fingerprint.
        """
        probe_order = np.argsort(
            random_uint64(self.n_bins**2, self.seed).reshape(self.n_bins, -1)
        ).astype(np.int16)
        return map_texts(
            text,
            lambda texts: self._pack(densify(self._bin_minima(texts), probe_order)),
            "array<long>",
        )

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_differing_bins(left_word: Column, right_word: Column) -> Column:
            shifted = (
                shiftrightunsigned(left_word.bitwiseXOR(right_word), bit)
                for bit in range(self.bits)
            )
            return bit_count(
                functools.reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        def estimate_similarity(n_differing: Column) -> Column:
            return greatest(
                1 - n_differing / (self.n_bins * (1 - 0.5**self.bits)), lit(0.0)
            )

        return aggregate(
            zip_with(left, right, count_differing_bins),
            lit(0),
            lambda acc, x: acc + x,
            estimate_similarity,
        )

    def _bin_minima(self, texts: pa.Array) -> np.ndarray:
        shingles, offsets = shingle_hashes(texts, self.shingle_words)
        hashes = mix64(shingles + random_uint64(1, self.seed))
        bins = ((hashes >> 32) * self.n_bins >> 32).astype(np.int64)
        minima = np.full(len(texts) * self.n_bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            minima,
            np.repeat(np.arange(len(texts)) * self.n_bins, np.diff(offsets)) + bins,
            hashes,
        )
        return minima.reshape(len(texts), self.n_bins)

    def _pack(self, minima: np.ndarray) -> pa.Array:
        # Rehash with a per-bin salt. Otherwise, all bins filled from the same source bin would collide together.
        low_bits = mix64(minima + random_uint64(self.n_bins, self.seed)) & np.uint64(
            (1 << self.bits) - 1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        words = np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        )
        offsets = np.arange(
            0, len(words) + 1, self.n_bins // len(shifts), dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, words.view(np.int64))


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def densify(minima: np.ndarray, probe_order: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its ``probe_order``. Every row must have a non-empty bin."""
    is_filled = minima != _EMPTY_BIN
    dense = minima.copy()
    rows, bins = np.nonzero(~is_filled)
    n_probed = 0
    while len(rows):
        n_probes = max(1, min(n_probed, _PROBES_PER_BATCH // len(rows)))
        probes = probe_order[bins, n_probed : n_probed + n_probes]
        hits = is_filled[rows[:, None], probes]
        found = hits.any(axis=1)
        dense[rows[found], bins[found]] = minima[
            rows[found], probes[found, hits[found].argmax(axis=1)]
        ]
        rows = rows[~found]
        bins = bins[~found]
        n_probed = n_probed + n_probes
    return dense
