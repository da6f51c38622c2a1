"""Vectorized word splitting and 64-bit shingle hashing for batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    strings_to_buffers,
    strings_from_buffers,
)

SHINGLE_WORDS = 5

# SplitMix64 constants: 2^64 divided by the golden ratio, and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LETTERS_OR_SPACE = bytes(
    code if code > 127 or chr(code) in string.ascii_letters else ord(" ")
    for code in range(256)
)
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def random_uint64(n: int, seed: int) -> np.ndarray:
    """Return ``n`` pseudorandom 64-bit integers that are reproducible for a seed across NumPy versions."""
    return mix64(
        (np.arange(1, n + 1, dtype=np.uint64) + mix64(np.array([seed], np.uint64)))
        * GOLDEN_GAMMA
    )


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace every character other than a letter or combining mark with a space."""
    data, offsets = strings_to_buffers(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " ")
    )
    return strings_from_buffers(
        np.frombuffer(data.tobytes().translate(_LETTERS_OR_SPACE), np.uint8), offsets
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace. Return the flattened words and the word count of each text."""
    # Trim first: Arrow reads past trailing whitespace and does not split if the next bytes are invalid UTF-8.
    word_lists = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))
    data, offsets = strings_to_buffers(word_lists.flatten())
    is_nonempty = np.diff(offsets) > 0
    words = strings_from_buffers(data, np.append(offsets[:-1][is_nonempty], len(data)))
    return words, np.diff(
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    )


def shingle_hashes(
    texts: pa.Array, n: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``n`` lowercased words. Return the flattened hashes and per-text offsets.

    A text with fewer than ``n`` words yields a single shingle of all its words. A text with no words hashes to 0.
    """
    words, n_words = split_words(pc.utf8_lower(texts))
    starts = lengths_to_offsets(n_words + n)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = _hash_words(words)
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    n_shingles = np.maximum(n_words - n + 1, 1)
    return mix64(
        rolling_hashes[concat_ranges(starts[:-1], n_shingles)]
    ), lengths_to_offsets(n_shingles)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash non-empty strings, reading eight bytes at a time."""
    data, offsets = strings_to_buffers(words)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    n_blocks = (np.diff(offsets) + 7) // 8
    positions = np.repeat(offsets[:-1], n_blocks) + 8 * concat_ranges(0, n_blocks)
    bytes_left = np.repeat(offsets[1:], n_blocks) - positions
    blocks = uint64_windows[positions] & _BYTE_MASKS[np.minimum(bytes_left, 8)]
    return np.add.reduceat(
        mix64(blocks + bytes_left.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_blocks)[:-1],
    )
