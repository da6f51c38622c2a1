"""Tests for splitting batches of texts into words."""

import pyarrow as pa

from platewise.llm.words import split_words


def test_split_words_ignores_bytes_past_end_of_slice():
    # The invalid UTF-8 bytes are synthetic and simulate arbitrary data that follows a batch in memory.
    texts = pa.array([b"a b ", b"\xff" * 4], pa.large_binary()).view(pa.large_string())[
        :1
    ]
    words, n_words = split_words(texts)
    assert (words.to_pylist(), list(n_words)) == (["a", "b"], [2])
