"""Vectorized text operations on Arrow batches, which avoid allocating a Python string per token."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Intermediate arrays use several times the memory of their batch, so large batches are split to about this size.
BATCH_BYTES = 8 * 2**20

# This byte never occurs in valid UTF-8, so no phrase can match across it.
_TEXT_SEPARATOR = b"\xff"


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch of ``df``, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows_per_slice = math.ceil(len(batch) / (batch.nbytes // BATCH_BYTES + 1))
            for start in range(0, len(batch), rows_per_slice):
                yield func(batch.slice(start, rows_per_slice))

    return df.mapInArrow(process_partition, schema)


def tokenize_batch(texts: pa.Array, stop_words: Sequence[str] = ()) -> pa.ListArray:
    """Tokenize texts like :func:`~platewise.functions.text.tokenize` and remove ``stop_words``."""
    # Trim first, because Arrow reads past the end of a string that has trailing whitespace.
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_rtrim_whitespace(texts.fill_null(""))
    )
    tokens = token_lists.flatten()
    keep_mask = pc.invert(pc.is_in(tokens, pa.array(["", *stop_words], tokens.type)))
    cumulative_counts = np.append(
        0, np.cumsum(keep_mask.to_numpy(zero_copy_only=False))
    )
    return pa.ListArray.from_arrays(
        cumulative_counts[token_lists.offsets.to_numpy()], tokens.filter(keep_mask)
    )


def merge_phrases_batch(texts: pa.Array, phrases: Sequence[str]) -> pa.Array:
    """Merge phrases like :func:`~platewise.functions.text.fuse_phrases`, scanning the batch once per phrase."""
    joined = _TEXT_SEPARATOR.join(
        texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    for phrase in phrases:
        joined = joined.replace(phrase.encode(), phrase.replace(" ", "_").encode())
    return pa.array(
        joined.split(_TEXT_SEPARATOR),
        texts.type,
        mask=texts.is_null().to_numpy(zero_copy_only=False),
    )


def count_ngrams(tokens: pa.ListArray, n: int) -> pa.RecordBatch:
    """Count n-grams and return ``ngram, n_occurrences``. Each distinct n-gram string is built only once."""
    encoded = tokens.flatten().dictionary_encode()
    row_indices = _token_row_indices(tokens)
    codes = encoded.indices.to_numpy()
    end_row_indices = row_indices[n - 1 :]
    starts = np.flatnonzero(row_indices[: len(end_row_indices)] == end_row_indices)
    ngram_codes = pa.table(
        {f"word_{offset}": codes[starts + offset] for offset in range(n)}
    )
    counts = ngram_codes.group_by(
        ngram_codes.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    parts = [
        encoded.dictionary.take(counts[name].combine_chunks())
        for name in ngram_codes.column_names
    ]
    ngrams = pc.binary_join_element_wise(
        *parts, pa.scalar(" ", encoded.dictionary.type)
    )
    return pa.record_batch(
        {"ngram": ngrams, "n_occurrences": counts["count_all"].combine_chunks()}
    )


def count_tokens_per_row(
    tokens: pa.ListArray, codes: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted ``(row, code, count)`` arrays, given a 32-bit code per token. Null codes are skipped."""
    row_indices = _token_row_indices(tokens)[
        codes.is_valid().to_numpy(zero_copy_only=False)
    ]
    packed_keys, counts = np.unique(
        row_indices << 32 | codes.drop_null().to_numpy(), return_counts=True
    )
    return packed_keys >> 32, packed_keys.astype(np.int32), counts


def _token_row_indices(tokens: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(tokens)), tokens.value_lengths().fill_null(0).to_numpy()
    )
