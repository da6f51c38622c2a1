"""Pack tokenised documents into training sequences in a single pass with bounded memory.

Each partition runs best-fit bin packing over a fixed number of open windows (bins). When a piece fits in none of
them, the fullest window is emitted (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best is
Better than First", 2001). Only the windows still open at the end of each partition are shuffled and merged.
"""

from __future__ import annotations

import array
import bisect
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, floor, inline, shiftright, substring
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from platewise.llm.batches import (
    limit_arrow_batch_size,
    text_or_empty,
    iter_text_slices,
)
from platewise.llm.tokens import (
    ENCODE_SLICE_BYTES,
    TOKEN_DTYPE,
    PreTokenizer,
    WordCache,
    validate_wordwise_encoding,
)
from platewise.storage import materialize

# Number of partitions whose leftover windows are merged in a single task.
MERGE_FAN_IN = 64

# A sequence id holds the packer's index in its high bits and a per-packer counter in this many low bits.
_COUNT_BITS = 32

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "tokens": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of token ids, at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SequencePacker:
    """Best-fit bin packer with up to ``n_windows`` open windows of ``capacity`` tokens, sorted by free space."""

    def __init__(self, capacity: int, n_windows: int, max_padding: int) -> None:
        self.windows: list[list[Piece]] = []
        self._rooms: list[int] = []
        self._capacity = capacity
        self._n_windows = n_windows
        self._max_padding = max_padding

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece of any length and yield any windows closed as a result."""
        while len(piece.ids) >= self._capacity:
            full_piece, piece = piece.cut(self._capacity)
            yield [full_piece]
        if not len(piece.ids):
            return
        if len(self.windows) == self._n_windows and len(piece.ids) > self._rooms[-1]:
            fullest = self.windows.pop(0)
            free_space = self._rooms.pop(0)
            if free_space > self._max_padding:
                head, piece = piece.cut(free_space)
                fullest.append(head)
            yield fullest

        best_fit = bisect.bisect_left(self._rooms, len(piece.ids))
        fits = best_fit < len(self.windows)
        window, free_space = (
            (self.windows.pop(best_fit), self._rooms.pop(best_fit))
            if fits
            else ([], self._capacity)
        )
        window.append(piece)
        if free_space := free_space - len(piece.ids):
            insert_at = bisect.bisect_right(self._rooms, free_space)
            self.windows.insert(insert_at, window)
            self._rooms.insert(insert_at, free_space)
        else:
            yield window

    def drain(self) -> Iterator[list[Piece]]:
        """Flush the open windows, repacking underfilled ones so that at most one exceeds ``max_padding``."""
        repacker = SequencePacker(self._capacity, 1, self._max_padding)
        for window, free_space in zip(self.windows, self._rooms):
            yield from (
                [window]
                if free_space <= self._max_padding
                else itertools.chain(*map(repacker.place, window))
            )
        yield from repacker.windows


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 1024,
    *,
    end_id: int = 0,
    n_windows: int = 32,
    max_padding: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, append the EOS token ``end_id``, and pack them into sequences of up to ``capacity`` tokens.

    Long documents are first split into full sequences. A piece that fits in one sequence is split only to fill a
    window that would otherwise be emitted with more than ``max_padding`` free tokens (default: ``capacity // 64``).
    With ``max_padding=capacity`` it is never split. Only the last sequence of each merge can exceed the limit.

    Returns one row per sequence: a unique ``sequence_id``; its unpadded ``tokens``, as little-endian 32-bit ids; and
    its ``pieces``, each with the integer ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens``
    and ``offset`` in the sequence. Every row is packed, including duplicates and rows with a null id, and null
    text is treated as empty. Which pieces share a sequence depends on the input partitioning. The packed
    partitions are materialized so that task retries cannot produce inconsistent results.
    """
    if capacity < 1 or n_windows < 1:
        raise ValueError("Packing needs at least one window of at least one id.")
    validate_wordwise_encoding(tokenizer)
    limit_arrow_batch_size()
    max_padding = capacity // 64 if max_padding is None else max_padding

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SequencePacker(capacity, n_windows, max_padding)
        sequence_ids = itertools.count(
            2 * TaskContext.get().partitionId() << _COUNT_BITS
        )
        for documents in _tokenize_batches(batches, tokenizer, end_id):
            yield _windows_to_batch(
                [window for piece in documents for window in packer.place(piece)],
                sequence_ids,
            )
        yield _windows_to_batch(packer.windows, sequence_ids, leftover=True)

    def merge_leftovers(key: tuple[pa.Scalar, ...], leftovers: pa.Table) -> pa.Table:
        packer = SequencePacker(capacity, n_windows, max_padding)
        closed = [
            window
            for piece in _iter_pieces(leftovers.sort_by("sequence_id"))
            for window in packer.place(piece)
        ]
        sequence_ids = itertools.count(2 * key[0].as_py() + 1 << _COUNT_BITS)
        return pa.table(_windows_to_batch([*closed, *packer.drain()], sequence_ids))

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    packed = materialize(texts.mapInArrow(pack_partition, schema))
    merge_key = floor(shiftright("sequence_id", _COUNT_BITS + 1) / MERGE_FAN_IN)
    merged = (
        packed.where("leftover")
        .withColumn("merger", merge_key)
        .groupBy("merger")
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where(~col("leftover")).unionByName(merged).drop("leftover")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id``, ``tokens`` and their checksum."""
    piece_tokens = substring(
        "tokens",
        col("offset") * TOKEN_DTYPE.itemsize + 1,
        col("length") * TOKEN_DTYPE.itemsize,
    )
    pieces = sequences.select("sequence_id", inline("pieces"), "tokens").withColumn(
        "tokens", piece_tokens
    )
    return pieces.withColumn("ids_crc32", crc32("tokens"))


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[list[Piece]]:
    """Tokenise ``doc_id, text`` batches one slice at a time, yielding a list with one piece per document."""
    pre_tokenizer = PreTokenizer(tokenizer)
    model = tokenizer.model

    def encode_word(word: str) -> bytes:
        ids = array.array("I")
        for part in pre_tokenizer.pieces(word):
            ids.fromlist(
                [part]
                if isinstance(part, int)
                else [token.id for token in model.tokenize(part)]
            )
        return ids.tobytes()

    cache = WordCache(lambda words: list(map(encode_word, words)))
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], ENCODE_SLICE_BYTES):
            ids, offsets = cache.encode(texts)
            tokens_per_doc = np.split(
                np.insert(ids, offsets[1:], end_id),
                (offsets + np.arange(len(offsets)))[1:-1],
            )
            yield [
                Piece(doc_id, 0, len(tokens), tokens.copy())
                for doc_id, tokens in zip(
                    batch["doc_id"][rows].tolist(), tokens_per_doc
                )
            ]


def _windows_to_batch(
    windows: list[list[Piece]], sequence_ids: Iterator[int], leftover: bool = False
) -> pa.RecordBatch:
    def build_piece_metadata(window: list[Piece]) -> list[tuple]:
        offsets = itertools.accumulate((len(piece.ids) for piece in window), initial=0)
        return [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(window, offsets)
        ]

    columns = {
        "sequence_id": list(itertools.islice(sequence_ids, len(windows))),
        "tokens": [
            b"".join(piece.ids.tobytes() for piece in window) for window in windows
        ],
        "pieces": list(map(build_piece_metadata, windows)),
        "leftover": [leftover] * len(windows),
    }
    return pa.record_batch(columns, _SEQUENCE_SCHEMA)


def _iter_pieces(sequences: pa.Table) -> Iterator[Piece]:
    for sequence in sequences.to_pylist():
        ids = np.frombuffer(sequence["tokens"], TOKEN_DTYPE)
        for piece in sequence["pieces"]:
            piece_ids = ids[piece["offset"] : piece["offset"] + piece["length"]]
            yield Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], piece_ids)
