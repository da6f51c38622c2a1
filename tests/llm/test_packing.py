"""Tests for sequence packing, validated by reconstructing documents from their pieces."""

import collections
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm.packing import SequencePacker, Piece, pack_documents, explode_pieces
from platewise.llm.queries import BYTE_TOKENIZER, packed_pieces
from platewise.llm.tokens import TOKEN_DTYPE, read_tokenizer
from tests.llm.corpus import read_rows
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer():
    """Return a byte-level tokenizer."""
    return read_tokenizer(BYTE_TOKENIZER)


def collect_closed_windows(packer, lengths):
    """Pack documents of the given lengths and return the windows closed in the process."""
    return [
        window
        for doc_id, n in enumerate(lengths)
        for window in packer.place(Piece(doc_id, 0, n, np.arange(n)))
    ]


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = collections.Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def encode_with_eos(tokenizer, text):
    """Encode a text directly with the tokenizer library and append the EOS token ID (0)."""
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], TOKEN_DTYPE
    )


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = SequencePacker(capacity=10, n_windows=2, max_padding=10)
    closed_windows = collect_closed_windows(packer, [6, 7, 2, 5, 4])
    assert [
        [len(piece.ids) for piece in window]
        for window in closed_windows + packer.windows
    ] == [[7, 2], [6, 4], [5]]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 5), st.integers(0, 16))
def test_tokens_are_packed_exactly_once_within_window_and_padding_limits(
    lengths, n_windows, max_padding
):
    packer = SequencePacker(16, n_windows, max_padding)
    closed_windows = collect_closed_windows(packer, lengths)
    assert len(packer.windows) <= n_windows
    closed_windows += packer.drain()
    assert all(
        16 - max_padding <= sum(len(piece.ids) for piece in window) <= 16
        for window in closed_windows[:-1]
    )
    pieces = [piece for window in closed_windows for piece in window]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token) for doc_id, n in enumerate(lengths) for token in range(n)
    ]


def test_partial_sequences_are_merged_across_partitions(documents, tokenizer):
    packed_df = pack_documents(
        documents(["one two three"] * 8).repartition(8), tokenizer, capacity=16
    )
    assert get_sequence_lengths(explode_pieces(packed_df).collect()) == [16, 16]


def test_edge_case_documents_are_packed_without_token_loss(
    documents, tokenizer, odd_docs, odd_rows
):
    pieces = explode_pieces(
        pack_documents(odd_docs, tokenizer, capacity=64, n_windows=2)
    ).collect()
    assert max(get_sequence_lengths(pieces)) == 64
    actual = [
        (p.doc_id, *pair)
        for p in pieces
        for pair in enumerate(np.frombuffer(p.tokens, TOKEN_DTYPE).tolist(), p.start)
    ]
    expected = [
        (doc_id, *pair)
        for doc_id, text, *_ in odd_rows
        for pair in enumerate(encode_with_eos(tokenizer, text).tolist())
    ]
    assert collections.Counter(actual) == collections.Counter(expected)
    assert rows(pack_documents(documents([]), tokenizer)) == []


def test_report_covers_all_documents_with_low_padding(spark, data_dir, tokenizer):
    tokens_by_doc = {
        row["doc_id"]: encode_with_eos(tokenizer, row["text"])
        for row in read_rows(data_dir, "documents")
    }
    pieces = sorted(packed_pieces(spark, data_dir).collect())
    packed_counts = collections.Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][
                piece.start : piece.start + piece.length
            ].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 1_024
    assert np.mean(lengths) > 0.99 * 1_024
