"""Tests for the trie-based BPE encoder and the decoder, checked against the ``tokenizers`` library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from platewise.llm.bpe import BytePairCodec, MergeTable
from platewise.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trips
from platewise.llm.tokens import split_at_token_boundaries, read_tokenizer
from tests.llm.corpus import read_rows
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer(request):
    """Run a test with two tokenizers, one with an end-of-word suffix and one without."""
    return read_tokenizer(request.param)


def encode_with_reference(tokenizer, text):
    """Return the token ids that the ``tokenizers`` library produces for ``text``."""
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.randoms(use_true_random=False),
    st.sets(st.text("ab", min_size=1, max_size=24), max_size=15),
)
def test_trie_encoder_matches_reference_for_random_merges(rng, words):
    vocab, merges = {"a": 0, "b": 1}, []
    for _ in range(12):
        pair = rng.choice(list(vocab)), rng.choice(list(vocab))
        if "".join(pair) not in vocab:
            vocab["".join(pair)] = len(vocab)
            merges.append(pair)
    reference = Tokenizer(models.BPE(vocab, merges))
    assert MergeTable(vocab, merges).encode(words) == {
        word: encode_with_reference(reference, word) for word in words
    }


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"  \n\t\u00a0\u2003\u3000\x1caAsé\u0301Σ1.,'—", "<|endoftext|>"]
        )
    ).map("".join)
)
def test_splitting_into_words_preserves_tokens(tokenizer, text):
    words = split_at_token_boundaries(pa.array([text]))[0].to_pylist()
    assert "".join(words) == text
    assert [
        token for word in words for token in encode_with_reference(tokenizer, word)
    ] == encode_with_reference(tokenizer, text)


def test_encode_and_decode_match_reference_on_edge_cases(tokenizer, odd_docs, odd_rows):
    codec = BytePairCodec(tokenizer)
    encoded = odd_docs.select(codec.encode("text").alias("ids"))
    expected_ids = [encode_with_reference(tokenizer, text) for _, text, *_ in odd_rows]
    expected_rows = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in expected_ids
    ]
    assert_same_rows(encoded.withColumn("text", codec.decode("ids")), expected_rows)
    assert rows(odd_docs.limit(0).select(codec.encode("text"))) == []


def test_decode_handles_arbitrary_ids(table, tokenizer):
    rng = random.Random(1)
    id_lists = [
        None,
        [],
        [None, 64, -1, 99_999, 65],
        *([rng.randrange(300) for _ in range(6)] for _ in range(2_000)),
    ]
    sanitized_id_lists = [
        [token for token in ids or [] if token is not None and token >= 0]
        for ids in id_lists
    ]
    decoded = table([(ids,) for ids in id_lists], "ids array<int>").select(
        BytePairCodec(tokenizer).decode("ids")
    )
    assert_same_rows(
        decoded,
        [
            (tokenizer.decode(ids, skip_special_tokens=False),)
            for ids in sanitized_id_lists
        ],
    )


def test_rejects_tokenizer_that_cannot_encode_words_independently():
    prefix_space_tokenizer = read_tokenizer(BYTE_TOKENIZER)
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    with pytest.raises(ValueError, match="word by word"):
        BytePairCodec(prefix_space_tokenizer)


def test_report_matches_reference(spark, data_dir):
    reference = read_tokenizer(WORD_TOKENIZER)
    expected = []
    for row in read_rows(data_dir, "documents"):
        ids = encode_with_reference(reference, row["text"])
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_same_rows(token_round_trips(spark, data_dir), expected)
