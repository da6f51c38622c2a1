"""Byte-pair encoding (BPE) over a trie of distinct words, and the corresponding decoding.

Dropping the last token of an encoding gives the encoding of the remaining prefix (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so only the last token of each prefix needs to be stored. A depth-first
traversal of the trie computes that token once per node and reuses it for all words that share the prefix.
"""

from __future__ import annotations

import array
import json
import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    get,
    make_valid_utf8,
    transform,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from platewise.functions.values import ColumnOrName, as_column
from platewise.llm.batches import map_texts
from platewise.llm.tokens import (
    ENCODE_SLICE_BYTES,
    PreTokenizer,
    WordCache,
    validate_wordwise_encoding,
)

# Byte-level alphabet: printable bytes map to themselves, and the rest map to consecutive code points from U+0100.
_ALPHABET = sorted(ByteLevel.alphabet())
_BYTE_OF_SYMBOL = dict(
    zip(_ALPHABET, sorted(range(256), key=lambda byte: chr(byte) not in _ALPHABET))
)


class MergeTable:
    """BPE merge rules, indexed for finding the last token of a prefix as each symbol is appended."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        self._inner = {
            symbol: token for symbol, token in vocab.items() if len(symbol) == 1
        }
        self._final = {
            symbol: vocab[symbol + end_of_word_suffix] for symbol in self._inner
        }
        # Maps right token -> left token -> (merge rank, merged token).
        self._merges: dict[int, dict[int, tuple[int, int]]] = {}
        # The right spine of each token's merge tree, bottom up, as (token, rank of the merge that consumes it).
        self._right_ends = {
            token: ((token, math.inf),)
            for token in (*self._inner.values(), *self._final.values())
        }
        self._lengths = dict.fromkeys(self._right_ends, 1)
        for rank, pair in enumerate(merges):
            left = vocab[pair[0]]
            right = vocab[pair[1]]
            merged = vocab["".join(pair)]
            if (
                left not in self._lengths
                or right not in self._lengths
                or merged in self._lengths
            ):
                raise ValueError(
                    f"The merge of {pair} does not make a new token out of two earlier ones."
                )
            self._merges.setdefault(right, {})[left] = rank, merged
            self._right_ends[merged] = (
                *self._right_ends[right][:-1],
                (right, rank),
                (merged, math.inf),
            )
            self._lengths[merged] = self._lengths[left] + self._lengths[right]

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids of each non-empty word, in time linear in the size of the trie."""
        encodings, lengths = {}, self._lengths
        last_tokens: list[int] = []
        stack = [iter(self._trie_of(words).items())]
        while stack:
            for symbol, child in stack[-1]:
                last_tokens.append(self._last_token(last_tokens, symbol))
                if isinstance(child, dict):
                    stack.append(iter(child.items()))
                    break
                tokens, end = [], len(last_tokens)
                while end:
                    tokens.append(last_tokens[end - 1])
                    end -= lengths[tokens[-1]]
                encodings[child] = tokens[::-1]
                last_tokens.pop()
            else:
                stack.pop()
                del last_tokens[-1:]
        return encodings

    def _trie_of(self, words: Iterable[str]) -> dict:
        """Build a trie of nested dicts. Each word is a leaf keyed by the bitwise complement of its final symbol id."""
        root: dict = {}
        for word in words:
            node = root
            for symbol in map(self._inner.__getitem__, word[:-1]):
                node = node.get(symbol) or node.setdefault(symbol, {})
            node[~self._final[word[-1]]] = word
        return root

    def _last_token(self, last_tokens: list[int], symbol: int) -> int:
        """Return the last token after appending ``symbol``, given the last tokens of all shorter prefixes.

        The new token merges with its left neighbour if that merge ranks before the one that would otherwise
        consume the neighbour. This repeats with the next neighbour until no merge applies.
        """
        token = symbol if symbol >= 0 else ~symbol
        start = len(last_tokens)
        while start and (merges_by_left := self._merges.get(token)):
            for left, consumed_rank in self._right_ends[last_tokens[start - 1]]:
                if left in merges_by_left and merges_by_left[left][0] < consumed_rank:
                    token = merges_by_left[left][1]
                    start = start - self._lengths[left]
                    break
            else:
                break
        return token


class BytePairCodec:
    """Column encoder and decoder that matches a byte-level BPE tokenizer from the ``tokenizers`` library.

    The library only normalises and pre-tokenises the distinct words; merges are applied here. Neither encoding
    nor decoding requires a shuffle, and task memory is bounded by the word cache and the longest text.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = config["decoder"]
        if (
            model["type"] != "BPE"
            or any(
                model[option]
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or (decoder and decoder["type"] != "ByteLevel")
            or not model["vocab"].keys() >= set(_ALPHABET)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        validate_wordwise_encoding(tokenizer)
        self._table = MergeTable(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )
        self._splitter = PreTokenizer(tokenizer)
        self._vocab = tokenizer.get_vocab()
        self._restores_bytes = decoder is not None

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids. Null gives an empty array.

        No special tokens are added, but any already in the text are recognised.
        """
        cache = WordCache(self._encode_words)

        def encode_slice(texts: pa.Array) -> pa.Array:
            ids, offsets = cache.encode(texts)
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )

        return map_texts(text, encode_slice, "array<int>", ENCODE_SLICE_BYTES)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text, including special tokens.

        Null and unknown ids are skipped, and a null array gives an empty string. If the tokenizer has no decoder,
        the token strings are joined with spaces.
        """
        token_strings = [""] * (max(self._vocab.values()) + 1)
        for token, token_id in self._vocab.items():
            token_strings[token_id] = (
                _token_to_latin1(token) if self._restores_bytes else token
            )
        id_to_token = _string_literals(token_strings)
        tokens = transform(
            as_column(ids).cast("array<int>"),
            lambda token_id: get(id_to_token, token_id),
        )
        if not self._restores_bytes:
            return concat_ws(
                " ", tokens if all(token_strings) else array_remove(tokens, "")
            )
        # A token can end inside a multi-byte character, so concatenate the bytes before decoding them as UTF-8.
        return make_valid_utf8(
            F.encode(concat_ws("", tokens), "ISO-8859-1").cast("string")
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        pieces_per_word = list(map(self._splitter.pieces, words))
        encodings = self._table.encode(
            {
                piece
                for pieces in pieces_per_word
                for piece in pieces
                if isinstance(piece, str)
            }
        )
        encodings.update((token, [token]) for token in self._splitter.added.values())
        packed = {
            piece: array.array("I", tokens).tobytes()
            for piece, tokens in encodings.items()
        }
        return [b"".join(map(packed.__getitem__, pieces)) for pieces in pieces_per_word]


def _string_literals(strings: list[str]) -> Column:
    """Build a large array literal in the JVM, because ``lit`` would send the elements one at a time."""
    jvm = SparkSession.active()._jvm
    separator = "\uffff"
    values = jvm.java.util.regex.Pattern.compile(separator).split(
        separator.join(strings), -1
    )
    return Column(jvm.org.apache.spark.sql.functions.lit(values))


def _token_to_latin1(token: str) -> str:
    """Return the bytes that a token represents as a Latin-1 string, one character per byte."""
    is_byte_level = _BYTE_OF_SYMBOL.keys() >= set(token)
    return (
        bytes(map(_BYTE_OF_SYMBOL.get, token)) if is_byte_level else token.encode()
    ).decode("latin-1")
