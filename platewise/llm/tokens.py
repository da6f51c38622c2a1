"""Tokenizer loading and batch text encoding with a per-word cache."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from platewise.llm.batches import strings_to_buffers, strings_from_buffers

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

ENCODE_SLICE_BYTES = 2 << 20

_CACHE_BYTES = 96 << 20
_BYTES_PER_CACHE_ENTRY = 160
_WORDS_PER_BATCH = 1 << 15

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# UTF-8 lead bytes of all whitespace characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Latin, Greek and Cyrillic letters that lowercase to a single letter. None is a combining character.
_PLAIN_LETTERS = "".join(
    chr(code)
    for code in (*range(0x250), *range(0x386, 0x500))
    if chr(code).lower().isalpha()
)
_PROBE_TEXT = "One, two.  It's été 42,\n \u00a0and so on. "


def read_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` file, by default from the directory in ``TOKENIZER_DIR``.

    Truncation and padding are disabled. The tokenizer is shipped with each task, so executors do not
    need access to the file.
    """
    path = (
        name
        if os.path.isabs(name)
        else os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def validate_wordwise_encoding(tokenizer: Tokenizer) -> None:
    """Raise ``ValueError`` if word-by-word and full-text encoding can differ, e.g. when a prefix is added."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_literal = not any(
        token.single_word or token.lstrip or token.rstrip or token.normalized
        for token in added_tokens
    )
    if tokenizer.pre_tokenizer is None or not is_literal:
        raise ValueError(
            "This tokenizer does not split words, or does not match its added tokens literally."
        )
    probe = _PROBE_TEXT.join(["", *(f"{token.content} " for token in added_tokens), ""])
    words, _ = split_at_token_boundaries(pa.array([probe]))
    text_ids, *word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *words.to_pylist()]
    )
    if text_ids != [token_id for ids in word_ids for token_id in ids]:
        raise ValueError("This tokenizer does not encode a text word by word.")


def split_at_token_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly at boundaries no token can span. Return the segments and per-text offsets.

    Splits occur before the last space preceding a word, and between a letter and a comma or period.
    """
    data, offsets = strings_to_buffers(texts)
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start[spaces[~_MAY_BE_SPACE[data[spaces + 1]]]] = True
    before_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_start[before_punct[_IS_LETTER[data[before_punct]]] + 1] = True
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return strings_from_buffers(data, starts), np.searchsorted(starts, offsets)


class PreTokenizer:
    """Runs the steps that precede a tokenizer's model: added-token matching, normalization and splitting."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.added = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        longest_first = sorted(self.added, key=len, reverse=True)
        self._around_added = re.compile(
            "(" + "|".join([*map(re.escape, longest_first), "(?!)"]) + ")"
        )
        self._plain_symbols = self._symbols_of_plain_words()
        self._plain_word = re.compile(
            f" ?[{_PLAIN_LETTERS}]+" if self._plain_symbols else "(?!)"
        )

    def pieces(self, word: str) -> Sequence[str | int]:
        """Split a word into strings for the model to encode separately, with added tokens replaced by their ids."""
        if self._plain_word.fullmatch(word):
            return (word.translate(self._plain_symbols),)
        return [
            piece
            for part in self._around_added.split(word)
            for piece in self._by_library(part)
        ]

    def _symbols_of_plain_words(self) -> dict[int, str]:
        """Build a character translation table for alphabetic words, so most words can skip the library call.

        The table is empty if the tokenizer does not map such words to a single piece, character by character.
        """
        symbols = {
            ord(letter): "".join(map(str, self._by_library(letter)))
            for letter in _PLAIN_LETTERS
        }
        symbols[ord(" ")] = "".join(map(str, self._by_library(" a"))).removesuffix(
            symbols[ord("a")]
        )
        probes = [
            _PLAIN_LETTERS,
            f" {_PLAIN_LETTERS[::-1]}",
            *(word for word in self.added if word.strip().isalpha()),
        ]
        return (
            symbols
            if all(
                self._by_library(probe) == [probe.translate(symbols)]
                for probe in probes
            )
            else {}
        )

    def _by_library(self, text: str) -> list[str | int]:
        if text in self.added:
            return [self.added[text]]
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]


class WordCache:
    """Encodes texts with a function that maps words to packed token ids, memoized in a size-bounded cache."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}
        self._n_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._n_bytes > _CACHE_BYTES:
            self._known, self._n_bytes = {}, 0
        words, word_offsets = split_at_token_boundaries(texts)
        dict_encoded = pc.dictionary_encode(words)
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = sorted(
            word for word in distinct_words if word not in self._known
        )
        for start in range(0, len(cache_misses), _WORDS_PER_BATCH):
            batch = cache_misses[start : start + _WORDS_PER_BATCH]
            packed = self._encode_words(batch)
            self._known.update(zip(batch, packed, strict=True))
            self._n_bytes += (
                sum(map(len, batch))
                + sum(map(len, packed))
                + _BYTES_PER_CACHE_ENTRY * len(batch)
            )
        packed = pa.array(
            list(map(self._known.__getitem__, distinct_words)), pa.large_binary()
        )
        data, offsets = strings_to_buffers(packed.take(dict_encoded.indices))
        return data.view(TOKEN_DTYPE), offsets[word_offsets] // TOKEN_DTYPE.itemsize
