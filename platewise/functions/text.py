"""Column expressions for text normalization, tokenization, n-gram extraction and phrase merging."""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    concat,
    contains,
    expr,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from platewise.functions.values import ColumnOrName, as_column

# Characters removed during cleaning. Java matches an explicit character class about twice as fast as ranges.
_PUNCTUATION_AND_DIGITS = re.escape(string.punctuation + string.digits)
_BREAK_CHARS = r"\r\n\t"


def strip_punctuation(text: ColumnOrName, breaks: str = "") -> Column:
    """Remove ASCII punctuation and digits, and replace each line break or tab with ``breaks``.

    By default, words on either side of a break are concatenated; pass ``breaks=" "`` to keep them separate.
    """
    if not breaks:
        return regexp_replace(text, f"[{_PUNCTUATION_AND_DIGITS}{_BREAK_CHARS}]", "")
    stripped = regexp_replace(text, f"[{_PUNCTUATION_AND_DIGITS}]", "")
    for character in "\r\n\t":
        stripped = replace(stripped, lit(character), lit(breaks))
    return stripped


def normalize_text(text: ColumnOrName, breaks: str = "") -> Column:
    """Lowercase the text, then clean it with :func:`strip_punctuation`."""
    return strip_punctuation(lower(text), breaks)


def tokenize(text: ColumnOrName, keep_empty: bool = False) -> Column:
    """Split text on ASCII whitespace, which excludes non-breaking spaces. Null text returns an empty array."""
    text = as_column(text)
    # Splitting on a plain space bypasses the regex engine, and cleaned text rarely contains other whitespace.
    separator = when(text.rlike(r"\A[^\t\n\x0B\f\r]*+\z"), " ").otherwise(r"\s")
    tokens = coalesce(split(text, separator), array())
    return tokens if keep_empty else array_remove(tokens, "")


@functools.cache
def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words. Requires an active SparkSession."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def is_stop_word(token_col: str, stop_words: Sequence[str] | None = None) -> Column:
    """Check whether ``token_col`` holds a lowercase stop word. Uses English stop words by default."""
    return expr(_stop_word_predicate_sql(f"`{token_col}`", stop_words))


def remove_stop_words(
    tokens_col: str, stop_words: Sequence[str] | None = None
) -> Column:
    """Remove stop words from the array column ``tokens_col``, preserving order and duplicates."""
    return expr(
        f"filter(`{tokens_col}`, token -> NOT {_stop_word_predicate_sql('token', stop_words)})"
    )


def ngram_starts(tokens_col: str, n: int) -> Column:
    """Return the zero-based start index of each n-gram in ``tokens_col``."""
    return when(
        size(tokens_col) >= n, sequence(lit(0), size(tokens_col) - n)
    ).otherwise(array())


def ngram_at(tokens_col: str, start: Column, n: int) -> Column:
    """Return the space-separated n-gram that begins at index ``start``."""
    parts = [get(tokens_col, start)]
    for offset in range(1, n):
        parts += [lit(" "), get(tokens_col, start + offset)]
    return concat(*parts)


def ngrams(tokens_col: str, n: int = 3) -> Column:
    """Return the overlapping n-grams of ``tokens_col`` in order, or an empty array for fewer than ``n`` tokens."""
    return transform(
        ngram_starts(tokens_col, n), lambda start: ngram_at(tokens_col, start, n)
    )


def contains_phrase(text: ColumnOrName, phrase: Column) -> Column:
    """Check whether ``text`` contains ``phrase``. Casts to binary, which Spark searches about twice as fast."""
    return contains(as_column(text).cast("binary"), phrase.cast("binary"))


def fuse_phrases(text: ColumnOrName, phrases: ColumnOrName) -> Column:
    """Replace spaces with underscores in every occurrence of each phrase, applying the phrases in order.

    Phrases match as substrings, so they can start or end inside a word, and overlapping phrases chain together.
    """

    def merge_phrase(acc: Column, phrase: Column) -> Column:
        merged = replace(acc, phrase, replace(phrase, lit(" "), lit("_")))
        return when(contains_phrase(acc, phrase), merged).otherwise(acc)

    return aggregate(phrases, as_column(text), merge_phrase)


def _stop_word_predicate_sql(token_expr: str, stop_words: Sequence[str] | None) -> str:
    """Build the predicate as SQL, which needs a single JVM call whereas ``isin`` needs several per word."""
    words = english_stop_words() if stop_words is None else stop_words
    literals = [
        "'" + word.replace("\\", "\\\\").replace("'", "\\'") + "'" for word in words
    ]
    return f"({token_expr} IN ({', '.join(literals)}))" if literals else "false"
