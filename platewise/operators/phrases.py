"""N-gram counting, phrase selection, and merging of phrases into single tokens.

A phrase table has the columns ``rank`` and ``phrase``. Documents store normalised text in ``text``.
"""

from __future__ import annotations

import collections
import itertools
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_union,
    broadcast,
    col,
    concat_ws,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    get,
    least,
    left,
    lit,
    pmod,
    replace,
    sequence,
    sort_array,
    split,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from platewise.functions.text import (
    contains_phrase,
    fuse_phrases,
    ngram_at,
    ngram_starts,
    tokenize,
)
from platewise.functions.text_batches import (
    count_ngrams,
    merge_phrases_batch,
    map_batches,
    tokenize_batch,
)
from platewise.functions.values import array_literal, unique_column_name
from platewise.operators.joins import balanced_join, fits_broadcast, union_all
from platewise.operators.ranking import assign_dense_ids, top_n_rows
from platewise.storage import materialize

PHRASE_NGRAM_SIZE = 3
PHRASE_MIN_COUNT = 51
PHRASE_TOP_K = 40

# Number of texts sampled, and of top-k candidate n-grams taken from them. These affect run time, never the result.
NOMINATING_TEXTS = 10_000
NOMINEES = 5_000

# Maximum dictionary sizes for an exhaustive search and for an inlined hash table, respectively.
INLINE_PHRASES = 64
HASHED_PHRASES = 20_000

# Larger dictionaries are joined to batches of at most this many texts.
TEXTS_PER_BATCH = 32_768


def explode_ngrams(documents: DataFrame, n: int = PHRASE_NGRAM_SIZE) -> DataFrame:
    """Return one ``ngram`` row for every ``n`` consecutive tokens, including stop words."""
    tokens = documents.select(tokenize("text").alias("tokens"))
    starts = tokens.select("tokens", explode(ngram_starts("tokens", n)).alias("start"))
    return starts.select(ngram_at("tokens", col("start"), n).alias("ngram"))


def ngram_counts(
    documents: DataFrame,
    n: int = PHRASE_NGRAM_SIZE,
    min_count: int = 1,
    top_k: int | None = None,
) -> DataFrame:
    """Return ``ngram, n_occurrences`` for the n-grams that occur at least ``min_count`` times.

    With ``top_k``, n-grams that cannot be among the ``top_k`` most frequent may be pruned. This avoids
    shuffling the rare n-grams, but scans ``documents`` more than once, so it should be materialized.
    """
    counts = (
        None
        if top_k is None or top_k > NOMINEES
        else _count_top_k_candidates(documents, n, min_count, top_k)
    )
    if counts is None:
        counts = (
            explode_ngrams(documents, n)
            .groupBy("ngram")
            .agg(F.count("*").alias("n_occurrences"))
        )
    return counts.filter(col("n_occurrences") >= min_count)


def build_phrase_dictionary(
    documents: DataFrame,
    n: int = PHRASE_NGRAM_SIZE,
    min_count: int = PHRASE_MIN_COUNT,
    top_k: int | None = PHRASE_TOP_K,
) -> DataFrame:
    """Return ``rank, phrase, n_occurrences`` for the ``top_k`` frequent n-grams, or for all of them if ``None``."""
    counts = ngram_counts(documents, n, min_count, top_k).withColumnRenamed(
        "ngram", "phrase"
    )
    order = [desc("n_occurrences"), "phrase"]
    ranked = (
        assign_dense_ids(counts, order, "rank", id_type="bigint")
        if top_k is None
        else top_n_rows(counts, top_k, order)
    )
    return ranked.select("rank", "phrase", "n_occurrences")


def merge_phrases(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Rewrite ``text`` as :func:`~platewise.functions.text.fuse_phrases` does, applying phrases in rank order.

    The strategy depends on the dictionary size and does not affect the result. A small dictionary is applied
    in full to every text. A medium one is narrowed to each text's candidate phrases by a per-row hash lookup.
    A large one is joined to batches of texts, so each batch receives only the phrases that it contains.
    """
    phrases = phrases.select("rank", "phrase").filter(col("phrase").contains(" "))
    words = col("words")
    core_hash = when(
        (get(words, 0) != "") & (get(words, 2) != ""), _hash_phrase_core(words, lit(0))
    )
    head = phrases.orderBy("rank", "phrase").limit(
        max(INLINE_PHRASES, HASHED_PHRASES) + 1
    )
    head = (
        head.withColumn("words", _split_words("phrase"))
        .select("phrase", core_hash.alias("core"))
        .collect()
    )
    if len(head) <= INLINE_PHRASES:
        return _merge_by_search(documents, [row.phrase for row in head])
    if (
        len(head) <= HASHED_PHRASES
        and sum(row.core is None for row in head) <= INLINE_PHRASES
    ):
        return documents.withColumn(
            "text", fuse_phrases("text", _filter_candidate_phrases(head))
        )
    return _merge_by_join(documents, phrases)


def find_phrases(documents: DataFrame, phrases: DataFrame, *keys: str) -> DataFrame:
    """Return one row of ``keys`` and ``phrase`` for every distinct phrase that is a substring of a document."""
    head = [row.phrase for row in phrases.take(INLINE_PHRASES + 1)]
    if len(head) > INLINE_PHRASES:
        matches = _find_by_join(
            materialize(documents.select(*keys, "text")), phrases, *keys
        )
        return (
            matches.filter(~col("phrase").contains("_"))
            .select(*keys, "phrase")
            .distinct()
        )
    contained = F.filter(
        array_literal(sorted(set(head)), "string"),
        lambda phrase: contains_phrase("text", phrase),
    )
    return documents.select(*keys, explode(contained).alias("phrase"))


def _count_top_k_candidates(
    documents: DataFrame, n: int, min_count: int, top_k: int
) -> DataFrame | None:
    """Return exact counts of the sampled candidates, or ``None`` if another n-gram could be in the ``top_k``.

    Each batch counts all its n-grams, then emits the candidates' counts and, under a null n-gram, the highest
    non-candidate count. The sum of those maxima is an upper bound on the total count of any non-candidate.
    """

    def count_all(batch: pa.RecordBatch) -> pa.RecordBatch:
        return count_ngrams(tokenize_batch(batch["text"]), n)

    def count_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = count_all(batch)
        is_candidate = pc.is_in(counts["ngram"], candidates)
        max_other = (
            pc.max(counts["n_occurrences"].filter(pc.invert(is_candidate))).as_py() or 0
        )
        return pa.concat_batches(
            [
                counts.filter(is_candidate),
                pa.record_batch([[None], [max_other]], counts.schema),
            ]
        )

    def aggregate_counts(
        texts: DataFrame, count_fn: Callable[[pa.RecordBatch], pa.RecordBatch]
    ) -> DataFrame:
        batch_counts = map_batches(
            texts, count_fn, "ngram string, n_occurrences bigint"
        )
        return batch_counts.groupBy("ngram").agg(
            F.sum("n_occurrences").alias("n_occurrences")
        )

    texts = documents.select(col("text").cast("string"))
    sample_counts = aggregate_counts(
        texts.coalesce(1).limit(NOMINATING_TEXTS), count_all
    )
    candidates = (
        sample_counts.orderBy(desc("n_occurrences"), "ngram")
        .limit(NOMINEES)
        .toArrow()["ngram"]
        .combine_chunks()
    )
    totals = aggregate_counts(texts, count_candidates).toArrow()
    upper_bound = sum(
        totals["n_occurrences"].filter(totals["ngram"].is_null()).to_pylist()
    )
    if (
        upper_bound >= min_count
        and sum(count > upper_bound for count in totals["n_occurrences"].to_pylist())
        < top_k
    ):
        return None
    return documents.sparkSession.createDataFrame(totals).dropna()


def _merge_by_search(documents: DataFrame, phrases: list[str]) -> DataFrame:
    """Merge phrases by scanning each batch of texts once per phrase."""

    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.set_column(
            batch.column_names.index("text"),
            "text",
            merge_phrases_batch(batch["text"], phrases),
        )

    documents = documents.withColumn("text", col("text").cast("string"))
    return map_batches(documents, merge_batch, documents.schema)


def _hash_phrase_core(words: Column, start: Column) -> Column:
    """Hash a trigram's core: its middle word plus one character on either side, which any matching text must share."""
    before, middle, after = (get(words, start + offset) for offset in range(3))
    return xxhash64(substring(before, -1, 1), middle, substring(after, 1, 1))


def _filter_candidate_phrases(ranked_phrases: list[Row]) -> Column:
    """Return, in input order, the phrases of the ``phrase, core`` rows whose core hash is null or occurs in ``text``."""
    buckets: list[list[int]] = [[] for _ in range(2 * len(ranked_phrases))]
    unhashed: list[int] = []
    for idx, (_, core_hash) in enumerate(ranked_phrases):
        (unhashed if core_hash is None else buckets[core_hash % len(buckets)]).append(
            idx
        )
    phrases, core_hashes = (
        array_literal(values, dtype)
        for values, dtype in zip(zip(*ranked_phrases), ("string", "bigint"))
    )

    def lookup_indices(core_hash: Column) -> Column:
        bucket = array_literal(buckets, "array<int>")[pmod(core_hash, len(buckets))]
        return F.filter(bucket, lambda idx: core_hashes[idx] == core_hash)

    def hash_cores(words: Column) -> Column:
        return transform(words, lambda _, start: _hash_phrase_core(words, start))

    matched = flatten(
        transform(transform(array(_split_words("text")), hash_cores)[0], lookup_indices)
    )
    return transform(
        sort_array(array_union(matched, array_literal(unhashed, "int"))),
        lambda idx: phrases[idx],
    )


def _merge_by_join(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Merge phrases by joining on each batch's distinct windows, so a phrase is shuffled per batch, not per occurrence."""
    batch_col = unique_column_name(documents, "batch")
    batched = materialize(
        documents.withColumn(
            batch_col, expr(f"monotonically_increasing_id() div {TEXTS_PER_BATCH}")
        )
    )
    texts = batched.select(col(batch_col).alias("batch"), "text")
    window_matches = union_all(
        _match_windows(
            materialize(_explode_word_windows(texts, n_words, "batch").distinct()),
            phrase_group,
            max_word_len,
        )
        for n_words, max_word_len, phrase_group in _group_by_word_count(phrases)
    )

    def merge_batch(rows: pa.Table, matches: pa.Table) -> pa.Table:
        merged = pa.array(
            _merge_matched_phrases(rows["text"].to_pylist(), matches), rows["text"].type
        )
        return rows.set_column(
            rows.column_names.index("text"), "text", merged
        ).drop_columns(batch_col)

    return (
        batched.groupBy(batch_col)
        .cogroup(window_matches.groupBy("batch"))
        .applyInArrow(merge_batch, documents.schema)
    )


def _merge_matched_phrases(
    texts: list[str | None], matches: pa.Table
) -> list[str | None]:
    """Merge each text's phrases in rank order, looking up its windows in the ``window, rank, phrase`` matches."""
    matches = matches.sort_by(
        [("rank", "ascending"), ("phrase", "ascending")], null_placement="at_start"
    )
    phrase_indices = {}
    indices_by_window = collections.defaultdict(list)
    for window, *phrase_key in zip(
        *(matches[name].to_pylist() for name in ("window", "rank", "phrase"))
    ):
        indices_by_window[tuple(window.split(" "))].append(
            phrase_indices.setdefault(tuple(phrase_key), len(phrase_indices))
        )
    replacements = [(phrase, phrase.replace(" ", "_")) for _, phrase in phrase_indices]
    window_sizes = set(map(len, indices_by_window))

    def merge_text(text: str) -> str:
        words = text.replace("_", " ").split(" ")
        windows = itertools.chain(
            *(zip(*(words[start:] for start in range(size))) for size in window_sizes)
        )
        for idx in sorted(
            set().union(*filter(None, map(indices_by_window.get, windows)))
        ):
            text = text.replace(*replacements[idx])
        return text

    return [text and merge_text(text) for text in texts]


def _find_by_join(documents: DataFrame, phrases: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys, rank, phrase`` for each occurrence of a phrase, using equi-joins.

    Windows are deduplicated first, so each is matched once no matter how many texts contain it.
    """
    occurrences = []
    for n_words, max_word_len, phrase_group in _group_by_word_count(phrases):
        windows = _explode_word_windows(documents, n_words, *keys)
        match_fn = _match_words if n_words == 1 else _match_windows
        matched = match_fn(
            windows.select("window").distinct(), phrase_group, max_word_len
        )
        occurrences.append(
            balanced_join(windows, materialize(matched), "window").drop("window")
        )
    return union_all(occurrences)


def _group_by_word_count(phrases: DataFrame) -> list[tuple[int, int, DataFrame]]:
    """Return each group's word count, maximum word length and ``rank, phrase, words`` rows."""
    phrases = phrases.select("rank", "phrase", _split_words("phrase").alias("words"))
    longest_word = F.max(array_max(transform("words", lambda word: F.length(word))))
    group_stats = phrases.groupBy(F.size("words")).agg(longest_word).collect()
    return [
        (n_words, max_word_len, phrases.filter(F.size("words") == n_words))
        for n_words, max_word_len in group_stats
    ]


def _explode_word_windows(documents: DataFrame, n_words: int, *keys: str) -> DataFrame:
    """Return ``keys, window`` for each sliding window of ``n_words`` words. A phrase of that size must lie within one."""
    texts = documents.select(*keys, _split_words("text").alias("words"))
    starts = texts.withColumn("start", explode(ngram_starts("words", n_words)))
    return starts.select(
        *keys, ngram_at("words", col("start"), n_words).alias("window")
    )


def _match_words(
    windows: DataFrame, phrases: DataFrame, longest_word: int
) -> DataFrame:
    """Return ``window, rank, phrase`` where a one-word phrase is a substring of a one-word window."""
    length = F.length("window")
    substrings = windows.withColumn("start", explode(sequence(lit(0), length)))
    sizes = sequence(lit(0), least(length - col("start"), lit(longest_word)))
    substrings = substrings.withColumn("n", explode(sizes))
    substrings = substrings.select(
        "window", substring("window", col("start") + 1, "n").alias("phrase")
    )
    return balanced_join(
        substrings, phrases.select("rank", "phrase"), "phrase"
    ).distinct()


def _match_windows(
    windows: DataFrame, phrases: DataFrame, longest_word: int
) -> DataFrame:
    """Add ``rank, phrase`` where trimming the first and last words of a ``window`` yields a phrase.

    The first word is trimmed and filtered before the last, so the candidate count is additive, not multiplicative.
    """

    def explode_lengths(word: Column) -> Column:
        return explode(sequence(lit(0), least(F.length(word), lit(longest_word))))

    def drop_last_word(words: Column) -> Column:
        return array_join(F.slice(words, 1, F.size(words) - 1), " ")

    words, trimmed_len = col("words"), col("kept")
    first_word = words[0]
    last_word = element_at(words, -1)
    prefixes = windows.withColumn("words", _split_words("window")).withColumn(
        "kept", explode_lengths(first_word)
    )
    prefixes = prefixes.select(
        *windows.columns,
        last_word.alias("last_word"),
        substr(drop_last_word(words), F.length(first_word) - trimmed_len + 1).alias(
            "opening"
        ),
    )
    prefix_hashes = materialize(
        phrases.select(xxhash64(drop_last_word(words)).alias("hash")).distinct()
    )
    prefix_matches = balanced_join(
        prefixes.withColumn("hash", xxhash64("opening")),
        prefix_hashes,
        "hash",
        "left_semi",
    )
    candidates = prefix_matches.withColumn(
        "kept", explode_lengths(col("last_word"))
    ).select(
        *windows.columns,
        concat_ws(" ", "opening", left("last_word", trimmed_len)).alias("wording"),
    )
    phrase_lookup = phrases.select(
        "rank", "phrase", array_join(words, " ").alias("wording")
    )
    # The hashes may fit in a broadcast even if the phrases do not, which filters out most candidates before the shuffle.
    hashes = phrase_lookup.select(xxhash64("wording").alias("hash"))
    if fits_broadcast(hashes):
        candidates = candidates.join(
            broadcast(hashes), xxhash64("wording") == col("hash"), "left_semi"
        )
    return balanced_join(candidates, phrase_lookup, "wording").drop("wording")


def _split_words(text: str) -> Column:
    """Split on spaces and underscores, since a phrase may extend one that has already been merged."""
    return split(replace(text, lit("_"), lit(" ")), " ")
