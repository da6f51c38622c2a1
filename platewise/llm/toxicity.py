"""k-nearest-neighbor toxicity scoring, with the labeled neighbors returned as evidence.

Similarity is the exact cosine of TF-IDF vectors. Over the full vocabulary, topic and language would outweigh
a few insults, so the features are limited to terms associated with toxicity in the labeled examples (Yang
and Pedersen, "A Comparative Study on Feature Selection in Text Categorization", 1997). A term is a word or
its stem, so inflected forms match even if no example contains them. A wildcard term matches every word, which
distinguishes a long text with a single suspect word from a text full of them.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from platewise.functions.values import ColumnOrName
from platewise.llm.batches import (
    count_values,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    text_or_empty,
)
from platewise.llm.block_max import BlockMaxIndex
from platewise.llm.calibration import fit_sigmoid, sigmoid
from platewise.llm.sampling import sample_per_label
from platewise.llm.words import normalize_letters, split_words
from platewise.storage import materialize, scratch_scope

# Prefix lengths of candidate stems. Feature selection picks the useful ones, so this works for any suffixing language.
STEM_LETTERS = range(4, 11)

# A term's document rate in toxic examples must be at least MIN_LIFT times its rate in clean examples, and its
# likelihood-ratio statistic must be significant at p < 0.001.
MIN_LIFT = 20
MIN_G_STATISTIC = 10.83

WILDCARD_TERM = "*"

_VECTOR_TYPE = "array<struct<term: int, weight: double>>"
_PREDICTION_SCHEMA = "score double, vote double, evidence array<struct<doc_id: long, label: int, similarity: double>>"


@dataclass(frozen=True)
class TermSpace:
    """The TF-IDF vocabulary, with ``WILDCARD_TERM`` first, and its inverse document frequencies."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's L2-normalized ``(1 + ln tf) * idf`` vector as a list of ``term, weight``."""
        words, n_words = split_words(normalize_letters(texts))
        words = pc.dictionary_encode(words)
        # Prefilter by prefix, which rules out most words.
        candidates = np.flatnonzero(
            pc.is_in(_term_prefixes(words.dictionary), _term_prefixes(self.terms))
        )
        parent_idx, candidate_terms = extract_terms(words.dictionary.take(candidates))
        vocab_idx = pc.index_in(candidate_terms, self.terms)
        n_matches = np.bincount(
            candidates[parent_idx[np.flatnonzero(vocab_idx.is_valid())]],
            minlength=len(words.dictionary),
        )

        positions = np.flatnonzero((n_matches > 0)[words.indices.to_numpy()])
        word = words.indices.to_numpy()[positions]
        row = np.searchsorted(lengths_to_offsets(n_words), positions, "right") - 1
        term = vocab_idx.drop_null().to_numpy()[
            concat_ranges(lengths_to_offsets(n_matches)[word], n_matches[word])
        ]
        keys, counts = count_values(np.repeat(row, n_matches[word]) << 32 | term)
        # The wildcard's term frequency is the word count plus one, so empty texts also get a vector.
        wildcard_keys = np.arange(len(texts)) << 32
        insert_idx = np.searchsorted(keys, wildcard_keys)
        keys = np.insert(keys, insert_idx, wildcard_keys)
        counts = np.insert(counts, insert_idx, n_words + 1)
        row, term = keys >> 32, keys.astype(np.int32)
        weight = (1 + np.log(counts)) * self.idf[term]
        weight /= np.sqrt(np.bincount(row, weight**2))[row]
        offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([term, weight], ["term", "weight"])
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of examples with their ids and labels, plus a linear calibration from vote to log-odds."""

    space: TermSpace
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    k: int
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, text: ColumnOrName) -> Column:
        """Return the full text's ``score`` in [0, 1], its uncalibrated ``vote`` and its neighbors as ``evidence``.

        The ``k`` nearest examples are weighted by squared cosine similarity. A "clean" prior of weight 1
        limits the influence of distant neighbors. Ties favor clean examples. Null or empty text scores the
        same as any text with no discriminative terms.
        """
        return map_texts(
            text,
            lambda texts: self.judge(self.space.vectors(texts)),
            _PREDICTION_SCHEMA,
        )

    def judge(
        self, vectors: pa.ListArray, exclude_ids: np.ndarray | None = None
    ) -> pa.StructArray:
        """Score vectors. For leave-one-out scoring of indexed examples, pass their ids as ``exclude_ids``."""
        terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
        n_neighbors = np.zeros(len(vectors), np.int64)
        results = []
        k = self.k + (exclude_ids is not None)
        wildcard_result = self.index.search(np.array([0]), np.array([1.0]), k)
        for row, span in enumerate(
            itertools.starmap(
                slice, itertools.pairwise(lengths_to_offsets(vectors.value_lengths()))
            )
        ):
            is_wildcard_only = span.stop - span.start == 1
            nearest, cosines = (
                wildcard_result
                if is_wildcard_only
                else self.index.search(terms[span], weights[span], k)
            )
            if exclude_ids is not None:
                keep_idx = np.flatnonzero(self.ids[nearest] != exclude_ids[row])[
                    : self.k
                ]
                nearest = nearest[keep_idx]
                cosines = cosines[keep_idx]
            n_neighbors[row] = len(nearest)
            results.append((nearest, cosines))

        nearest, cosines = map(np.concatenate, zip(*results))
        row = np.repeat(np.arange(len(vectors)), n_neighbors)
        vote_weight = cosines**2
        vote = np.bincount(row, vote_weight * self.labels[nearest], len(vectors)) / (
            1 + np.bincount(row, vote_weight, len(vectors))
        )
        neighbors = [self.ids[nearest], self.labels[nearest], cosines]
        neighbors = pa.StructArray.from_arrays(
            neighbors, ["doc_id", "label", "similarity"]
        )
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(n_neighbors).astype(np.int32), neighbors
        )
        score = sigmoid(self.slope * vote + self.intercept)
        return pa.StructArray.from_arrays(
            [score, vote, evidence], ["score", "vote", "evidence"]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    k: int = 15,
    examples_per_label: int = 5000,
    max_terms: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a calibrated k-NN model on the documents labeled 0 or 1 in ``labels``, joined on their integer id.

    Uses at most ``examples_per_label`` ids per label, sampled by lowest hash, and at most ``max_terms``
    terms. These limits bound the size of the index shipped with each task. Document frequencies are
    computed over all of ``docs``. Calibration uses leave-one-out votes, weighted to match the class
    distribution in ``labels``.

    Other label values and null ids are ignored. Examples are deduplicated by id and by text, and are toxic
    if any duplicate is. With no examples, every score is 0.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    id_labels = labels.select(
        col(id_col).cast("long").alias("id"), col(label_col).cast("int").alias("label")
    )
    id_labels = id_labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
    with scratch_scope(docs.sparkSession):
        id_labels = materialize(
            id_labels.groupBy("id").agg(F.max("label").alias("label"))
        )
        label_counts = dict(id_labels.groupBy("label").count().collect())
        sampled = sample_per_label(
            id_labels.withColumn("draw", xxhash64("id")),
            "label",
            label_counts,
            examples_per_label,
        )
        examples = texts.join(broadcast(sampled), "id").groupBy("text")
        examples = materialize(
            examples.agg(F.min("id").alias("id"), F.max("label").alias("label"))
        )
        n_examples = np.array(
            examples.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
        )
        space = _fit_term_space(
            _select_discriminative_terms(examples, n_examples, max_terms), texts
        )
        vectors = materialize(
            examples.select(
                "id",
                "label",
                map_texts("text", space.vectors, _VECTOR_TYPE).alias("vector"),
            )
        )
        model = _build_example_index(space, vectors.toArrow(), k)
        if not n_examples.any():
            return replace(model, intercept=-math.inf)

        @arrow_udf("double")
        def leave_one_out_vote(vector: pa.Array, example_id: pa.Array) -> pa.Array:
            return model.judge(vector, example_id.to_numpy()).field("vote")

        votes = (
            vectors.select(
                "id", "label", leave_one_out_vote("vector", "id").alias("vote")
            )
            .toArrow()
            .sort_by("id")
        )
        label = votes["label"].to_numpy()
        sample_weights = (
            np.array([label_counts[value] for value in label]) / n_examples[label]
        )
        slope, intercept = fit_sigmoid(
            votes["vote"].to_numpy(), label == 1, sample_weights
        )
    return replace(model, slope=slope, intercept=intercept)


def extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Expand each word into itself and its hyphen-suffixed stems. Return each term's word index and the terms."""
    hyphen, separator = (pa.scalar(text, words.type) for text in ("-", ""))
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.arange(len(words))]
    terms = [words]
    for n in STEM_LETTERS:
        word_indices.append(np.flatnonzero(lengths >= n))
        stems = pc.utf8_slice_codeunits(words.take(word_indices[-1]), 0, n)
        terms.append(pc.binary_join_element_wise(stems, hyphen, separator))
    order = np.argsort(np.concatenate(word_indices), kind="stable")
    return np.concatenate(word_indices)[order], pa.concat_arrays(terms).take(order)


def _term_prefixes(terms: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(terms, 0, min(STEM_LETTERS))


def _select_discriminative_terms(
    examples: DataFrame, n_examples: np.ndarray, max_terms: int
) -> list[str]:
    """Select the terms most significantly associated with the toxic label, ranked by G-test statistic."""
    n_clean, n_toxic = map(int, n_examples)
    if not n_clean or not n_toxic:
        return []

    def texts_to_terms(texts: pa.Array) -> pa.Array:
        words, n_words = split_words(normalize_letters(texts))
        word_idx, terms = extract_terms(words)
        offsets = np.searchsorted(word_idx, lengths_to_offsets(n_words)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, terms.cast(pa.string()))

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / sum(counts))).otherwise(0.0)
            for count in counts
        )

    terms = examples.select(
        "label", map_texts("text", texts_to_terms, "array<string>").alias("terms")
    )
    doc_counts = terms.select(
        "label", explode(array_distinct("terms")).alias("term")
    ).groupBy("term")
    doc_counts = doc_counts.agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    scored = doc_counts.withColumn(
        "g", 2 * (alt_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean)))
    )
    selected = scored.filter(
        (col("g") > MIN_G_STATISTIC) & (toxic / n_toxic >= MIN_LIFT * clean / n_clean)
    )
    return [
        row.term
        for row in selected.orderBy(desc("g"), "term").limit(max_terms).collect()
    ]


def _fit_term_space(terms: list[str], texts: DataFrame) -> TermSpace:
    """Fit IDF weights, computing the document count and document frequencies in one pass over the corpus."""
    space = TermSpace(
        pa.array([WILDCARD_TERM, *terms], pa.large_string()), np.ones(1 + len(terms))
    )
    vectors = texts.select(
        map_texts("text", space.vectors, _VECTOR_TYPE).alias("vector")
    )
    doc_counts = dict(
        vectors.select(explode("vector.term").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    frequencies = np.array(
        [doc_counts.get(term, 0) for term in range(len(space.terms))]
    )
    return replace(space, idf=1 + np.log((1 + frequencies[0]) / (1 + frequencies)))


def _build_example_index(space: TermSpace, examples: pa.Table, k: int) -> ToxicityModel:
    """Index the examples, sorted by their terms so that similar examples share a block."""
    sort_keys = [
        (
            [entry["term"] for entry in vector.as_py()],
            vector[0]["weight"].as_py(),
            label.as_py(),
            example_id.as_py(),
        )
        for example_id, label, vector in zip(*examples.columns)
    ]
    examples = examples.take(
        np.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__), np.int64)
    )
    vectors = examples["vector"].combine_chunks()
    terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
    index = BlockMaxIndex(
        pc.list_parent_indices(vectors).to_numpy(), terms, weights, len(space.terms)
    )
    return ToxicityModel(
        space, index, examples["id"].to_numpy(), examples["label"].to_numpy(), k
    )
