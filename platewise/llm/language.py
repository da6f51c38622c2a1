"""Hierarchical language identification: predict the language family, then the language within it.

Each stage is a one-vs-one classifier with a linear support vector machine (SVM) per pair of classes, trained
on hashed byte n-grams. An SVM that only has to separate Spanish from Portuguese can concentrate its weights
on the few n-grams that distinguish them.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, greatest, least, xxhash64

from platewise.functions.values import ColumnOrName, array_literal
from platewise.llm.batches import (
    count_values,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    strings_to_buffers,
    text_or_empty,
    iter_text_slices,
)
from platewise.llm.calibration import fit_sigmoid, sigmoid
from platewise.llm.sampling import sample_per_label
from platewise.llm.words import normalize_letters
from platewise.operators.ranking import top_k_per_group
from platewise.storage import materialize, scratch_scope

UNDETERMINED = "und"

# Groups of languages with similar written forms, by ISO 639-1 code. Any unlisted language forms its own family.
FAMILIES = {
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "Indo-Aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Austronesian": ("id", "jv", "ms", "su", "tl"),
}

# Each pairwise classifier has 256 KB of weights, so these limits cap the size of the model sent to every task.
MAX_LANGUAGES = 256
MAX_PAIRWISE_CLASSIFIERS = 1024

_NGRAM_SIZES = (2, 3, 4)
_FEATURE_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_SLICE_BYTES = 1 << 17
_MAX_EPOCHS = 50
_TOLERANCE = 0.02

# Key of the top-level family classifier. Within-family classifiers are keyed by family name.
_FAMILY_CLASSIFIER_KEY = "families"


@dataclass(frozen=True)
class NgramProfiles:
    """Sparse unit vectors, one per text, holding the square roots of its relative n-gram frequencies."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NgramProfiles:
        """Build profiles for up to 65,536 texts from within-word n-grams, padding each word with a space at both ends."""
        space = pa.scalar(" ", pa.large_string())
        data, offsets = strings_to_buffers(
            pc.binary_join_element_wise(space, normalize_letters(texts), space, space)
        )
        row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
        byte_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))
        is_letter = data != _SPACE
        ngrams, keys = data.astype(np.uint32), []
        for n in _NGRAM_SIZES:
            ngrams = ngrams[:-1] << 8 | data[n - 1 :]
            inner_masks = [
                is_letter[pos : pos + len(ngrams)] for pos in range(1, n - 1)
            ]
            in_word = (
                np.logical_and.reduce(inner_masks)
                if inner_masks
                else is_letter[:-1] | is_letter[1:]
            )
            keys.append(
                (
                    ngrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
                    | byte_row_keys[: len(ngrams)]
                ).compress(in_word)
            )
        keys, counts = count_values(np.concatenate(keys))
        offsets = np.searchsorted(keys, row_keys)
        totals = np.repeat(
            np.diff(lengths_to_offsets(counts)[offsets]).astype(np.float32),
            np.diff(offsets),
        )
        return cls(
            offsets, keys.astype(np.uint16), np.sqrt(counts.astype(np.float32) / totals)
        )

    def take(self, rows: np.ndarray) -> NgramProfiles:
        """Return the profiles at the given row indices."""
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return NgramProfiles(
            lengths_to_offsets(lengths), self.features[indices], self.values[indices]
        )

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the feature indices and values of each vector."""
        return [
            (self.features[start:end], self.values[start:end])
            for start, end in itertools.pairwise(self.offsets)
        ]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with a dense weight vector."""
        products = np.append(weights.take(self.features) * self.values, np.float32(0))
        return np.add.reduceat(products, self.offsets)[:-1] * (
            np.diff(self.offsets) > 0
        )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier built from pairwise linear models.

    ``duels`` maps each pair of classes to the weights that give the log-odds of the first class.
    """

    classes: tuple[str, ...]
    duels: Mapping[tuple[str, str], np.ndarray]

    def decide(
        self, profiles: NgramProfiles
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the class with the most votes for each text, and its minimum and maximum pairwise probabilities.

        Ties are broken by the higher minimum probability, then by class order. Both probabilities are NaN if there
        are no pairwise classifiers.
        """
        shape = len(self.classes), len(profiles.offsets) - 1
        votes = np.zeros(shape)
        min_prob = np.full(shape, np.nan)
        max_prob = np.full(shape, np.nan)
        for class_pair, weights in self.duels.items():
            first_prob = sigmoid(profiles.dot(weights).astype(np.float64))
            for class_idx, prob in zip(
                map(self.classes.index, class_pair), (first_prob, 1 - first_prob)
            ):
                votes[class_idx] += prob > 0.5
                min_prob[class_idx], max_prob[class_idx] = np.fmin(
                    min_prob[class_idx], prob
                ), np.fmax(max_prob[class_idx], prob)
        best_idx = np.argmax(2 * votes + min_prob, axis=0), np.arange(shape[1])
        return (
            np.array(self.classes, object)[best_idx[0]],
            min_prob[best_idx],
            max_prob[best_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A two-stage language classifier.

    ``contests`` holds the family classifier and one classifier per family. It is empty if there was no training data.
    """

    contests: Mapping[str, OneVsOneClassifier]

    def identify(self, text: ColumnOrName) -> Column:
        """Predict ``lang`` and ``family`` from the full text, with the probabilities ``score`` and ``recognition``.

        ``score`` is the prediction's minimum pairwise probability, and is near 0.5 for a mix of two trained
        languages. ``recognition`` is its maximum, and is near 0.5 only for text unlike any trained language.
        Text that is null or has no letters gets ``und``, a null family and 0 for both probabilities, as does
        all text if the model is empty.
        """
        schema = "lang string, family string, score double, recognition double"
        return map_texts(text, self._identify, schema, _SLICE_BYTES)

    def keep_identified(
        self, docs: DataFrame, min_recognition: float = 0.6, text_col: str = "text"
    ) -> DataFrame:
        """Drop rows that are ``und`` or below ``min_recognition``. An empty model drops only rows with no letters."""
        if not self.contests:
            return docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))
        recognition = self.identify(text_col)["recognition"]
        return docs.filter(
            recognition >= min_recognition if min_recognition > 0 else recognition > 0
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        lang = np.full(len(texts), UNDETERMINED, object)
        family = np.full(len(texts), None, object)
        score, recognition = np.zeros((2, len(texts)))
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.contests and len(valid_rows):
            profiles = NgramProfiles.of(texts.take(valid_rows))
            family[valid_rows], score[valid_rows], recognition[valid_rows] = (
                self.contests[_FAMILY_CLASSIFIER_KEY].decide(profiles)
            )
            for family_name in set(family[valid_rows]):
                profile_idx = np.flatnonzero(family[valid_rows] == family_name)
                rows = valid_rows[profile_idx]
                lang[rows], min_prob, max_prob = self.contests[family_name].decide(
                    profiles.take(profile_idx)
                )
                score[rows], recognition[rows] = np.fmin(
                    score[rows], min_prob
                ), np.fmax(recognition[rows], max_prob)
        # A single-language model has no pairwise classifiers, so fmin replaces its NaN probabilities with 1.
        columns = [
            pa.array(lang, pa.string()),
            pa.array(family, pa.string()),
            *np.fmin([score, recognition], 1),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang", "family", "score", "recognition"]
        )


def fit_language_model(
    docs: DataFrame,
    *,
    examples_per_class: int = 1500,
    cost: float = 4.0,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model for up to ``MAX_LANGUAGES`` languages on the labelled rows whose text contains a letter.

    Each language or family is trained on at most ``examples_per_class`` distinct full texts. Those with the
    lowest hashes are sampled, so duplicates and row order do not affect the result. Each SVM is trained in its
    own task, on at most twice that many texts. A higher ``cost`` fits the training data more closely.
    """
    text = text_or_empty(text_col)
    lang = col(lang_col).cast("string")
    labelled_df = docs.select(
        lang.alias("lang"), xxhash64(text).alias("draw"), text.alias("text")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    with scratch_scope(docs.sparkSession):
        sample_keys_df = materialize(labelled_df.select("lang", "draw").distinct())
        counts_by_lang = dict(
            sample_keys_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        )
        if len(counts_by_lang) > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages.")
        sample_keys_df = materialize(
            sample_per_label(sample_keys_df, "lang", counts_by_lang, examples_per_class)
        )
        classes = _classes_by_classifier(sorted(counts_by_lang), families)
        n_pairs = sum(len(names) * (len(names) - 1) // 2 for names in classes.values())
        if n_pairs > MAX_PAIRWISE_CLASSIFIERS:
            raise ValueError(
                f"These languages need {n_pairs} duels; sort more of them into families."
            )
        assignments_df = _assign_pairwise_examples(
            sample_keys_df, classes, examples_per_class
        )
        examples_df = labelled_df.join(
            broadcast(sample_keys_df), ["lang", "draw"], "left_semi"
        ).distinct()

        def train_pair(examples: pa.Table) -> pa.Table:
            examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
            is_first = pc.equal(examples["side"], examples["first"]).to_numpy()
            weights = _fit_pairwise_svm(
                examples["text"].cast(pa.large_string()).combine_chunks(),
                is_first,
                cost,
            )
            return examples.select(["contest", "first", "second"])[:1].append_column(
                "weights", [[weights.tobytes()]]
            )

        weights_df = (
            examples_df.join(assignments_df, ["lang", "draw"])
            .repartition(4 * n_pairs + 1, "contest", "first", "second")
            .groupBy("contest", "first", "second")
            .applyInArrow(
                train_pair,
                "contest string, first string, second string, weights binary",
            )
        )
        pairwise_weights = {name: {} for name in classes}
        for classifier, first, second, weights in sorted(weights_df.collect()):
            pairwise_weights[classifier][first, second] = np.frombuffer(
                weights, np.float32
            )
    return LanguageModel(
        {
            name: OneVsOneClassifier(tuple(classes[name]), pairwise_weights[name])
            for name in classes
        }
    )


def _classes_by_classifier(
    languages: list[str], families: Mapping[str, tuple[str, ...]]
) -> dict[str, list[str]]:
    family_by_lang = {
        lang: family for family, members in families.items() for lang in members
    }
    langs_by_family: dict[str, list[str]] = {}
    for lang in languages:
        langs_by_family.setdefault(
            family_by_lang.get(lang, f"{lang} alone"), []
        ).append(lang)
    return (
        {_FAMILY_CLASSIFIER_KEY: sorted(langs_by_family), **langs_by_family}
        if langs_by_family
        else {}
    )


def _assign_pairwise_examples(
    sample_keys_df: DataFrame, classes: Mapping[str, list[str]], examples_per_class: int
) -> DataFrame:
    """Assign sampled texts to the pairwise classifiers they train, with the class label in ``side``."""
    labels = [
        {
            "lang": lang,
            "contest": classifier,
            "side": label,
            "rivals": [name for name in classes[classifier] if name != label],
        }
        for family in classes.get(_FAMILY_CLASSIFIER_KEY, [])
        for lang in classes[family]
        for classifier, label in ((_FAMILY_CLASSIFIER_KEY, family), (family, lang))
    ]
    labels_array = array_literal(
        labels,
        "struct<lang: string, contest: string, side: string, rivals: array<string>>",
    )
    matching_labels = explode(
        F.filter(labels_array, lambda entry: entry.lang == col("lang"))
    ).alias("role")
    labelled_df = sample_keys_df.select("draw", matching_labels).select(
        "draw", "role.*"
    )
    sampled_df = top_k_per_group(
        labelled_df, ["contest", "side"], examples_per_class, ["draw", "lang"]
    )
    pair_cols = {"first": least("side", "rival"), "second": greatest("side", "rival")}
    return sampled_df.select(
        "lang", "draw", "contest", "side", explode("rivals").alias("rival")
    ).withColumns(pair_cols)


def _fit_pairwise_svm(texts: pa.Array, is_first: np.ndarray, cost: float) -> np.ndarray:
    """Fit a squared-hinge SVM by dual coordinate descent (Hsieh et al., 2008), and scale its weights to log-odds.

    There is no intercept, so a text with no known n-grams favours neither class.
    """
    vectors = [
        row
        for _, batch in iter_text_slices(texts, _SLICE_BYTES)
        for row in NgramProfiles.of(batch).rows()
    ]
    labels = np.where(is_first, 1.0, -1.0)
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = np.zeros(len(vectors))
    regularization = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(vectors)):
            features, values = vectors[row]
            gradient = (
                labels[row] * (weights.take(features) @ values)
                - 1
                + regularization * duals[row]
            )
            step = max(-gradient / (1 + regularization), -duals[row])
            if step:
                duals[row] += step
                weights[features] += step * labels[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    margins = np.array(
        [weights.take(features) @ values for features, values in vectors]
    )
    slope, _ = fit_sigmoid(
        np.concatenate([margins, -margins]), np.concatenate([is_first, ~is_first])
    )
    return (slope * weights).astype(np.float32)
