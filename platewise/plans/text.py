"""Text feature extraction queries: cleaning, tokenization, trigrams, phrases, vocabulary and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, size

from platewise.functions.text import (
    ngrams,
    normalize_text,
    remove_stop_words,
    strip_punctuation,
    tokenize,
)
from platewise.operators import phrases, sketches, tfidf
from platewise.operators.keywords import group_keywords
from platewise.operators.reviews import normalized
from platewise.operators.sentiment import fit_features
from platewise.plans.dataset import Dataset
from platewise.storage import materialize


def build_labelled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's corpus: valid in-scope reviews with punctuation stripped and a binary label."""
    return Dataset(spark, data_dir).documents.select(
        "review_id", strip_punctuation("text").alias("text"), "label"
    )


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each review three ways: case preserved, lowercased, and lowercased with spaces for line breaks."""
    return Dataset(spark, data_dir).texts.select(
        "review_id",
        strip_punctuation("text").alias("stripped"),
        normalize_text("text").alias("normalized"),
        normalize_text("text", breaks=" ").alias("spaced"),
    )


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into lowercase tokens, with and without English stop words."""
    tokenized = _load_normalized_texts(spark, data_dir).withColumn(
        "tokens", tokenize("text")
    )
    return tokenized.withColumn("terms", remove_stop_words("tokens")).select(
        "review_id",
        concat_ws(" ", "tokens").alias("tokens"),
        concat_ws(" ", "terms").alias("terms"),
        size("tokens").alias("n_tokens"),
        size("terms").alias("n_terms"),
    )


def review_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the word trigrams of each review."""
    tokenized = _load_normalized_texts(spark, data_dir).withColumn(
        "tokens", tokenize("text")
    )
    return tokenized.withColumn("trigrams", ngrams("tokens", 3)).select(
        "review_id",
        concat_ws("|", "trigrams").alias("trigrams"),
        size("trigrams").alias("n_trigrams"),
    )


def trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for the trigrams that occur more than 50 times across all reviews."""
    counts = phrases.ngram_counts(
        _load_normalized_texts(spark, data_dir), 3, phrases.PHRASE_MIN_COUNT
    )
    return counts.withColumnRenamed("ngram", "trigram")


def approx_frequent_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter trigrams (minimum share 0.05%, maximum error 0.01%) without counting the long tail."""
    trigrams = phrases.explode_ngrams(_load_normalized_texts(spark, data_dir), 3).toDF(
        "trigram"
    )
    return sketches.find_heavy_hitters(
        trigrams, "trigram", min_share=0.0005, max_error=0.0001
    )


def approx_ngram_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams, bigrams and trigrams across all reviews."""
    return sketches.estimate_ngram_cardinalities(
        _load_normalized_texts(spark, data_dir)
    )


def phrase_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 most frequent trigrams in in-scope reviews, which feature extraction treats as single terms."""
    return phrases.build_phrase_dictionary(
        materialize(normalized(Dataset(spark, data_dir).documents.select("text")))
    )


def merge_curated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each curated phrase into a single term in every review."""
    dataset = Dataset(spark, data_dir)
    return phrases.merge_phrases(
        normalized(dataset.texts), dataset.curated_phrases
    ).toDF("review_id", "merged_text")


def merge_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each frequent trigram in in-scope reviews into a single term. The dictionary grows with the data."""
    documents = materialize(
        normalized(Dataset(spark, data_dir).documents.select("review_id", "text"))
    )
    dictionary = phrases.build_phrase_dictionary(documents, top_k=None)
    return phrases.merge_phrases(documents, dictionary).toDF("review_id", "merged_text")


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each term a feature index, ordered by descending frequency across all reviews."""
    occurrences = tfidf.term_occurrences(_load_normalized_texts(spark, data_dir))
    counts = materialize(
        occurrences.groupBy("term").agg(count("*").alias("n_occurrences"))
    )
    return tfidf.rank_terms(counts).select("term", "term_index", "n_occurrences")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each vocabulary term in each review (bag of words)."""
    frequencies = materialize(
        tfidf.term_frequencies(_load_normalized_texts(spark, data_dir), "review_id")
    )
    vocabulary = materialize(tfidf.fit_vocabulary(frequencies).select("term"))
    return tfidf.join_vocabulary(frequencies, vocabulary, "left_semi").select(
        "review_id", "term", "tf"
    )


def inverse_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each vocabulary term."""
    return tfidf.fit_vocabulary(
        tfidf.term_frequencies(_load_normalized_texts(spark, data_dir))
    ).select("term", "df", "idf")


def build_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's features: TF-IDF per review and term, with frequent trigrams as single terms."""
    return fit_features(Dataset(spark, data_dir).documents).tfidf()


def restaurant_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 terms per restaurant by total TF-IDF across its reviews."""
    return group_keywords(normalized(Dataset(spark, data_dir).documents), "business_id")


def _load_normalized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized(Dataset(spark, data_dir).texts)
