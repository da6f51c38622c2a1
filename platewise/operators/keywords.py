"""Count-based extraction of distinctive keywords and phrases from reviews."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    when,
)

from platewise.functions.values import rounded_sort_key
from platewise.operators import tfidf
from platewise.operators.joins import balanced_join
from platewise.operators.phrases import find_phrases
from platewise.operators.ranking import top_n_rows, top_k_per_group
from platewise.parallel import run_concurrently, get_shuffle_partitions
from platewise.storage import materialize

TOP_POLARITY_TERMS = 25

# Limits on broadcast size and per-task data during keyword counting. They do not affect the result.
COMMON_TERMS = 20_000
SPLIT_GROUPS = 10_000
TEXT_BYTES_PER_PART = 2**20
TEXT_BYTES_PER_TASK = 8 * 2**20

# Each task counts, scores and sorts at once, so it gets less data than a regular shuffle partition.
_TASKS_PER_PARTITION = 4


def top_negative_terms(
    weights: DataFrame, k: int = TOP_POLARITY_TERMS, by: Column | None = None
) -> DataFrame:
    """Rank the ``k`` terms with the lowest ``weight``, or the lowest value of ``by``, breaking ties by term."""
    return top_n_rows(weights, k, [asc("weight" if by is None else by), "term"])


def top_positive_terms(
    weights: DataFrame, k: int = TOP_POLARITY_TERMS, by: Column | None = None
) -> DataFrame:
    """Rank the ``k`` terms with the highest ``weight``, or the highest value of ``by``, breaking ties by term."""
    return top_n_rows(weights, k, [desc("weight" if by is None else by), "term"])


def polar_terms(
    weights: DataFrame, k: int = TOP_POLARITY_TERMS, by: Column | None = None
) -> DataFrame:
    """Return the ``k`` most negative and ``k`` most positive terms as ``side, rank, term, weight``."""
    negative = top_negative_terms(weights, k, by).withColumn("side", lit("negative"))
    positive = top_positive_terms(weights, k, by).withColumn("side", lit("positive"))
    return negative.unionByName(positive).select("side", "rank", "term", "weight")


def term_share_differences(documents: DataFrame) -> DataFrame:
    """Weight each term by the fraction of positive documents containing it minus the fraction of negative ones."""
    label_counts = [
        count_if(col("label") == 1).alias("positive"),
        count_if(col("label") == 0).alias("negative"),
    ]
    doc_frequencies = (
        tfidf.term_occurrences(documents, "label", distinct=True)
        .groupBy("term")
        .agg(*label_counts)
    )
    counts, totals = run_concurrently(
        documents.sparkSession,
        lambda: materialize(doc_frequencies),
        documents.agg(*label_counts).first,
    )
    weight = col("positive") / max(totals.positive, 1) - col("negative") / max(
        totals.negative, 1
    )
    return counts.select("term", weight.alias("weight"))


def group_keywords(documents: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Return each group's top ``k`` terms by total TF-IDF as ``group, rank, term, weight``.

    The (group, term) pairs are many times larger than the raw text, so the text is shuffled instead, into
    partitions of bounded size. Each task then emits only the pairs that can still reach the top ``k``.
    """
    texts = materialize(documents.select(col(group).alias("group"), "text"))
    term_stats = materialize(tfidf.term_statistics(tfidf.term_frequencies(texts)))
    idf = tfidf.inverse_document_frequency(col("df"), tfidf.count_documents(term_stats))
    terms = term_stats.dropna(subset="term").withColumn("idf", idf)
    common_terms = tfidf.rank_terms(terms, COMMON_TERMS).select("term", "idf")
    candidates = materialize(
        _candidate_terms(_repartition_by_group(texts), common_terms, k)
    )

    unsplit = candidates.filter(~col("is_split")).drop("is_split")
    totals = unsplit.unionByName(
        candidates.filter("is_split")
        .groupBy("group", "term")
        .agg(F.sum("count").alias("count"))
    )
    with_idf = balanced_join(
        totals,
        terms.select("term", "idf"),
        "term",
        key_counts=candidates.groupBy("term").count(),
    )
    return _top_terms_by_tfidf(with_idf, ["group"], k).select(
        col("group").alias(group), "rank", "term", "weight"
    )


def phrase_sentiment(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``n_documents``, ``n_positive`` and ``positive_share``, computed over the documents containing each phrase."""
    phrase_stats = (
        find_phrases(documents, phrases, "review_id", "label")
        .groupBy("phrase")
        .agg(
            count("*").alias("n_documents"),
            F.sum("label").alias("n_positive"),
            avg("label").alias("positive_share"),
        )
    )
    return phrases.join(phrase_stats, "phrase", "left").fillna(
        0, ["n_documents", "n_positive"]
    )


def _repartition_by_group(texts: DataFrame) -> DataFrame:
    """Repartition texts by group. The largest groups are salted with ``part``, which is null for all others."""
    texts = texts.filter(col("text") != "")
    group_sizes = materialize(
        texts.groupBy(col("group").alias("key")).agg(
            F.sum(octet_length("text")).alias("size")
        )
    )
    n_bytes = group_sizes.agg(F.sum("size")).first()[0] or 1
    target_tasks = _TASKS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession)
    n_tasks = max(
        min(target_tasks, n_bytes // TEXT_BYTES_PER_PART),
        math.ceil(n_bytes / TEXT_BYTES_PER_TASK),
    )
    part_bytes = min(TEXT_BYTES_PER_PART, math.ceil(n_bytes / target_tasks))

    large_groups = (
        group_sizes.filter(col("size") > part_bytes)
        .orderBy(desc("size"), "key")
        .limit(SPLIT_GROUPS)
    )
    with_size = texts.join(
        broadcast(large_groups), col("group").eqNullSafe(col("key")), "left"
    )
    # The input partition ID spreads duplicate texts and is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), "text"), ceil(col("size") / part_bytes))
    return with_size.select("group", salt.alias("part"), "text").repartition(
        n_tasks, "group", "part"
    )


def _candidate_terms(
    partitioned_texts: DataFrame, common_terms: DataFrame, k: int
) -> DataFrame:
    """Return ``group, term, count, is_split`` per part, pruning common terms to the top ``k`` in unsplit groups."""
    counts = (
        tfidf.term_occurrences(partitioned_texts, "group", "part")
        .groupBy("group", "part", "term")
        .count()
    )
    with_idf = counts.join(broadcast(common_terms), "term", "left").withColumn(
        "is_split", col("part").isNotNull()
    )
    # A term whose IDF or total count is unknown in this task is ranked in its own group, so it is never pruned.
    with_idf = with_idf.withColumn(
        "undecided", when(col("idf").isNull() | col("is_split"), col("term"))
    )
    return _top_terms_by_tfidf(with_idf, ["group", "part", "undecided"], k).select(
        "group", "term", "count", "is_split"
    )


def _top_terms_by_tfidf(counts: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Add ``weight`` as ``count * idf`` and rank the top ``k`` terms per key, breaking ties by term."""
    weighted = counts.withColumn("weight", col("count") * col("idf"))
    return top_k_per_group(
        weighted, keys, k, [rounded_sort_key("weight").desc(), "term"]
    )
