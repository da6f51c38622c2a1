"""Predefined reports over a directory with ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.

Each report applies one operator to a full table. Long outputs are returned as checksums so that two runs or two
implementations can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from platewise.llm.boilerplate import remove_boilerplate
from platewise.llm.bpe import BytePairCodec
from platewise.llm.embedding_dedup import find_embedding_duplicates
from platewise.llm.jaccard_join import cluster_by_jaccard
from platewise.llm.language import fit_language_model
from platewise.llm.packing import pack_documents, explode_pieces
from platewise.llm.secret_scan import (
    BASE_RULES,
    EXAMPLE,
    LIVE,
    find_secrets,
    with_secrets,
)
from platewise.llm.sharding import rebalance_shards, record_size, with_positions
from platewise.llm.tokens import read_tokenizer
from platewise.llm.toxicity import fit_toxicity_model
from platewise.storage import new_scratch_path, scratch_scope

N_SHARDS = 8
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents to measure accuracy."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold_index(4) == 2
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.family",
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9, and flag one per cluster to keep."""
    return find_embedding_duplicates(_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size. ``slot`` is a document's position in its shard."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    with scratch_scope(spark):
        slot_map = rebalance_shards(docs, new_scratch_path(spark, "slot-map"), N_SHARDS)
    summary = {
        "size": record_size("text"),
        "text_crc32": coalesce(crc32("text"), lit(0)),
        "law": lit("bytes"),
    }
    sharded = with_positions(
        slot_map.assign(docs).withColumns(summary).drop("text"), slot_map
    )
    placeholder = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        *summary,
        "shard",
        col("position").alias("slot"),
        placeholder,
        "virtual_slot",
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that repeat across many pages of the same source."""
    return remove_boilerplate(
        _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of the ids and decoded text."""
    codec = BytePairCodec(read_tokenizer(WORD_TOKENIZER))
    encoded = _table(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets, including how many are classified as live or as examples.

    For base rules, the span covers the full regex match, so an assignment starts at the variable name.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def count_secrets(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    start = when(col("kind").isin(base_kinds), col("match_start")).otherwise(
        col("start")
    )
    return with_secrets(docs, find_secrets(docs).withColumn("start", start)).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in base_kinds),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind.isin(base_kinds))),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("verdict", LIVE),
        count_secrets("verdict", EXAMPLE),
        array_join("secrets.verdict", ",").alias("verdicts"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels to measure accuracy."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold_index(5) == 0
    model = fit_toxicity_model(
        docs, _table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("verdict")
    )
    predicted = (col("verdict.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "verdict.score", predicted, "verdict.evidence"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_by_jaccard(_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, and return the sequence and offset of each piece."""
    pieces = explode_pieces(
        pack_documents(
            _table(spark, data_dir, "documents"), read_tokenizer(BYTE_TOKENIZER)
        )
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
