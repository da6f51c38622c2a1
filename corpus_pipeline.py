"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns. To run the full pipeline::

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from platewise.functions.values import quote_identifier, unique_column_name
from platewise.llm.boilerplate import remove_boilerplate
from platewise.llm.jaccard_join import drop_near_duplicates
from platewise.llm.language import fit_language_model
from platewise.llm.packing import pack_documents, explode_pieces
from platewise.llm.queries import BYTE_TOKENIZER
from platewise.llm.secret_scan import find_secrets, redact_secrets
from platewise.llm.tokens import read_tokenizer
from platewise.session import create_session_builder
from platewise.storage import (
    materialize,
    require_path_absent,
    save_table,
    scratch_scope,
)


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return fit_language_model(docs).keep_identified(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of a source, and drop documents left blank as a result.

    Duplicate documents count as a single page, because the next stage must keep one of them.
    """
    removed_count_col = unique_column_name(docs, "n_removed")
    cleaned_df = remove_boilerplate(
        docs, count_copies=False, count_col=removed_count_col
    )
    filtered_df = cleaned_df.filter(
        (col(removed_count_col) == 0) | col("text").rlike(r"\S")
    )
    return _with_char_count(filtered_df.select(*map(quote_identifier, docs.columns)))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with few owners, leaving widely copied examples intact. No documents are dropped."""
    return _with_char_count(redact_secrets(docs, find_secrets(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per piece, with its token ids."""
    return explode_pieces(pack_documents(docs, read_tokenizer(BYTE_TOKENIZER)))


STAGES = [
    ("language_id", filter_known_languages),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", deduplicate_documents),
    ("secret_scans", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir``, materializing each intermediate result.

    Only the final result is retained: in the new directory ``output_path`` if given, otherwise as a scratch table.
    """
    if output_path:
        require_path_absent(spark, output_path)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as retain_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        packed_df = final_stage(spark, docs, sf_dir)
        return (
            save_table(packed_df, output_path)
            if output_path
            else retain_result(packed_df)
        )


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "sf_dir", metavar="TABLES", help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "output_path", metavar="OUTPUT", help="folder to write, which must not exist"
    )
    arguments = vars(parser.parse_args())
    run(create_session_builder("corpus pipeline").getOrCreate(), **arguments)
