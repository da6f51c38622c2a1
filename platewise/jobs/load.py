"""Convert the site's CSV exports to typed Parquet tables so that downstream jobs do not re-parse text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from platewise.functions.reviews import STATUS_ACCEPTED, VOTE_COLUMNS
from platewise.functions.values import parse_int
from platewise.parallel import run_concurrently
from platewise.sources import csv_tables, schemas
from platewise.sources.review_records import parse_records
from platewise.storage import materialize, require_path_absent, save_table


@dataclass(frozen=True)
class ValidatedRecords:
    """The accepted and quarantine tables written by :func:`load_review_records`."""

    accepted: DataFrame
    quarantine: DataFrame


def load_businesses(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Load business CSV files into a typed table."""
    raw_df = csv_tables.read_csv_table(spark, csv_path, schemas.BUSINESS_EXPORT_SCHEMA)
    return save_table(csv_tables.cast_businesses(raw_df), output_path)


def load_reviews(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Load review CSV files, which contain multiline text, into a typed table."""
    raw_df = csv_tables.read_csv_table(spark, csv_path, schemas.REVIEW_EXPORT_SCHEMA)
    return save_table(csv_tables.cast_reviews(raw_df), output_path)


def load_users(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Load user CSV files into a typed table."""
    raw_df = csv_tables.read_csv_table(spark, csv_path, schemas.USER_EXPORT_SCHEMA)
    return save_table(csv_tables.cast_users(raw_df), output_path)


def load_review_records(
    spark: SparkSession, records_path: str, output_path: str
) -> ValidatedRecords:
    """Validate a Parquet table of raw review records and split it into accepted and quarantine tables.

    Accepted records are fully typed. Quarantined records keep their raw text and the rejection reason.
    """
    require_path_absent(spark, output_path)
    raw_df = csv_tables.read_table(
        spark, records_path, schemas.REVIEW_RECORDS_SCHEMA, "parquet"
    )
    is_accepted = col("status") == STATUS_ACCEPTED
    parsed_df = materialize(
        parse_records(raw_df).withColumn("record", when(~is_accepted, col("record")))
    )
    typed_df = parsed_df.filter(is_accepted).withColumns(
        {name: parse_int(name) for name in VOTE_COLUMNS}
    )
    accepted_df, quarantine_df = run_concurrently(
        spark,
        lambda: save_table(typed_df.drop("record"), f"{output_path}/accepted"),
        lambda: save_table(parsed_df.filter(~is_accepted), f"{output_path}/quarantine"),
    )
    return ValidatedRecords(accepted_df, quarantine_df)
