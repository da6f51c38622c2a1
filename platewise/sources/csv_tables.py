"""Readers, writers and type casts for the site's CSV exports."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from platewise.functions.reviews import VOTE_COLUMNS, VOTES_FLAG, has_votes
from platewise.functions.values import parse_iso_date, parse_finite_double, parse_int
from platewise.parallel import run_concurrently
from platewise.sources.schemas import (
    BUSINESS_EXPORT_SCHEMA,
    REVIEW_EXPORT_SCHEMA,
    make_string_schema,
)
from platewise.storage import materialize

# RFC 4180: quotes are escaped by doubling, there is no other escape character, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read CSV files with a common header using an explicit ``schema``. Empty fields become null.

    The schema's columns are required, in any order; extra columns are read as strings, with no schema
    inference. A file with a mismatched header fails the read rather than misaligning its columns. Each
    file is read by a single task so that quoted newlines stay inside their record; ``multiline=False``
    lets Spark split files that have none.
    """
    header_schema = spark.read.csv(path, multiLine=multiline, **_CSV_OPTIONS).schema
    _require_columns(path, header_schema, schema)
    read_schema = StructType(
        [
            schema[field.name] if field.name in schema.names else field
            for field in header_schema
        ]
    )
    return spark.read.csv(
        path, read_schema, multiLine=multiline, enforceSchema=False, **_CSV_OPTIONS
    )


def write_csv_table(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV to a new directory, optionally compressed (e.g. ``gzip``). Round-trips with :func:`read_csv_table`."""
    df.write.csv(path, compression=compression, **_CSV_OPTIONS)


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read a job's input from ``csv`` or ``parquet`` files and validate that it has the columns in ``schema``."""
    if file_format == "csv":
        return read_csv_table(spark, path, schema)
    if file_format != "parquet":
        raise ValueError(
            f"Unknown file format {file_format!r}; expected 'csv' or 'parquet'."
        )
    df = spark.read.parquet(path)
    _require_columns(path, df.schema, schema)
    return df


def read_businesses(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read raw or typed businesses, dropping the location columns that no analysis uses."""
    businesses = read_table(
        spark,
        path,
        make_string_schema("business_id", "name", "city", "categories"),
        file_format,
    )
    return businesses.drop(
        "neighborhood", "address", "state", "postal_code", "latitude", "longitude"
    )


def read_reviews(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read raw or typed reviews."""
    return read_table(spark, path, REVIEW_EXPORT_SCHEMA, file_format)


def read_users(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read ``user_id, name`` from raw or typed users."""
    users = read_table(spark, path, make_string_schema("user_id"), file_format)
    return users.withColumnRenamed("user_name", "name").select("user_id", "name")


def materialize_if_csv(file_format: str, *dfs: DataFrame) -> list[DataFrame]:
    """Materialize CSV-backed DataFrames so that they are parsed once and later passes read splittable files."""
    if file_format != "csv":
        return list(dfs)
    return run_concurrently(
        dfs[0].sparkSession, *(functools.partial(materialize, df) for df in dfs)
    )


def cast_businesses(raw_df: DataFrame) -> DataFrame:
    """Cast the coordinates and ``is_open``, and drop the address. Invalid values become null."""
    casts = {name: parse_finite_double(name) for name in ("latitude", "longitude")}
    return raw_df.select(BUSINESS_EXPORT_SCHEMA.names).withColumns(
        casts | {"is_open": parse_int("is_open")}
    )


def cast_reviews(raw_df: DataFrame) -> DataFrame:
    """Cast the stars and votes. Invalid values become null; ``has_votes`` flags whether the raw votes were present."""
    casts = {name: parse_int(name) for name in VOTE_COLUMNS} | {
        "stars": parse_finite_double("stars")
    }
    return raw_df.select(REVIEW_EXPORT_SCHEMA.names).withColumns(
        casts | {VOTES_FLAG: has_votes()}
    )


def cast_users(raw_df: DataFrame) -> DataFrame:
    """Cast the review count and signup date, using column names that do not collide with reviews or businesses."""
    return raw_df.select(
        "user_id",
        col("name").alias("user_name"),
        parse_int("review_count").alias("review_count"),
        parse_iso_date("member_since").alias("member_since"),
    )


def _require_columns(
    path: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    missing = [
        name for name in expected_schema.names if name not in actual_schema.names
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")
