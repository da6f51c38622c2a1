"""Schemas of the raw tables. Exported numbers and dates remain strings until a job parses them."""

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def make_string_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


# Required columns of each CSV export.
BUSINESS_EXPORT_SCHEMA = make_string_schema(
    "business_id", "name", "city", "categories", "latitude", "longitude", "is_open"
)
USER_EXPORT_SCHEMA = make_string_schema(
    "user_id", "name", "review_count", "member_since"
)
REVIEW_EXPORT_SCHEMA = make_string_schema(
    "review_id", "user_id", "business_id", "stars", "text", "useful", "funny", "cool"
)

# Schemas of the archived Parquet tables.
BUSINESSES_SCHEMA = make_string_schema(
    "business_id",
    "name",
    "neighborhood",
    "address",
    "city",
    "state",
    "postal_code",
    "latitude",
    "longitude",
    "is_open",
    "categories",
)

USERS_SCHEMA = make_string_schema(
    "user_id", "name", "review_count", "member_since", "useful", "elite"
)

REVIEWS_SCHEMA = (
    StructType([*REVIEW_EXPORT_SCHEMA])
    .add("posted_at", TimestampType())
    .add("received_at", TimestampType())
)

REVIEW_RECORDS_SCHEMA = StructType(
    [StructField("record_id", LongType()), *make_string_schema("file_name", "record")]
)

BASKET_LINES_SCHEMA = StructType(
    [StructField("line_id", LongType()), *make_string_schema("file_name", "line")]
)

BUNDLES_SCHEMA = (
    StructType().add("bundle_id", LongType()).add("item_names", ArrayType(StringType()))
)

CURATED_PHRASES_SCHEMA = (
    StructType().add("phrase_no", LongType()).add("phrase", StringType())
)
