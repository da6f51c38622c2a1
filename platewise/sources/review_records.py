"""Strict validation of individual review CSV records.

Spark's CSV reader repairs stray quotes and pads short records. This parser flags them as malformed instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substr,
    when,
)

from platewise.functions.reviews import review_status
from platewise.functions.values import parse_iso_date, parse_finite_double

RECORD_FIELDS = (
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "date",
    "text",
    "useful",
    "funny",
    "cool",
)

# Matches one quoted or unquoted field and its trailing comma, anchored to the end of the previous match.
# The possessive quantifiers keep long texts from overflowing the regex stack.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into columns, with numeric ``stars``, a ``review_date`` and a validation ``status``.

    The status is the first of ``header``, ``malformed``, ``incomplete``, ``bad_stars`` and ``ok`` that
    applies. The fields of headers and malformed records are null.
    """
    record, fields = col("record"), col("fields")
    is_well_formed = (size(fields) == len(RECORD_FIELDS)) & (
        array_join(fields, ",") == record
    )
    parse_status = when(record == ",".join(RECORD_FIELDS), "header").when(
        ~is_well_formed, "malformed"
    )
    field_columns = {
        name: when(col("status").isNull(), _unquote(get(fields, position)))
        for position, name in enumerate(RECORD_FIELDS)
    }
    return (
        records.withColumn(
            "fields",
            regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1),
        )
        .withColumn("status", parse_status)
        .withColumns(field_columns)
        .withColumns(
            {
                "stars": parse_finite_double("stars"),
                "review_date": parse_iso_date("date"),
            }
        )
        .withColumn("status", coalesce("status", review_status("stars")))
        .drop("fields", "date")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
