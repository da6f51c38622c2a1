"""Parsers that convert raw text fields to typed values, and other small scalar helpers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_json,
    inline,
    lit,
    octet_length,
    rint,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

ColumnOrName = Column | str

_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER = r"\A\s*+[+-]?\d++\s*+\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_NOT_A_NUMBER = r"(?i)\A *+nan *+\z"
_SECONDS_PER_DAY = 86_400


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that it resolves literally, even if it contains a dot."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def parse_finite_double(value: ColumnOrName) -> Column:
    """Parse a finite double. ``4``, ``4.0`` and `` 4`` are equal; ``NaN``, ``1e999`` and ``4d`` return null."""
    text = as_column(value).cast("string")
    number = text.try_cast("double")
    # Fast path: nearly every rating is a single digit, which parses several times faster without the regex.
    is_digit = (octet_length(text) == 1) & text.between("0", "9")
    is_finite = text.rlike(_DECIMAL) & (F.abs(number) < float("inf"))
    return when(is_digit, F.ascii(text) - float(ord("0"))).when(is_finite, number)


def parse_int(value: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a 32-bit integer; anything else returns null."""
    text = as_column(value).cast("string")
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_iso_date(value: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; anything else returns null."""
    text = as_column(value).cast("string")
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def is_missing(value: ColumnOrName) -> Column:
    """Check whether a value is null or ``NaN`` (case-insensitive). Blank strings do not count as missing."""
    text = as_column(value).cast("string")
    return text.isNull() | text.rlike(_NOT_A_NUMBER)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def rounded_sort_key(value: ColumnOrName) -> Column:
    """Return a rounded sort key so that values differing only by floating-point error compare as equal."""
    return rint(as_column(value) * 1e9)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal without the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def table_literal(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame that, unlike one from ``createDataFrame``, is read without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = array_literal(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        struct_type.simpleString(),
    )
    return spark.range(0, 1, 1, 1).select(inline(records))
