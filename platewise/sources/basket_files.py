"""Basket I/O: headerless text shards with one basket per line, and Parquet baskets partitioned by city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    lit,
    md5,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
)

from platewise.functions.itemsets import format_basket, normalize_item_name
from platewise.operators.ranking import assign_dense_ids
from platewise.parallel import get_shuffle_partitions
from platewise.sources.schemas import BASKET_LINES_SCHEMA


def read_basket_lines(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str = "text",
    numbered: bool = False,
) -> DataFrame:
    """Read files, directories or globs into a single DataFrame of ``file_name, line``.

    ``numbered`` adds a sequential ``line_id`` that starts at 1 and runs across the files in path order.
    ``file_format="parquet"`` reads lines that were archived with the same schema.
    """
    if file_format == "parquet":
        lines = spark.read.schema(BASKET_LINES_SCHEMA).parquet(*paths)
        return lines if numbered else lines.drop("line_id")
    if file_format != "text":
        raise ValueError(
            f"Unknown file format {file_format!r}; expected 'text' or 'parquet'."
        )
    text_df = spark.read.text(list(paths))
    columns = [
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))),
        "value",
    ]
    if not numbered:
        return text_df.select(columns).toDF("file_name", "line")
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = text_df.select(*columns, sort_key).toDF("file_name", "line", "place")
    return assign_dense_ids(lines, ["place"], "line_id", id_type="bigint").select(
        BASKET_LINES_SCHEMA.names
    )


def write_baskets_csv(baskets: DataFrame, path: str) -> None:
    """Write baskets to a new directory as headerless CSV, with a single ``[A, B]`` field per line."""
    baskets.select(format_basket("items")).write.csv(path)


def read_baskets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_baskets_csv` as a single ``basket`` column."""
    return spark.read.csv(path, schema="basket string")


def write_city_baskets(baskets: DataFrame, path: str) -> None:
    """Write ``city, user_id, ...`` rows to a new Parquet directory partitioned by city.

    Range partitioning on city and user spreads a large city over many tasks and keeps a small one in a single file.
    """
    repartitioned = baskets.repartitionByRange(
        get_shuffle_partitions(baskets.sparkSession), "city", "user_id"
    )
    repartitioned.withColumn(
        "city_key", _city_partition_key(col("city"))
    ).write.partitionBy("city_key").parquet(path)


def read_city_baskets(
    spark: SparkSession, path: str, city: str | None = None
) -> DataFrame:
    """Read ``city, user_id, items`` for all cities, or prune to the partition of ``city`` if given."""
    baskets = spark.read.schema(
        "city string, user_id string, items array<string>, city_key string"
    ).parquet(path)
    if city is not None:
        baskets = baskets.filter(col("city_key") == _city_partition_key(lit(city)))
    return baskets.drop("city_key")


def _city_partition_key(city: Column) -> Column:
    """Build a partition key that is safe on any file system but still distinguishes ``Toronto`` from ``toronto ``."""
    return concat_ws("-", left(normalize_item_name(city), lit(40)), md5(city))
