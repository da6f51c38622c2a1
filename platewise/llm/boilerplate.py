"""Removal of boilerplate lines that a site repeats across its pages, such as menus, banners and footers.

Line frequency is computed per host, so a sentence quoted once on each of many sites is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from platewise.functions.values import quote_identifier, unique_column_name
from platewise.llm.arrays import sorted_contains
from platewise.operators.joins import balanced_join
from platewise.storage import materialize

MAX_RATIO = 0.02
MIN_PAGES = 3

_TRIM_CHARS = " \t\r"


def remove_boilerplate(
    docs: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    *,
    count_copies: bool = True,
    host_col: str = "source",
    text_col: str = "text",
    count_col: str = "n_lines_removed",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` pages.

    Text is split on line feeds, and lines are compared by 64-bit hash after trimming spaces, tabs and carriage
    returns. Blank lines are kept. Every row counts as a page, including duplicates and rows without text, and a
    line counts at most once per page. Pages with a null host or null text are unchanged. If ``count_copies`` is
    false, a host's pages with the same lines count as one page, so that a page is not emptied just because it
    has many duplicates.

    Returns all rows and columns, with the cleaned text and the number of removed lines in ``count_col``. Only
    hashes are shuffled for counting. Regardless of its size, a host has at most ``1 / max_ratio`` times its mean
    lines per page as boilerplate lines, so their hashes are joined to its pages as a single sorted array.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1.")
    lines = split(text_col, "\n")
    # Append a null sentinel to every page so that the same aggregation also counts the pages per host.
    line_hashes = array_distinct(
        array_append(coalesce(transform(lines, _line_hash), array()), lit(None))
    )
    host_lines = docs.select(col(host_col).alias("host"), line_hashes.alias("line"))
    host_lines = (host_lines if count_copies else host_lines.distinct()).withColumn(
        "line", explode("line")
    )
    line_counts = materialize(
        host_lines.groupBy("host", "line").count().filter(col("count") >= min_pages)
    )
    page_counts = line_counts.filter(col("line").isNull()).select(
        "host", col("count").alias("n_pages")
    )
    host_sizes = page_counts.toDF("host", "count")
    frequent_lines = balanced_join(
        line_counts.dropna(), page_counts, "host", key_counts=host_sizes
    )
    frequent_lines = frequent_lines.filter(col("count") / col("n_pages") > max_ratio)

    boilerplate_col = unique_column_name(docs, "boilerplate")
    content_col = unique_column_name(docs, "kept_lines")
    host_boilerplate = (
        frequent_lines.groupBy("host")
        .agg(sort_array(collect_list("line")))
        .toDF(host_col, boilerplate_col)
    )
    pages = balanced_join(
        docs,
        materialize(host_boilerplate),
        host_col,
        "left",
        key_counts=page_counts.toDF(host_col, "count"),
    )

    def is_content(line: Column) -> Column:
        return _line_hash(line).isNull() | ~sorted_contains(
            col(boilerplate_col), _line_hash(line)
        )

    cleaned = pages.select(
        *map(quote_identifier, docs.columns),
        F.filter(lines, is_content).alias(content_col),
    )
    n_removed = coalesce(array_size(lines) - array_size(content_col), lit(0))
    return cleaned.withColumns(
        {text_col: array_join(content_col, "\n"), count_col: n_removed}
    ).drop(content_col)


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = btrim(line, lit(_TRIM_CHARS))
    return when(trimmed != "", xxhash64(trimmed))
