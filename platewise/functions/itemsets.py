"""Column expressions for baskets and itemsets, both arrays of item names. Itemsets are sorted and deduplicated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_union,
    concat,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    try_divide,
)

from platewise.functions.values import ColumnOrName, as_column


def normalize_item_name(name: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits, so that all branches of a restaurant chain map to one item."""
    return regexp_replace(name, "[^a-zA-Z0-9]", "")


def format_basket(items: ColumnOrName, brackets: bool = True) -> Column:
    """Format a basket as ``[A, B]``, or as ``A, B`` if ``brackets`` is false."""
    joined_items = array_join(items, ", ")
    return concat(lit("["), joined_items, lit("]")) if brackets else joined_items


def parse_basket(line: ColumnOrName, trim: bool = True) -> Column:
    """Parse a plain, quoted or bracketed line into non-empty item names, preserving order and duplicates."""
    names = split(regexp_replace(line, r'["\[\]]', ""), ",")
    return array_remove(
        transform(names, lambda name: F.trim(name)) if trim else names, ""
    )


def as_itemset(items: ColumnOrName) -> Column:
    """Deduplicate and sort items so that equal sets compare as equal arrays."""
    return sort_array(array_distinct(items))


def add_item(itemset: ColumnOrName, item: ColumnOrName) -> Column:
    """Return the itemset with ``item`` added."""
    return sort_array(array_union(itemset, array(item)))


def itemset_difference(itemset: ColumnOrName, items_to_remove: ColumnOrName) -> Column:
    """Return the itemset without ``items_to_remove``."""
    return sort_array(array_except(itemset, items_to_remove))


def is_subset(
    subset: ColumnOrName, superset: ColumnOrName, proper: bool = False
) -> Column:
    """Check whether ``superset`` contains all of ``subset``. With ``proper``, it must also be strictly larger."""
    is_contained = size(array_except(subset, superset)) == 0
    return is_contained & (size(subset) < size(superset)) if proper else is_contained


def format_itemset(items: ColumnOrName) -> Column:
    """Format items as a comma-separated string for reports."""
    return array_join(items, ",")


def confidence_pct(
    itemset_count: ColumnOrName, antecedent_count: ColumnOrName
) -> Column:
    """Return rule confidence as a percentage, or null if the antecedent never occurs."""
    return try_divide(as_column(itemset_count) * 100.0, antecedent_count)
