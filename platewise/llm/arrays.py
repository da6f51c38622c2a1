"""Array column expressions that scale to very long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    get,
    greatest,
    lit,
    log2,
    reverse,
    sequence,
    size,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return aggregate(reverse(_power_of_two_strides(sorted_array)), lit(0), advance)


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array, which may be null, contains ``value``."""
    return bind_once(
        value,
        lambda target: get(sorted_array, count_below(sorted_array, target)).eqNullSafe(
            target
        ),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum or maximum, in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at(element: Column, index: Column) -> Column:
            return when(
                index >= stride, combine(get(acc, index - stride), element)
            ).otherwise(element)

        return transform(acc, combine_at)

    return bind_once(
        values,
        lambda initial: aggregate(_power_of_two_strides(initial), initial, scan_step),
    )


def _power_of_two_strides(values: Column) -> Column:
    """Return the powers of two from 1 up to the first that is at least the array's size."""
    max_exponent = ceil(log2(greatest(size(values), lit(1)))).cast("int")
    return transform(
        sequence(lit(0), max_exponent),
        lambda exponent: call_function("shiftleft", lit(1), exponent),
    )
