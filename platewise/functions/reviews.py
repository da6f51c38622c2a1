"""Column expressions for validating reviews and deriving sentiment labels from star ratings."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from platewise.functions.values import ColumnOrName, as_column

VOTE_COLUMNS = ("useful", "funny", "cool")

# Typed tables cannot store non-numeric votes, so this column records whether all raw vote fields were present.
VOTES_FLAG = "has_votes"

# Star ratings: the value that indicates a misaligned CSV record, those that count as a like, and label thresholds.
EXCLUDED_STARS = (8,)
LIKED_STARS = (3, 4, 5)
NEUTRAL_STARS = 3
MIN_POSITIVE_STARS = 4

STATUS_ACCEPTED = "ok"


def has_votes(columns: Sequence[str] = ()) -> Column:
    """Check that all vote fields were present, given the table's ``columns``. Truncated records lack them."""
    if VOTES_FLAG in columns:
        return col(VOTES_FLAG)
    return functools.reduce(
        operator.and_, (col(name).isNotNull() for name in VOTE_COLUMNS)
    )


def is_valid_stars(
    stars: ColumnOrName, exclude: Sequence[float] = EXCLUDED_STARS
) -> Column:
    """Check that numeric ``stars`` is positive and not in ``exclude``. Null input returns null."""
    stars = as_column(stars)
    return (stars > 0) & ~stars.isin(*exclude)


def review_status(stars: ColumnOrName, columns: Sequence[str] = ()) -> Column:
    """Return the status of the first failed validation check, or ``ok``. ``stars`` must be numeric."""
    return (
        when(~has_votes(columns), "incomplete")
        .when(is_valid_stars(stars), STATUS_ACCEPTED)
        .otherwise("bad_stars")
    )


def sentiment_label(
    stars: ColumnOrName,
    positive_threshold: float = MIN_POSITIVE_STARS,
    neutral: float | None = None,
) -> Column:
    """Return 1 for at least ``positive_threshold`` stars and 0 for fewer, or null for exactly ``neutral`` stars."""
    stars = as_column(stars)
    label = (stars >= positive_threshold).cast("int")
    return label if neutral is None else when(stars != neutral, label)
