"""Deterministic train/test splits based only on a seed and each row's key."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, md5

from platewise.functions.values import ColumnOrName, as_column

RECOMMENDER_SEED = 1
SENTIMENT_SEED = 42
BASKET_SEED = 1
TRAIN_FRACTION = 0.8


def is_held_out(
    key: ColumnOrName, seed: int, train_share: float = TRAIN_FRACTION
) -> Column:
    """Return whether the MD5 of ``seed:key`` falls above the lowest ``train_share`` of the hash range."""
    if not 0 < train_share < 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}.")
    threshold = min(math.ceil(train_share * 16**8), 16**8 - 1)
    return (
        md5(concat(lit(f"{seed}:"), as_column(key).cast("string"))) > f"{threshold:08x}"
    )


def train_test_split(
    df: DataFrame, key: ColumnOrName, seed: int, train_share: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split into training and held-out rows by hashing a non-null key.

    Unlike ``randomSplit``, this is stable across repartitioning and retries, and keeps duplicates in the same split.
    """
    held_out = is_held_out(key, seed, train_share)
    return df.filter(~held_out), df.filter(held_out)
