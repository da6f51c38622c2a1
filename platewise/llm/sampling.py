"""Deterministic, size-bounded stratified sampling for training classifiers."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from platewise.operators.ranking import top_k_per_group


def sample_per_label(
    df: DataFrame, label_col: str, counts: Mapping[str | int, int], n: int
) -> DataFrame:
    """Return the ``n`` rows per label with the lowest ``draw``, a 64-bit hash that is distinct for each row.

    The per-label row counts in ``counts`` give a hash threshold that includes those rows with very high
    probability. Only slightly more than ``n`` rows per label pass this pre-filter to be shuffled and ranked.
    """
    n_candidates = n + 7 * math.sqrt(n) + 30
    fractions = create_map(
        *(
            lit(x)
            for label, count in counts.items()
            for x in (label, n_candidates / count)
        )
    )
    is_candidate = (
        col("draw") / 2.0**64 + 0.5 <= fractions[col(label_col)]
        if counts
        else lit(False)
    )
    return top_k_per_group(df.filter(is_candidate), [label_col], n, ["draw"]).drop(
        "rank"
    )
