"""Tests for bounded per-label sampling, validated against a full sort of each label's random draws."""

from pyspark.sql.functions import col, xxhash64

from platewise.llm.sampling import sample_per_label
from tests.support import assert_same_rows, rows


def test_sample_keeps_lowest_draws_per_label(spark):
    draws_df = spark.range(20_000).select(
        (col("id") < 7).cast("int").alias("label"), xxhash64("id").alias("draw")
    )
    sorted_rows = sorted(rows(draws_df))
    assert_same_rows(
        sample_per_label(draws_df, "label", {0: 19_993, 1: 7}, 50),
        sorted_rows[:50] + sorted_rows[-7:],
    )
