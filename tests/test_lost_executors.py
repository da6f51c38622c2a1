"""Tests that results are unchanged when shuffle files are lost mid-run and tasks are recomputed."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from platewise.operators.itemsets import frequent_itemsets
from platewise.operators.joins import balanced_join
from platewise.operators.ranking import assign_dense_ids
from platewise.operators.recommender import fit_recommender
from platewise.storage import materialize
from tests.support import (
    assert_same_rows,
    override_conf,
    count_itemsets,
    run_with_shuffle_loss,
    generate_baskets,
    rows,
)


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_and_dense_ids_are_correct_after_shuffle_loss(spark):
    facts = spark.range(0, 9_000, numPartitions=12).withColumn("key", col("id") % 3)

    def join_and_assign_ids():
        return rows(
            assign_dense_ids(
                balanced_join(facts, spark.range(3).toDF("key"), "key"), ["id"], "idx"
            )
        )

    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_same_rows(
            run_with_shuffle_loss(spark, join_and_assign_ids),
            [(n % 3, n, n + 1) for n in range(9_000)],
        )


def test_frequent_itemset_counts_are_correct_after_shuffle_loss(spark, table):
    baskets = generate_baskets(4)
    baskets_df = materialize(
        table([(basket,) for basket in baskets], "items array<string>")
    )
    actual = run_with_shuffle_loss(
        spark, lambda: rows(frequent_itemsets(baskets_df, min_count=2))
    )
    assert_same_rows(actual, count_itemsets(baskets, 2).items())


def test_recommender_factors_are_unchanged_after_shuffle_loss(spark, table):
    rng = random.Random(1)
    rating_rows = [
        (f"u{rng.randrange(40)}", f"b{rng.randrange(15)}", float(rng.randint(1, 5)))
        for _ in range(500)
    ]
    ratings = materialize(
        table(rating_rows, "user_id string, business_id string, rating double")
    )

    def fit_user_factors():
        users = fit_recommender(ratings, rank=3, max_iter=2).users
        return [factors for _, factors in rows(users.select("user_id", "factors"))]

    np.testing.assert_allclose(
        run_with_shuffle_loss(spark, fit_user_factors), fit_user_factors(), atol=1e-5
    )
