"""Tests for the join and ranking operators that handle key skew and avoid single-partition sorts."""

import itertools
import random

import pytest
from pyspark.sql.functions import array_repeat, col, desc, lit, rand, spark_partition_id

from platewise.operators import joins
from platewise.operators.joins import balanced_join, fits_broadcast
from platewise.operators.profiling import profile_joined_nulls
from platewise.operators.ranking import (
    assign_dense_ids,
    top_n_distinct_rows,
    top_n_rows,
    add_running_totals,
    top_k_per_group,
)
from platewise.operators.reviews import filter_reviews_in_scope
from platewise.operators.splits import train_test_split
from platewise.plans.dataset import Dataset
from platewise.storage import ensure_checkpoint_dir, materialize
from tests.support import (
    assert_same_rows,
    override_conf,
    get_physical_plan,
    rows,
    measure_shuffle_write_bytes,
)


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small test data stays in multiple partitions."""
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_plain_join(table, how):
    keys = [1] * 3_000 + [3] * 1_500 + [None] * 1_500 + list(range(300))
    facts = table(list(enumerate(keys)), "fact int, key int").repartition(5, "fact")
    lookup = table(
        [(key, f"v{key}") for key in [1, 1, None, *range(2, 400, 2)]],
        "key bigint, value string",
    )
    assert_same_rows(
        balanced_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast", "many_ranges")
def test_balanced_join_spreads_duplicate_hot_key_rows_across_partitions(spark):
    facts = spark.range(0, 8_000, numPartitions=8).select(
        (col("id") - col("id")).alias("key")
    )
    joined = balanced_join(facts, spark.range(50).toDF("key"), "key")
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000
    assert max(partition_sizes) <= 4_000


@pytest.mark.usefixtures("no_broadcast", "many_ranges")
def test_balanced_join_partitioning_is_deterministic_on_recompute(spark):
    def join_with_partition_ids(seed):
        facts = spark.range(0, 8_000, numPartitions=4).withColumn("key", col("id") % 2)
        reordered = facts.sortWithinPartitions(rand(seed)).checkpoint()
        return balanced_join(reordered, spark.range(2).toDF("key"), "key").withColumn(
            "task", spark_partition_id()
        )

    ensure_checkpoint_dir(spark)
    assert_same_rows(join_with_partition_ids(1), join_with_partition_ids(2))


def test_balanced_join_broadcasts_only_within_threshold(spark):
    facts = spark.range(10_000).toDF("key")
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "1000"):
        assert "BroadcastHashJoin" in get_physical_plan(
            balanced_join(facts, spark.range(100).toDF("key"), "key")
        )
        assert "Broadcast" not in get_physical_plan(
            balanced_join(facts, spark.range(1_000).toDF("key"), "key")
        )


def test_broadcast_decision_uses_uncompressed_size(spark):
    names = array_repeat(lit("a long restaurant name"), 20)
    lookup = materialize(
        spark.range(0, 20_000, numPartitions=1).select(
            col("id").alias("key"), names.alias("names")
        )
    )
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "1m"):
        assert "Broadcast" not in get_physical_plan(
            balanced_join(spark.range(10**6).toDF("key"), lookup, "key")
        )
        assert fits_broadcast(lookup.select("key"))


@pytest.fixture(scope="module")
def reviews_and_scope(table):
    """Return materialized reviews with hot, null and unmatched keys, and a scope table with null and duplicate IDs."""
    rng = random.Random(4)
    keys = ["hot"] * 3_000 + [None] * 1_500 + [f"b{i}" for i in range(300)]
    # Use random synthetic text so that it does not compress.
    reviews = [(key, rng.randbytes(50).hex()) for key in keys] + [
        ("hot", None),
        ("b2", ""),
    ] * 2
    scope = table(
        [(key,) for key in ("hot", "hot", None, "b2", "unreviewed")],
        "business_id string",
    )
    return materialize(table(reviews, "business_id string, text string")), materialize(
        scope.coalesce(1)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_filter_reviews_in_scope_avoids_sort(reviews_and_scope):
    reviews, scope = reviews_and_scope
    in_scope = filter_reviews_in_scope(reviews, scope)
    assert "Sort" not in get_physical_plan(in_scope)
    assert_same_rows(in_scope, reviews.filter("business_id IN ('hot', 'b2')"))


@pytest.mark.usefixtures("no_broadcast")
def test_scope_too_large_for_hash_join_falls_back_to_sort_merge(
    reviews_and_scope, monkeypatch
):
    reviews, scope = reviews_and_scope
    assert "SortMergeJoin" in get_physical_plan(
        filter_reviews_in_scope(reviews.limit(3), scope)
    )
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 10)
    assert "SortMergeJoin" in get_physical_plan(filter_reviews_in_scope(reviews, scope))


def test_balanced_join_rejects_join_types_that_duplicate_salted_rows(spark):
    with pytest.raises(ValueError, match="full join"):
        balanced_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.usefixtures("either_join")
def test_scope_filters_are_pushed_down_and_columns_pruned(spark, small_dir):
    plan = get_physical_plan(Dataset(spark, small_dir).labels.select("label"))
    assert "StringContains(categories,Restaurants)" in plan
    assert "text:string" not in plan
    assert "SortAggregate" not in get_physical_plan(Dataset(spark, small_dir).documents)


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize("n_partitions", [1, 7])
def test_dense_ids_follow_code_point_order_regardless_of_partitioning(
    table, n_partitions
):
    keys = ["b", "a10", "a2", "B", "\uffee", "🍜", "", *map(str, range(200))]
    indexed_df = assign_dense_ids(
        table([(key,) for key in keys], "key string").repartition(n_partitions),
        ["key"],
        "idx",
    )
    assert dict(rows(indexed_df)) == {
        key: idx for idx, key in enumerate(sorted(keys), 1)
    }


def test_dense_ids_raise_on_overflow(spark):
    assert rows(assign_dense_ids(spark.range(1), ["id"], "idx", start=2**31 - 1)) == [
        (0, 2**31 - 1)
    ]
    with pytest.raises(OverflowError):
        assign_dense_ids(spark.range(2), ["id"], "idx", start=2**31 - 1)


@pytest.mark.usefixtures("many_ranges")
def test_running_totals_match_cumulative_sum(table):
    amounts = random.Random(1).choices(range(-5, 50), k=300)
    totals = add_running_totals(
        table(list(enumerate(amounts)), "step int, amount int"),
        ["step"],
        {"sum": col("amount")},
    )
    assert [row[2] for row in sorted(rows(totals))] == list(
        itertools.accumulate(amounts)
    )
    assert "SinglePartition" not in get_physical_plan(totals)


def test_top_k_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).withColumn("half", col("id") < 50)
    top_per_group = top_k_per_group(df, ["half"], 1, [desc("id")])
    top_overall = top_n_rows(df, 2, [desc("id")])
    assert rows(top_per_group) == [(49, True, 1), (99, False, 1)]
    assert rows(top_overall) == [(98, False, 2), (99, False, 1)]
    assert "row_number(), 1, Partial" in get_physical_plan(top_per_group)
    assert "TakeOrderedAndProject" in get_physical_plan(top_overall)


@pytest.mark.parametrize("n_copies", [2, 500])
def test_top_n_distinct_rows_returns_n_rows_despite_duplicates(table, n_copies):
    df = table([(0,)] * n_copies + [(i,) for i in range(100)], "number int")
    assert rows(top_n_distinct_rows(df, 3, ["number"])) == [(0, 1), (1, 2), (2, 3)]


def test_train_test_split_depends_only_on_seed_and_key(spark):
    keys = spark.range(2_000)
    train_rows, test_rows = map(rows, train_test_split(keys, "id", seed=1))
    assert sorted(train_rows + test_rows) == [(key,) for key in range(2_000)]
    assert 350 < len(test_rows) < 450
    assert (
        rows(
            train_test_split(keys.union(keys).repartition(5), "id", seed=1)[
                1
            ].distinct()
        )
        == test_rows
    )
    assert rows(train_test_split(keys, "id", seed=2)[1]) != test_rows


@pytest.mark.usefixtures("no_broadcast")
def test_profile_joined_nulls_does_not_shuffle_review_values(spark, table):
    rng, profile = random.Random(8), []
    texts = [None, " nan", *(rng.randbytes(500).hex() for _ in range(500))]
    reviews = table(
        [("b", text) for text in texts] + [("unknown", None)],
        "business_id string, text string",
    )
    businesses = table([("b", float("nan"))], "business_id string, latitude double")
    assert (
        0
        < measure_shuffle_write_bytes(
            spark,
            lambda: profile.extend(rows(profile_joined_nulls(reviews, businesses))),
        )
        < 50_000
    )
    assert profile == [
        ("business_id", 502, 0),
        ("latitude", 502, 502),
        ("text", 502, 2),
    ]
