"""Tests for frequent itemsets, item pairs, containment and association rules against brute-force enumeration."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    lit,
    spark_partition_id,
    when,
)

from platewise.operators import baskets as basket_ops
from platewise.operators import containment, itemsets, pairs, rules
from platewise.plans import baskets as queries
from platewise.plans.dataset import Dataset
from tests.support import (
    assert_same_rows,
    override_conf,
    count_itemsets,
    count_pairs,
    generate_baskets,
    capture_plans,
    rows,
    list_nonempty_subsets,
)

EXAMPLE_BASKETS = ["abc", "abc", "ab", "ad", "c"]


@pytest.fixture(scope="module")
def as_baskets(table):
    """Return a helper that builds a ``line_id, items`` DataFrame from lists of items."""
    return lambda baskets: table(
        list(enumerate(map(list, baskets))), "line_id int, items array<string>"
    )


@pytest.fixture(scope="module")
def as_entries(table):
    """Return a helper that flattens lists of items into a ``basket_id, item`` DataFrame."""
    schema = "basket_id int, item string"
    return lambda baskets: table(
        [(key, item) for key, basket in enumerate(baskets) for item in basket], schema
    )


@pytest.mark.parametrize(
    ("min_count", "limits"),
    [
        pytest.param(1, {"long_basket": 3}, id="every-subset"),
        pytest.param(2, {}, id="finished-in-tasks"),
        pytest.param(2, {"task_baskets": 4}, id="popular-prefixes-split"),
        pytest.param(3, {"task_baskets": 0}, id="joins-only"),
        pytest.param(2, {"long_basket": 3}, id="long-baskets"),
        pytest.param(500, {}, id="nothing-frequent"),
    ],
)
def test_frequent_itemsets_match_brute_force(as_baskets, min_count, limits):
    baskets = generate_baskets(min_count, longest=8)
    itemsets_df = itemsets.frequent_itemsets(as_baskets(baskets), min_count, **limits)
    assert_same_rows(itemsets_df, count_itemsets(baskets, min_count).items())


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 7)).map(sorted), max_size=12),
    st.integers(1, 3),
    st.integers(1, 50),
)
def test_extend_paths_matches_brute_force_for_any_memory_budget(
    baskets, min_count, budget
):
    basket_ids = np.repeat(np.arange(len(baskets)), [len(basket) for basket in baskets])
    item_ids = np.array([item for basket in baskets for item in basket], dtype=np.int64)
    batches = itemsets._extend_paths(
        np.zeros((1, 1), np.int64),
        np.zeros_like(basket_ids),
        basket_ids,
        item_ids,
        min_count,
        budget,
    )
    actual = [
        (tuple(path[1:]), count)
        for paths, counts in batches
        for path, count in zip(paths.tolist(), counts)
    ]
    assert sorted(actual) == sorted(count_itemsets(baskets, min_count).items())


@pytest.mark.usefixtures("no_broadcast")
def test_frequent_itemsets_scale_linearly_with_one_basket_of_all_items(as_baskets):
    items = [f"n{i:05d}" for i in range(30_000)]
    short_baskets = [items[start : start + 3] for start in range(0, len(items), 3)]
    itemsets_df = itemsets.frequent_itemsets(as_baskets([items, *short_baskets]))
    assert_same_rows(
        itemsets_df, [(itemset, 2) for itemset in count_itemsets(short_baskets)]
    )


def test_default_min_count_is_lowest_item_count(as_baskets):
    itemsets_df = itemsets.frequent_itemsets(
        as_baskets(["ab", "ab", "ac", "bc", "c", "ab"])
    )
    assert dict(rows(itemsets_df)) == {("a",): 4, ("b",): 4, ("c",): 3, ("a", "b"): 3}


def test_item_support_and_min_count_thresholds(as_baskets):
    support = basket_ops.item_support(as_baskets(["aab", "a", ""]))
    assert rows(support) == [("a", 2, 3), ("b", 1, 1)]
    assert rows(basket_ops.frequent_items(support).select("item", "min_count")) == [
        ("a", 2)
    ]
    assert rows(basket_ops.frequent_items(support, min_count=1).select("item")) == [
        ("a",),
        ("b",),
    ]


def test_rules_cover_all_antecedent_consequent_splits(as_baskets):
    rules_df = rules.generate_association_rules(
        itemsets.frequent_itemsets(as_baskets(EXAMPLE_BASKETS))
    )
    confidence = {
        "".join(row[0]) + ">" + "".join(row[1]): row[-1] for row in rows(rules_df)
    }
    expected = {
        100: "b>a ac>b bc>a",
        75: "a>b",
        200 / 3: "c>a b>c c>b ab>c b>ac c>ab",
        50: "a>c a>bc",
    }
    assert confidence == pytest.approx(
        {rule: pct for pct, rule_list in expected.items() for rule in rule_list.split()}
    )


def test_repeat_visits_lower_confidence(as_baskets):
    rules_df = rules.generate_association_rules(
        itemsets.frequent_itemsets_by_visits(as_baskets(["aab", "ab"]))
    )
    assert_same_rows(
        rules_df.select("antecedent", "confidence_pct"),
        [(("a",), 200 / 3), (("b",), 100.0)],
    )


def test_max_set_size_is_optional_and_fails_fast(table, as_baskets):
    items = [str(i) for i in range(40)]
    with pytest.raises(PySparkException, match="raise the minimum count"):
        itemsets.frequent_itemsets(as_baskets([items, items]), max_set_size=4)
    assert (
        rules.split_itemsets(table([(items[:25],)], "itemset array<string>")).count()
        == 2**25 - 2
    )


@pytest.mark.usefixtures("no_broadcast")
def test_rules_for_identical_baskets_are_generated_once_in_balanced_partitions(
    spark, as_baskets
):
    itemsets_df = itemsets.frequent_itemsets(as_baskets(["abcdefghijklmn"] * 2))
    partition_sizes = [
        count
        for _, count in rows(
            rules.split_itemsets(itemsets_df).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 3**14 - 2**15 + 1
    assert max(partition_sizes) < 2 * sum(partition_sizes) / min(
        spark.sparkContext.defaultParallelism, 64
    )
    with capture_plans(spark) as plans:
        rules.generate_association_rules(itemsets_df)
    assert "getbit" not in "".join(plans)


def test_prefix_spanning_arrow_batches_is_mined_completely(spark, as_baskets):
    baskets = generate_baskets(9, longest=8)
    with override_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        assert_same_rows(
            itemsets.frequent_itemsets(as_baskets(baskets), 2),
            count_itemsets(baskets, 2).items(),
        )


def test_long_baskets_with_low_overlap_generate_few_candidate_pairs(table):
    # Each pair of the 150 baskets shares one item unique to that pair; baskets 0 and 1 also share a second item.
    entry_rows = [
        (basket, str(sorted((basket, other))))
        for basket in range(150)
        for other in range(150)
        if basket != other
    ]
    entries = table(
        [*entry_rows, (0, "extra"), (1, "extra")], "basket_id int, item string"
    )
    entries = entries.withColumn("basket_size", lit(150))
    item_stats = entries.groupBy("item").agg(
        F.count("*").alias("n_holders"), F.max("basket_id").alias("largest_holder")
    )
    assert set(
        rows(pairs._generate_long_basket_candidates(entries, item_stats, top_k=None))
    ) == {("[0, 1]", "extra")}


def test_sampling_finds_all_high_support_itemsets(spark):
    row_id = col("id")
    conditions = {
        "a": row_id < 60_000,
        "b": row_id.between(40_000, 69_999),
        "c": row_id < 10_000,
        "d": row_id < 5_000,
    }
    items = array_compact(
        array(
            row_id.cast("string"),
            *(when(cond, item) for item, cond in conditions.items()),
        )
    )
    estimates = itemsets.sampled_itemsets(
        spark.range(100_000).select(items.alias("items")), 0.1, 5
    )
    exact_counts = {
        ("a",): 60_000,
        ("b",): 30_000,
        ("c",): 10_000,
        ("a", "b"): 20_000,
        ("a", "c"): 10_000,
    }
    assert dict(rows(estimates)) == pytest.approx(exact_counts, rel=0.2)


def test_approx_itemsets_are_exact_for_small_input(spark, odd_dir):
    baskets = [
        items for (items,) in rows(Dataset(spark, odd_dir).baskets.select("items"))
    ]
    expected_at_relaxed_threshold = [
        (",".join(itemset), n)
        for itemset, n in count_itemsets(baskets, min_count=4).items()
    ]
    assert_same_rows(
        queries.approx_frequent_itemsets(spark, odd_dir), expected_at_relaxed_threshold
    )


def test_approx_itemsets_stay_within_error_bounds_for_large_input(spark, tmp_path):
    row_id = col("id")
    conditions = {
        "a": row_id < 200_000,
        "b": row_id.between(197_500, 299_999),
        "c": row_id < 1_499,
    }
    line = concat_ws(
        ", ", row_id, *(when(cond, item) for item, cond in conditions.items())
    )
    lines = spark.range(500_000).select(
        row_id.alias("line_id"), lit("shard").alias("file_name"), line.alias("line")
    )
    lines.write.parquet(f"{tmp_path}/basket_lines.parquet")
    estimates = dict(rows(queries.approx_frequent_itemsets(spark, str(tmp_path))))
    assert estimates == pytest.approx(
        {"a": 200_000, "b": 102_500, "a,b": 2_500}, rel=0.2
    )


@pytest.mark.parametrize("long_basket", [200, 8, 2])
def test_cooccurring_items_match_brute_force(as_entries, long_basket):
    baskets = generate_baskets(4, n_items=25)
    all_items = sorted({item for basket in baskets for item in basket}) + [
        f"rare{i}" for i in range(15)
    ]
    baskets += [all_items, all_items[5:], all_items[::2]]
    pair_counts, expected = count_pairs(baskets), []
    for item in all_items:
        item_count = sum(item in basket for basket in baskets)
        ranked = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == item and count >= 2
        )
        expected += [
            (item, rank, other, -n, -100 * n / item_count)
            for rank, (n, other) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(
        pairs.rank_cooccurring_items(as_entries(baskets), k=3, long_basket=long_basket),
        expected,
    )


def test_cooccurrence_scales_linearly_with_two_baskets_of_all_items(as_entries):
    items = [f"n{i:05d}" for i in range(30_000)]
    cooccurrence_df = pairs.rank_cooccurring_items(as_entries([items, items]), k=1)
    assert rows(cooccurrence_df.groupBy("other", "n_baskets").count()) == [
        (items[0], 2, 29_999),
        (items[1], 2, 1),
    ]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(
    "limits",
    [{}, {"sets_per_key": 1, "long_basket": 4}],
    ids=["rarest-item", "crowded-and-long"],
)
def test_match_itemsets_equals_brute_force(table, as_baskets, limits):
    baskets = [sorted(set(basket)) for basket in generate_baskets(6, longest=8)]
    candidates = [
        subset
        for basket in generate_baskets(7, n_baskets=25)
        for subset in list_nonempty_subsets(basket)
    ] + [("item1", "unknown")]
    itemsets_df = table([(itemset,) for itemset in candidates], "itemset array<string>")
    matches = containment.match_itemsets(itemsets_df, as_baskets(baskets), **limits)
    expected = {
        (itemset, key)
        for itemset in candidates
        for key, basket in enumerate(baskets)
        if set(itemset) <= set(basket)
    }
    assert_same_rows(matches.select("itemset", "line_id"), expected)


def test_long_basket_counts_toward_support_without_generating_candidates(
    table, as_baskets
):
    baskets = generate_baskets(8)
    items = sorted({item for basket in baskets for item in basket})
    baskets.append(items[1:] + [f"n{i}" for i in range(5_000)])
    itemsets_df = table([([item],) for item in baskets[-1]], "itemset array<string>")
    pair_counts = count_pairs([*baskets[:-1], items[1:]])
    expected = [
        (pair, count)
        for pair, count in pair_counts.items()
        if pair[0] < pair[1] and count >= 2
    ]
    assert_same_rows(
        containment.extend_itemsets(itemsets_df, as_baskets(baskets)), expected
    )


def test_extend_itemsets_does_not_expand_disjoint_long_baskets(table, as_baskets):
    long_baskets = [[f"{prefix}{i}" for i in range(30_000)] for prefix in "xy"]
    itemsets_df = table(
        [([item],) for basket in long_baskets for item in basket],
        "itemset array<string>",
    )
    extended_df = containment.extend_itemsets(
        itemsets_df, as_baskets([*long_baskets, ["x1", "x2", "y1"], ["y7", "y8"]])
    )
    assert rows(extended_df) == [(("x1", "x2"), 2), (("y7", "y8"), 2)]
