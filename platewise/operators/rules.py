"""Generate association rules from frequent itemsets, validate them on held-out baskets, and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    desc,
    explode,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    to_json,
    unhex,
)

from platewise.functions.itemsets import (
    as_itemset,
    confidence_pct,
    itemset_difference,
    format_itemset,
)
from platewise.operators.containment import itemset_support, match_itemsets
from platewise.operators.joins import balanced_join
from platewise.operators.ranking import top_k_per_group
from platewise.parallel import TaskSize, choose_task_count
from platewise.storage import materialize

# Number of low bitmask bits expanded only after the shuffle, so one shuffled row covers up to 2^_LOW_BITS splits.
_LOW_BITS = 6
_RULES_PER_TASK = TaskSize(at_least=50_000, at_most=20_000_000)


def split_itemsets(itemsets: DataFrame, single_consequent: bool = False) -> DataFrame:
    """Enumerate all splits of each ``itemset`` in a materialized table into non-empty ``antecedent`` and ``consequent``.

    An itemset of size n has 2^n - 2 splits, or n with ``single_consequent``. Each split is encoded as a bitmask.
    The high bits are exploded and repartitioned first, to spread the rules of a large itemset across many tasks.
    """
    size = F.size("itemset")
    itemsets = itemsets.filter(size > 1)
    if single_consequent:
        splits = itemsets.withColumn("choice", explode("itemset"))
        consequent = array("choice")
    else:
        max_mask = F.pow(2, size).cast("bigint") - 2
        n_rules = itemsets.agg(F.sum(max_mask)).first()[0] or 0
        n_tasks = choose_task_count(itemsets.sparkSession, n_rules, _RULES_PER_TASK)
        range_starts = sequence(lit(0), max_mask, lit(2**_LOW_BITS))
        mask_ranges = itemsets.repartition(n_tasks, "itemset").withColumn(
            "choice", explode(range_starts)
        )
        masks = sequence(
            greatest("choice", lit(1)),
            least(col("choice") + 2**_LOW_BITS - 1, max_mask),
        )
        splits = mask_ranges.repartition(n_tasks, "itemset", "choice").withColumn(
            "choice", explode(masks)
        )
        consequent = F.filter(
            "itemset", lambda _, position: getbit("choice", position) == 1
        )
    splits = splits.withColumn("consequent", consequent).drop("choice")
    return splits.withColumn("antecedent", itemset_difference("itemset", "consequent"))


def generate_association_rules(
    itemsets: DataFrame, min_confidence_pct: float = 0, single_consequent: bool = False
) -> DataFrame:
    """Generate ``antecedent, consequent, n_baskets, n_antecedent, confidence_pct`` from all frequent itemsets."""
    antecedents = itemsets.select("itemset", "n_baskets").toDF(
        "antecedent", "n_antecedent"
    )
    rules = _join_itemsets_on_side(
        split_itemsets(itemsets, single_consequent), antecedents, "antecedent"
    )
    confidence = confidence_pct("n_baskets", "n_antecedent").alias("confidence_pct")
    rules = rules.select(
        "antecedent", "consequent", "n_baskets", "n_antecedent", confidence
    )
    return rules.filter(col("confidence_pct") >= min_confidence_pct)


def with_lift(rules: DataFrame, itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Add ``lift``: the rule's confidence divided by the consequent's frequency across all baskets.

    A rule with a universally popular consequent has high confidence but a lift near 1.
    """
    consequents = itemsets.select("itemset", "n_baskets").toDF(
        "consequent", "n_consequent"
    )
    lift = col("confidence_pct") / confidence_pct("n_consequent", lit(n_baskets))
    return _join_itemsets_on_side(rules, consequents, "consequent").select(
        *rules.columns, lift.alias("lift")
    )


def format_rules(rules: DataFrame) -> DataFrame:
    """Format each rule's antecedent and consequent as comma-separated names."""
    return rules.withColumns(
        {side: format_itemset(side) for side in ("antecedent", "consequent")}
    )


def validate_rules(itemsets: DataFrame, heldout: DataFrame) -> DataFrame:
    """Return each rule's ``train_pct`` and ``heldout_pct`` confidence and held-out antecedent support, ``n_heldout``.

    Held-out support is counted per itemset rather than per rule, because there are far more rules.
    """
    support = materialize(itemset_support(itemsets, heldout, out="n_confirmed"))
    antecedents = support.select("itemset", "n_baskets", "n_confirmed").toDF(
        "antecedent", "n_train", "n_heldout"
    )
    return _join_itemsets_on_side(
        split_itemsets(support), antecedents, "antecedent"
    ).select(
        "antecedent",
        "consequent",
        confidence_pct("n_baskets", "n_train").alias("train_pct"),
        "n_heldout",
        confidence_pct("n_confirmed", "n_heldout").alias("heldout_pct"),
    )


def suggest_items(baskets: DataFrame, rules: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the top ``k`` items not already in each basket, ranked by the best confidence of a matching rule.

    The result has the baskets' other columns and ``rank, item, confidence_pct``; ties are broken by item.
    Identical baskets are scored once, keyed by a digest that is shuffled instead of their items.
    """
    rule_items = materialize(
        rules.select(
            col("antecedent").alias("itemset"),
            explode("consequent").alias("item"),
            "confidence_pct",
        )
    )
    baskets = baskets.withColumn("items", as_itemset("items"))
    baskets = baskets.withColumn("digest", unhex(sha2(to_json("items"), 256)))
    matches = match_itemsets(rule_items, baskets.select("digest", "items").distinct())
    candidates = balanced_join(matches, rule_items, "itemset").filter(
        ~array_contains("items", col("item"))
    )
    scored = candidates.groupBy("digest", "item").agg(
        F.max("confidence_pct").alias("confidence_pct")
    )
    ranked = materialize(
        top_k_per_group(scored, ["digest"], k, [desc("confidence_pct"), "item"])
    )
    return balanced_join(baskets.drop("items"), ranked, "digest").drop("digest")


def _join_itemsets_on_side(
    rules: DataFrame, itemsets: DataFrame, side: str
) -> DataFrame:
    """Join rules to the frequent ``itemsets`` on the antecedent or consequent, without computing the rules twice.

    An item is a single-item join key once per itemset that contains it, so hot keys can be detected from the itemsets.
    """
    item_counts = itemsets.select(explode(side).alias("item")).groupBy("item").count()
    return balanced_join(
        rules, itemsets, side, key_counts=item_counts.withColumn(side, array("item"))
    )
