"""Evaluation metrics for predicted ratings and labels, as DataFrames. Results match MLlib's evaluators.

Each labeled row counts as one example, unless ``weight`` names a column with the number of examples it represents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from platewise.functions.values import ColumnOrName, as_column
from platewise.operators.ranking import add_running_totals


def rmse(prediction: ColumnOrName = "prediction", label: str = "rating") -> Column:
    """Return an aggregate expression for the root mean squared error; null for empty input."""
    return sqrt(avg((as_column(prediction) - col(label)) ** 2))


def r_squared(prediction: ColumnOrName = "prediction", label: str = "rating") -> Column:
    """Return an aggregate expression for R-squared, which may be negative; null if the label has no variance."""
    return when(
        F.min(label) < F.max(label),
        1 - try_divide(rmse(prediction, label) ** 2, var_pop(label)),
    )


def regression_metrics(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``n_scored, rmse, r2`` for ``prediction`` against ``rating``, plus any ``extra_aggs``."""
    return predictions.agg(
        count("*").alias("n_scored"),
        rmse().alias("rmse"),
        r_squared().alias("r2"),
        *extra_aggs,
    )


def top_k_metrics(recommendations: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Evaluate top-``k`` recommendations (``user_id, rank, business_id``) against distinct ground-truth pairs.

    Returns ``user_id, n_targets, listed, n_hits, precision_at_<k>, recall_at_<k>`` for each user with a target.
    """
    with_hits = recommendations.join(
        targets.withColumn("is_hit", lit(True)), ["user_id", "business_id"], "left"
    )
    ranked_ids = sort_array(collect_list(struct("rank", "business_id")))["business_id"]
    user_hits = with_hits.groupBy("user_id").agg(
        ranked_ids.alias("listed"), count("is_hit").cast("int").alias("n_hits")
    )
    target_counts = targets.groupBy("user_id").agg(
        count("*").cast("int").alias("n_targets")
    )
    metrics = {
        f"precision_at_{k}": col("n_hits") / k,
        f"recall_at_{k}": col("n_hits") / col("n_targets"),
    }
    return (
        target_counts.join(user_hits, "user_id", "left")
        .fillna(0, ["n_hits"])
        .withColumns(metrics)
    )


def classification_metrics(
    predictions: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return ``tp, fp, fn, tn, f1, auroc, aupr`` from a binary (0/1) ``prediction`` and ``label``.

    The ROC and precision-recall curves each have a single interior point. The areas are null unless both labels occur.
    """
    predicted = col("prediction") == 1
    actual = col("label") == 1
    outcomes = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
        "tn": ~predicted & ~actual,
    }
    counts = predictions.agg(
        *(_count_if(outcome, weight).alias(name) for name, outcome in outcomes.items())
    )

    tp, fp, fn, tn = map(col, outcomes)
    recall = try_divide(tp, tp + fn)
    specificity = try_divide(tn, tn + fp)
    base_rate = try_divide(tp + fn, tp + fp + fn + tn)
    precision = coalesce(try_divide(tp, tp + fp), base_rate)
    aupr = recall * precision + (1 - recall) * (precision + base_rate) / 2
    return counts.withColumns(
        {
            "f1": weighted_f1(),
            "auroc": (recall + specificity) / 2,
            "aupr": when(has_both_labels(), aupr),
        }
    )


def weighted_f1() -> Column:
    """Compute the support-weighted F1 score from ``tp, fp, fn, tn``. An undefined per-class F1 counts as 0."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))

    def class_f1(n_correct: Column) -> Column:
        return coalesce(try_divide(2 * n_correct, 2 * n_correct + fp + fn), lit(0.0))

    return try_divide(
        class_f1(tp) * (tp + fn) + class_f1(tn) * (tn + fp), tp + fp + fn + tn
    )


def has_both_labels() -> Column:
    """Return whether both positive and negative examples occur, based on ``tp, fp, fn, tn``."""
    return (col("tp") + col("fn") > 0) & (col("tn") + col("fp") > 0)


def threshold_curve(
    scored: DataFrame, score: str = "score", weight: str | None = None
) -> DataFrame:
    """Return one ROC and precision-recall point per distinct score: ``rank, threshold, tp, fp, tpr, fpr, ppv``."""
    points = _curve_points(scored, score, weight)
    tp, fp = col("tp"), col("fp")
    n_positive, n_negative = points.agg(F.sum("positives"), F.sum("negatives")).first()
    return points.select(
        "rank",
        "threshold",
        tp,
        fp,
        try_divide(tp, lit(n_positive or 0)).alias("tpr"),
        try_divide(fp, lit(n_negative or 0)).alias("fpr"),
        (tp / (tp + fp)).alias("ppv"),
    )


def ranking_metrics(
    scored: DataFrame,
    score: str = "score",
    threshold: float = 0.0,
    weight: str | None = None,
) -> DataFrame:
    """Return the exact ``auroc`` and ``aupr`` over all distinct scores, null unless both labels occur.

    The row also includes ``n_scored``, and ``tp, fp, fn, tn, f1`` for predicting 1 above ``threshold``.
    """
    # Subtracting a point's own counts from its running totals gives the previous point without a window function.
    tp, fp, positives, negatives = map(col, ("tp", "fp", "positives", "negatives"))
    precision = tp / (tp + fp)
    previous_precision = coalesce(
        try_divide(tp - positives, tp + fp - positives - negatives), precision
    )
    above_threshold = col("threshold") > threshold
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    totals = _curve_points(scored, score, weight).agg(
        coalesce(F.max(tp + fp), lit(0)).alias("n_scored"),
        _count_if(above_threshold, "positives").alias("tp"),
        _count_if(above_threshold, "negatives").alias("fp"),
        _count_if(~above_threshold, "positives").alias("fn"),
        _count_if(~above_threshold, "negatives").alias("tn"),
        try_divide(F.sum(negatives * (tp - positives / 2)), n_pairs).alias("auroc"),
        try_divide(
            F.sum(positives * (precision + previous_precision) / 2), F.sum(positives)
        ).alias("aupr"),
    )
    return totals.withColumns(
        {"f1": weighted_f1(), "aupr": when(has_both_labels(), col("aupr"))}
    )


def _curve_points(scored: DataFrame, score: str, weight: str | None) -> DataFrame:
    """Count labels per score, then add running totals in descending score order."""
    per_score = scored.groupBy(col(score).alias("threshold")).agg(
        _count_if(col("label") == 1, weight).alias("positives"),
        _count_if(col("label") == 0, weight).alias("negatives"),
    )
    totals = {"rank": lit(1), "tp": col("positives"), "fp": col("negatives")}
    return add_running_totals(per_score, [desc("threshold")], totals)


def _count_if(condition: Column, weight: str | None) -> Column:
    if weight is None:
        return count_if(condition)
    return coalesce(F.sum(when(condition, col(weight))), lit(0))
