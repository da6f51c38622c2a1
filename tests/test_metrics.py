"""Tests for evaluation metrics against hand-computed cases and MLlib's evaluators."""

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col

from platewise.operators import metrics
from tests.support import assert_same_rows, rows

RATINGS_SCHEMA = "prediction double, rating double"
LABELS_SCHEMA = "prediction int, label int"
SCORES_SCHEMA = "score double, label int"


@pytest.mark.parametrize(
    ("predictions", "expected"),
    [
        ([(4, 5), (3, 3), (2, 1), (4, 3)], (4, 0.75**0.5, 0.625)),
        ([(1.1, 0.1)] * 3, (3, 1.0, None)),
        ([], (0, None, None)),
    ],
    ids=["worked", "no-variance", "no-rows"],
)
def test_regression_metrics(table, predictions, expected):
    assert_same_rows(
        metrics.regression_metrics(table(predictions, RATINGS_SCHEMA)), [expected]
    )


@pytest.mark.parametrize(
    ("outcomes", "scores"),
    [
        ((3, 1, 2, 2), (53 / 84, 19 / 30, 0.725)),
        ((3, 1, 0, 0), (9 / 14, 0.5, 0.75)),
        ((0, 0, 3, 1), (0.1, 0.5, 0.75)),
        ((2, 0, 0, 0), (1.0, None, None)),
        ((0, 0, 0, 0), (None, None, None)),
    ],
    ids=["worked", "always-yes", "always-no", "one-label", "no-rows"],
)
def test_classification_metrics(table, outcomes, scores):
    predictions = [
        pair
        for pair, count in zip([(1, 1), (1, 0), (0, 1), (0, 0)], outcomes)
        for _ in range(count)
    ]
    assert_same_rows(
        metrics.classification_metrics(table(predictions, LABELS_SCHEMA)),
        [outcomes + scores],
    )


def test_ranking_metrics_match_mllib(table):
    rng = random.Random(3)
    labels = rng.choices([0, 1, 1], k=400)
    scores_df = table(
        [(int(10 * rng.gauss(label - 0.5, 1)) / 10, label) for label in labels],
        SCORES_SCHEMA,
    )
    actual = metrics.ranking_metrics(scores_df).first()

    def compute_auc(metric):
        return BinaryClassificationEvaluator(
            rawPredictionCol="score", metricName=metric, numBins=0
        ).evaluate(scores_df)

    predictions_df = scores_df.withColumn(
        "prediction", (col("score") > 0).cast("double")
    )
    expected = (
        compute_auc("areaUnderROC"),
        compute_auc("areaUnderPR"),
        MulticlassClassificationEvaluator().evaluate(predictions_df),
    )
    assert (actual.auroc, actual.aupr, actual.f1) == pytest.approx(expected)


def test_threshold_curve_merges_tied_scores(table):
    curve = metrics.threshold_curve(
        table([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], SCORES_SCHEMA)
    )
    assert_same_rows(
        curve,
        [
            (1, 0.9, 1, 0, 0.5, 0.0, 1.0),
            (2, 0.5, 2, 1, 1.0, 0.5, 2 / 3),
            (3, 0.1, 2, 2, 1.0, 1.0, 0.5),
        ],
    )


def test_auc_and_fpr_are_null_without_negative_labels(table):
    positives = table([(0.9, 1), (0.5, 1)], SCORES_SCHEMA)
    assert rows(
        metrics.ranking_metrics(positives).select("n_scored", "auroc", "aupr")
    ) == [(2, None, None)]
    assert rows(metrics.threshold_curve(positives).select("tpr", "fpr")) == [
        (0.5, None),
        (1.0, None),
    ]
