"""Job that trains a sentiment classifier on raw reviews and reports its metrics and most polar terms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.keywords import TOP_POLARITY_TERMS, polar_terms
from platewise.operators.metrics import classification_metrics
from platewise.operators.profiling import count_funnel_stages, profile_nulls
from platewise.operators.reviews import (
    DEFAULT_CATEGORY,
    DEFAULT_CITY,
    filter_businesses_in_scope,
    prepare_documents,
)
from platewise.operators.sentiment import SentimentModel, train_classifier
from platewise.operators.splits import SENTIMENT_SEED, train_test_split
from platewise.parallel import run_concurrently
from platewise.sources.csv_tables import (
    materialize_if_csv,
    read_businesses,
    read_reviews,
)
from platewise.storage import job_output


@dataclass(frozen=True)
class SentimentReport:
    """Outputs of :func:`run_sentiment`. Each field is written to the subdirectory of the same name."""

    model: SentimentModel
    funnel: DataFrame
    missing_values: DataFrame
    phrases: DataFrame
    metrics: DataFrame
    polar_terms: DataFrame


def run_sentiment(
    spark: SparkSession,
    businesses_path: str,
    reviews_path: str,
    output_path: str,
    category: str = DEFAULT_CATEGORY,
    city: str = DEFAULT_CITY,
    k: int = TOP_POLARITY_TERMS,
    file_format: str = "csv",
) -> SentimentReport:
    """Train and evaluate a sentiment classifier on an 80/20 split of a city's reviews.

    Phrases, vocabulary and term weights are fitted on the training set only. The report lists the
    ``k`` most negative and most positive terms.
    """
    with job_output(spark, output_path) as save:
        tables = read_businesses(spark, businesses_path, file_format), read_reviews(
            spark, reviews_path, file_format
        )
        businesses, reviews = materialize_if_csv(file_format, *tables)
        documents = prepare_documents(
            reviews, filter_businesses_in_scope(businesses, category, city)
        )
        train_df, test_df = train_test_split(documents, "review_id", SENTIMENT_SEED)
        model, funnel, missing_values = run_concurrently(
            spark,
            lambda: train_classifier(train_df),
            lambda: save(
                "funnel", count_funnel_stages(businesses, reviews, category, city)
            ),
            lambda: save("missing_values", profile_nulls(reviews)),
        )
        saved_model, *results = run_concurrently(
            spark,
            lambda: model.save(f"{output_path}/model"),
            lambda: save("phrases", model.phrases),
            lambda: save(
                "metrics", classification_metrics(model.predict(test_df, "label"))
            ),
            lambda: save("polar_terms", polar_terms(model.term_weights, k)),
        )
    return SentimentReport(saved_model, funnel, missing_values, *results)
