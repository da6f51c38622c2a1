"""Run the streaming jobs on a directory of incoming Parquet files.

Each job processes the available data and returns, or runs until stopped if ``interval`` is set. ``state_path`` is a
per-job directory that holds the tables and checkpoint; rerun with the same path to resume.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from platewise.operators.reviews import (
    DEFAULT_CATEGORY,
    DEFAULT_CITY,
    filter_businesses_in_scope,
)
from platewise.operators.sentiment import SentimentModel
from platewise.sources import schemas
from platewise.sources.csv_tables import read_businesses
from platewise.streaming.baskets import LikedBaskets, PairRules
from platewise.streaming.ingest import ReviewIngest
from platewise.streaming.runner import StreamOptions, read_parquet_stream
from platewise.streaming.sentiment import (
    MonthlySentiment,
    SentimentScores,
    TrigramCounts,
)

CITY_TABLES = {
    "baskets": LikedBaskets,
    "months": MonthlySentiment,
    "trigrams": TrigramCounts,
    "scores": SentimentScores,
}


def ingest_reviews(
    spark: SparkSession, inbox_path: str, state_path: str, interval: str | None = None
) -> None:
    """Validate and deduplicate incoming reviews, routing each to the accepted or quarantine table."""
    reviews = read_parquet_stream(spark, inbox_path, schemas.REVIEWS_SCHEMA)
    ReviewIngest(spark, state_path).start(
        reviews, StreamOptions(interval)
    ).awaitTermination()


def stream_baskets(
    spark: SparkSession, inbox_path: str, state_path: str, interval: str | None = None
) -> None:
    """Incrementally update the support counts for pairwise association rules as basket lines arrive."""
    lines = read_parquet_stream(spark, inbox_path, schemas.BASKET_LINES_SCHEMA)
    PairRules(spark, state_path).start(
        lines, StreamOptions(interval)
    ).awaitTermination()


def stream_reviews(
    spark: SparkSession,
    table: str,
    inbox_path: str,
    businesses_path: str,
    state_path: str,
    category: str = DEFAULT_CATEGORY,
    city: str = DEFAULT_CITY,
    model_path: str | None = None,
    interval: str | None = None,
    file_format: str = "csv",
) -> None:
    """Incrementally update one city's baskets, monthly sentiment, trigram counts or scores as reviews arrive.

    The first run for ``scores`` requires ``model_path``. Later runs reuse that model and ignore the argument.
    """
    job = CITY_TABLES[table](spark, state_path)
    if isinstance(job, SentimentScores) and not job.has_model():
        if model_path is None:
            raise ValueError(
                "The first run for scores needs the path of a saved classifier."
            )
        job.install(SentimentModel.load(spark, model_path))
    restaurants = filter_businesses_in_scope(
        read_businesses(spark, businesses_path, file_format), category, city
    )
    reviews = read_parquet_stream(spark, inbox_path, schemas.REVIEWS_SCHEMA)
    job.start(reviews, restaurants, StreamOptions(interval)).awaitTermination()
