"""Review ingestion: deduplicate and validate reviews, then route each to the accepted or quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.reviews import STATUS_ACCEPTED, review_status
from platewise.operators.reviews import with_numeric_stars
from platewise.sources.stored_table import StoredTable
from platewise.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_review_stream,
    start_query,
)

_INGEST_SCHEMA = """
    review_id string, user_id string, business_id string, stars double, text string,
    useful string, funny string, cool string, posted_at timestamp, received_at timestamp, status string
"""


class ReviewIngest:
    """Appends valid reviews to ``accepted`` and invalid ones, with their raw stars, to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self.accepted = StoredTable(spark, f"{path}/accepted", _INGEST_SCHEMA)
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine", f"{_INGEST_SCHEMA}, raw_stars string"
        )

    def start(
        self, reviews: DataFrame, options: StreamOptions = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw reviews."""
        deduped = with_numeric_stars(
            deduplicate_review_stream(reviews).withColumn("raw_stars", col("stars"))
        )
        return start_query(
            deduped.withColumn("status", review_status("stars")),
            self._store,
            self._path,
            options,
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.accepted.commit(
                batch_df.filter(col("status") == STATUS_ACCEPTED), batch_id
            )
            self.quarantine.commit(
                batch_df.filter(col("status") != STATUS_ACCEPTED), batch_id
            )
        finally:
            batch_df.unpersist()
