"""Incrementally loaded tables. Loads are idempotent, so replaying a batch has no effect."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_timestamp, struct

from platewise.functions.values import parse_finite_double, utc_date
from platewise.operators.ranking import assign_dense_ids
from platewise.sources.stored_table import StoredTable
from platewise.storage import materialize, scratch_scope

_RATING_KEY = ["user_id", "business_id"]


def yearly_batches(reviews: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(year, reviews)`` for each UTC year of ``received_at``, oldest first.

    Each batch uses a timestamp range filter to allow predicate pushdown.
    """

    def start_of_year(year: int) -> Column:
        return make_timestamp(*map(lit, (year, 1, 1, 0, 0, 0, "UTC")))

    for (year,) in sorted(
        reviews.select(F.year(utc_date("received_at"))).distinct().collect()
    ):
        received_at = col("received_at")
        yield year, reviews.filter(
            (received_at >= start_of_year(year))
            & (received_at < start_of_year(year + 1))
        )


class UserIdMapping:
    """Mapping of users to contiguous integer ids. Ids never change, so stored model factors remain valid."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, "user_id string, user_idx int, first_year int"
        )

    def load(self, reviews: DataFrame, year: int) -> None:
        """Assign the next available ids to the batch's new users, in ``user_id`` order."""
        existing_users = self.table.read()
        batch_users = reviews.select("user_id").dropna().distinct()
        next_id = (existing_users.agg(F.max("user_idx")).first()[0] or 0) + 1
        new_users = assign_dense_ids(
            batch_users.join(existing_users, "user_id", "left_anti"),
            ["user_id"],
            "user_idx",
            start=next_id,
        )
        self.table.commit(new_users.withColumn("first_year", lit(year)))


class LatestRatings:
    """The latest rating for each user and business, taken from the most recently posted review."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "user_id string, business_id string, review_id string, rating double, posted_at timestamp"
        self.table = StoredTable(spark, path, schema, keys=_RATING_KEY)

    def merge(self, reviews: DataFrame) -> None:
        """Upsert the batch's ratings where they are newer than the stored ones.

        A null ``posted_at`` sorts as oldest, and ties are broken by the greater ``review_id``.
        """
        version = struct("posted_at", "review_id", "rating")
        ratings = reviews.withColumn("rating", parse_finite_double("stars")).dropna(
            subset=[*_RATING_KEY, "rating"]
        )
        with scratch_scope(reviews.sparkSession):
            incoming = materialize(
                ratings.groupBy(*_RATING_KEY).agg(F.max(version).alias("offered"))
            )
            existing = self.table.read(only=incoming).select(
                *_RATING_KEY, version.alias("stored")
            )
            is_newer = col("stored").isNull() | (col("offered") > col("stored"))
            self.table.commit(
                incoming.join(existing, _RATING_KEY, "left")
                .filter(is_newer)
                .select(*_RATING_KEY, "offered.*")
            )
