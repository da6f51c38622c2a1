"""Raw Parquet tables and the derived DataFrames shared by multiple queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.operators.baskets import parse_baskets
from platewise.operators.reviews import (
    to_basket_items,
    filter_businesses_in_scope,
    deduplicate_reviews,
    prepare_documents,
    prepare_labels,
    prepare_likes,
    prepare_ratings,
)
from platewise.sources import schemas
from platewise.sources.basket_files import read_basket_lines


@dataclass
class Dataset:
    """Lazily loaded tables in ``folder``, which contains one ``<name>.parquet`` per table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def businesses(self) -> DataFrame:
        """One row per business."""
        return self._read("businesses", schemas.BUSINESSES_SCHEMA)

    @cached_property
    def users(self) -> DataFrame:
        """One row per user."""
        return self._read("reviewers", schemas.USERS_SCHEMA)

    @cached_property
    def reviews(self) -> DataFrame:
        """Raw reviews, with duplicates if a review was delivered more than once."""
        return self._read("reviews", schemas.REVIEWS_SCHEMA)

    @cached_property
    def basket_lines(self) -> DataFrame:
        """One row per line of the archived basket files."""
        return read_basket_lines(
            self.spark, [self.path("basket_lines")], "parquet", numbered=True
        )

    @cached_property
    def bundles(self) -> DataFrame:
        """One row per analyst-defined itemset to count."""
        return self._read("bundles", schemas.BUNDLES_SCHEMA)

    @cached_property
    def curated_phrases(self) -> DataFrame:
        """The curated phrases, with columns ``rank, phrase``."""
        return self._read(
            "curated_phrases", schemas.CURATED_PHRASES_SCHEMA
        ).withColumnRenamed("phrase_no", "rank")

    @cached_property
    def restaurants(self) -> DataFrame:
        """In-scope businesses: those matching the default category and city."""
        return filter_businesses_in_scope(self.businesses)

    @cached_property
    def ratings(self) -> DataFrame:
        """Numeric ratings of in-scope restaurants by known users."""
        return prepare_ratings(self.reviews, self.restaurants, self.users)

    @cached_property
    def documents(self) -> DataFrame:
        """Valid, deduplicated reviews of in-scope restaurants, with sentiment labels."""
        return prepare_documents(self.reviews, self.restaurants)

    @cached_property
    def labels(self) -> DataFrame:
        """The labelled documents without the text column."""
        return prepare_labels(self.reviews, self.restaurants)

    @cached_property
    def texts(self) -> DataFrame:
        """Deduplicated ``review_id, text`` of all reviews, including invalid ones."""
        return deduplicate_reviews(self.reviews.select("review_id", "text"))

    @cached_property
    def likes(self) -> DataFrame:
        """One ``user_id, item`` row per review that counts as a like of an in-scope restaurant."""
        return prepare_likes(self.reviews, to_basket_items(self.restaurants))

    @cached_property
    def baskets(self) -> DataFrame:
        """The basket lines, parsed into ``items``."""
        return parse_baskets(self.basket_lines)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
