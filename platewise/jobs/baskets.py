"""Jobs that export baskets from reviews and mine association rules from basket files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.baskets import collect_baskets, parse_baskets
from platewise.operators.itemsets import frequent_itemsets
from platewise.operators.reviews import (
    DEFAULT_CATEGORY,
    DEFAULT_CITY,
    to_basket_items,
    filter_businesses_in_scope,
    filter_category,
    join_businesses,
    filter_liked_visits,
)
from platewise.operators.rules import generate_association_rules
from platewise.sources import basket_files
from platewise.sources.csv_tables import (
    materialize_if_csv,
    read_businesses,
    read_reviews,
)
from platewise.storage import exists, job_output, require_path_absent, save_table


def export_baskets(
    spark: SparkSession,
    businesses_path: str,
    reviews_path: str,
    output_path: str,
    category: str = DEFAULT_CATEGORY,
    city: str = DEFAULT_CITY,
    file_format: str = "csv",
) -> DataFrame:
    """Write one CSV line of liked restaurant names per user, and return the written lines.

    Baskets are not deduplicated, so each liked visit adds an entry. The output does not include user ids.
    """
    with job_output(spark, output_path):
        restaurants = filter_businesses_in_scope(
            read_businesses(spark, businesses_path, file_format), category, city
        )
        likes = _read_likes(
            spark, reviews_path, to_basket_items(restaurants), file_format
        )
        basket_files.write_baskets_csv(collect_baskets(likes, "user_id"), output_path)
    return basket_files.read_baskets_csv(spark, output_path)


def export_city_baskets(
    spark: SparkSession,
    businesses_path: str,
    reviews_path: str,
    output_path: str,
    category: str = DEFAULT_CATEGORY,
    file_format: str = "csv",
) -> DataFrame:
    """Write deduplicated baskets of liked restaurants for all cities, so that each city can be read separately."""
    with job_output(spark, output_path):
        restaurants = filter_category(
            read_businesses(spark, businesses_path, file_format), category
        )
        likes = _read_likes(
            spark,
            reviews_path,
            to_basket_items(restaurants.dropna(subset="city"), "city"),
            file_format,
        )
        basket_files.write_city_baskets(
            collect_baskets(likes, "city", "user_id", distinct=True), output_path
        )
    return basket_files.read_city_baskets(spark, output_path)


def mine_rules(
    spark: SparkSession,
    basket_paths: Sequence[str],
    output_path: str,
    min_count: int | None = None,
    min_confidence_pct: float = 0,
    max_set_size: int | None = None,
) -> DataFrame:
    """Mine all association rules from basket text files and write them as Parquet.

    ``min_count`` defaults to the support count of the rarest item, with a minimum of 2. Two baskets that
    share n items then yield about 3^n rules, so raise it for long, similar baskets. If ``max_set_size``
    is set, the job fails fast when a frequent itemset exceeds it.
    """
    with job_output(spark, output_path):
        baskets = parse_baskets(basket_files.read_basket_lines(spark, basket_paths))
        itemsets = frequent_itemsets(baskets, min_count, max_set_size=max_set_size)
        return save_table(
            generate_association_rules(itemsets, min_confidence_pct), output_path
        )


def run_basket_pipeline(
    spark: SparkSession,
    businesses_path: str,
    reviews_path: str,
    baskets_path: str,
    output_path: str,
    category: str = DEFAULT_CATEGORY,
    city: str = DEFAULT_CITY,
    min_count: int | None = None,
    resume: bool = False,
    file_format: str = "csv",
) -> DataFrame:
    """Export a city's baskets and mine association rules from the export.

    With ``resume``, a completed export at ``baskets_path`` is reused.
    """
    require_path_absent(spark, output_path)
    if not (resume and exists(spark, f"{baskets_path}/_SUCCESS")):
        export_baskets(
            spark,
            businesses_path,
            reviews_path,
            baskets_path,
            category,
            city,
            file_format,
        )
    return mine_rules(spark, [baskets_path], output_path, min_count)


def _read_likes(
    spark: SparkSession, reviews_path: str, items: DataFrame, file_format: str
) -> DataFrame:
    visits = filter_liked_visits(read_reviews(spark, reviews_path, file_format))
    return join_businesses(*materialize_if_csv(file_format, visits, items))
