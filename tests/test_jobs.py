"""End-to-end tests for the jobs, from CSV input to output directories."""

import re
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, nullif, signum

from platewise import cli
from platewise.jobs import baskets, load
from platewise.jobs.incremental import LatestRatings, UserIdMapping
from platewise.jobs.recommend import run_recommender, run_tuned_recommender
from platewise.jobs.sentiment import run_sentiment
from platewise.jobs.tables import build_analysis_tables, derive_analysis_tables
from platewise.operators import joins
from platewise.operators.recommender import Recommender
from platewise.operators.reviews import (
    filter_accepted_reviews,
    filter_businesses_in_scope,
    prepare_documents,
    prepare_likes,
    prepare_ratings,
)
from platewise.operators.rules import format_rules
from platewise.plans import baskets_sql, dataset_sql, quality_sql, recommendations_sql
from platewise.plans.dataset import Dataset
from platewise.sources.csv_tables import (
    cast_businesses,
    cast_reviews,
    cast_users,
    write_csv_table,
)
from platewise.storage import glob, new_scratch_path
from platewise.streaming.baskets import PairRules
from platewise.streaming.ingest import ReviewIngest
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    capture_plans,
    capture_stage_metrics,
    rows,
    run_sql,
    utc_datetime,
)


@pytest.fixture(scope="module")
def exports(spark, data_dir, tmp_path_factory):
    """Export the sample businesses, reviews and users as CSV and return their paths."""
    dataset = Dataset(spark, data_dir)
    export_dir = tmp_path_factory.mktemp("exports")
    tables = {
        "businesses": dataset.businesses,
        "reviews": dataset.reviews,
        "users": dataset.users,
    }
    for name, df in tables.items():
        write_csv_table(df, str(export_dir / name))
    return [str(export_dir / name) for name in tables]


@pytest.fixture
def parses_reviews_once(spark, exports, no_broadcast):
    """Assert that the job scans the review files once (excluding header reads) and cleans up its scratch tables."""
    scratch_dir = new_scratch_path(spark, "probe").rpartition("/")[0]
    paths_before = glob(spark, f"{scratch_dir}/*")
    with capture_plans(spark) as plans:
        yield
    assert (
        sum(len(re.findall(r"Scan csv *\nOutput.*stars#", plan)) for plan in plans) == 1
    )
    assert glob(spark, f"{scratch_dir}/*") == paths_before


def assert_matches_sorted_and_above_mean(report, ratings):
    """Assert that both recommendation lists are sorted and that their matches average above the global mean rating."""
    cases = (report.for_users, "user_name", "business_id"), (
        report.for_restaurants,
        "restaurant_name",
        "user_id",
    )
    for recs_df, name_col, match_col in cases:
        recs = recs_df.collect()
        sort_keys = [
            (row[name_col] is not None, row[name_col] or "", -row.score) for row in recs
        ]
        assert sort_keys == sorted(sort_keys)
        assert (
            ratings.groupby(match_col)
            .rating.mean()[[row[match_col] for row in recs]]
            .mean()
            > ratings.rating.mean()
        )
    city_counts = [row.n_restaurants for row in report.restaurants_per_city.collect()]
    assert city_counts == sorted(city_counts, reverse=True)


@pytest.fixture(scope="module")
def ratings(data_dir):
    """Return the sample ratings as a pandas DataFrame."""
    return run_sql(f"WITH {dataset_sql.RATINGS_CTE} FROM ratings", data_dir).to_pandas()


@pytest.mark.usefixtures("parses_reviews_once")
def test_recommender_job_writes_sorted_recommendations_and_reports(
    spark, data_dir, exports, ratings, tmp_path
):
    report = run_recommender(spark, *exports, str(tmp_path / "out"), k=3)
    baseline = run_sql(
        recommendations_sql.BASELINE_RATING_METRICS, data_dir
    ).to_pylist()[0]
    assert report.metrics.first().n_scored == baseline["n_scored"]
    assert report.metrics.first().r2 > 0
    assert set(rows(report.missing_values)) >= set(
        rows(run_sql(quality_sql.JOINED_NULL_PROFILE, data_dir))
    )
    assert (
        report.restaurants_per_city.orderBy(desc("n_restaurants")).first().city
        == "Toronto"
    )
    assert report.for_users.count() == 3 * report.model.users.count()
    assert report.for_restaurants.count() == 3 * report.model.restaurants.count()
    assert_matches_sorted_and_above_mean(report, ratings)


def test_tuned_recommender_refits_best_model_on_all_ratings(
    spark, exports, ratings, tmp_path
):
    search_params = {"ranks": [3], "regs": [5, 0.3], "max_iter": 3}
    report = run_tuned_recommender(
        spark, *exports, str(tmp_path / "all"), **search_params
    )
    assert rows(report.metrics.select("reg", "is_best")) == [(0.3, True), (5, False)]
    assert (report.model.rank, report.model.reg) == (3, 0.3)
    assert dict(rows(report.model.users.select("user_id", "n_ratings"))) == dict(
        ratings.user_id.value_counts()
    )
    assert_matches_sorted_and_above_mean(report, ratings)

    id_filters = {"user_ids": [ratings.user_id[0], "unknown"], "business_ids": []}
    filtered_report = run_tuned_recommender(
        spark, *exports, str(tmp_path / "some"), **search_params, **id_filters
    )
    assert_same_rows(
        filtered_report.for_users,
        report.for_users.where(col("user_id") == ratings.user_id[0]),
    )
    assert filtered_report.for_restaurants.isEmpty()


def test_analysis_tables_match_for_typed_and_raw_inputs(
    spark, data_dir, exports, tmp_path
):
    dataset = Dataset(spark, data_dir)
    tables_by_city = {
        "Toronto": build_analysis_tables(spark, *exports, str(tmp_path / "out")),
        "East": derive_analysis_tables(
            spark, str(tmp_path / "out/typed"), str(tmp_path / "east"), city="East"
        ),
    }
    for city, derived in tables_by_city.items():
        restaurants = filter_businesses_in_scope(dataset.businesses, city=city).select(
            "business_id", "name"
        )
        documents = prepare_documents(dataset.reviews, restaurants).withColumn(
            "text", nullif("text", lit(""))
        )
        assert_same_rows(
            derived.ratings,
            prepare_ratings(dataset.reviews, restaurants, dataset.users),
        )
        assert_same_rows(derived.documents, documents)
        assert_same_rows(derived.likes, prepare_likes(dataset.reviews, restaurants))
        totals = derived.contributions.agg(
            count("*"), *map(F.sum, ("n_ratings", "n_documents", "n_likes"))
        ).first()
        assert list(totals) == [
            df.count()
            for df in (restaurants, derived.ratings, documents, derived.likes)
        ]


@pytest.fixture(scope="module")
def odd_typed(spark, odd_dir, tmp_path_factory):
    """Write the edge-case tables as typed Parquet and return their directory."""
    dataset = Dataset(spark, odd_dir)
    typed_dir = tmp_path_factory.mktemp("typed")
    cast_businesses(dataset.businesses).write.parquet(str(typed_dir / "businesses"))
    cast_reviews(dataset.reviews).write.parquet(str(typed_dir / "reviews"))
    cast_users(dataset.users).write.parquet(str(typed_dir / "users"))
    return str(typed_dir)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("city", ["Toronto", "Nowhere"])
def test_derived_tables_preserve_nulls_duplicates_and_schema(
    spark, odd_dir, odd_typed, tmp_path, monkeypatch, city
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    dataset = Dataset(spark, odd_dir)
    derived = derive_analysis_tables(spark, odd_typed, str(tmp_path / "out"), city=city)
    restaurants = filter_businesses_in_scope(dataset.businesses, city=city).select(
        "business_id", "name"
    )
    for actual_df, expected_df in (
        (derived.ratings, prepare_ratings(dataset.reviews, restaurants, dataset.users)),
        (derived.documents, prepare_documents(dataset.reviews, restaurants)),
        (derived.likes, prepare_likes(dataset.reviews, restaurants)),
    ):
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)
    reviewed_ids = rows(dataset.reviews.select("business_id"))
    expected_counts = [
        (key, name, reviewed_ids.count((key,))) for key, name in rows(restaurants)
    ]
    assert_same_rows(
        derived.contributions.select("business_id", "name", "n_reviews"),
        expected_counts,
    )


@pytest.mark.usefixtures("either_join")
def test_derive_tables_scans_reviews_three_times_and_writes_ratings_once(
    spark, odd_typed, tmp_path
):
    with capture_plans(spark) as plans, capture_stage_metrics(spark) as stages:
        derived = derive_analysis_tables(spark, odd_typed, str(tmp_path / "out"))
    assert sum(f"{odd_typed}/reviews]" in plan for plan in plans) == 3
    assert [stage.outputRecords() for stage in stages].count(
        derived.ratings.count()
    ) == 1


def test_cli_tune_saves_best_model(spark, exports, tmp_path):
    input_args = [
        arg
        for pair in zip(("--businesses", "--reviews", "--users"), exports)
        for arg in pair
    ]
    cli.main(
        [
            "tune",
            *input_args,
            "--output",
            str(tmp_path / "out"),
            "--ranks",
            "4",
            "--regs",
            "5",
            "0.3",
        ]
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "out/trials")).select("reg", "is_best")
    ) == [(0.3, True), (5, False)]
    assert Recommender.load(spark, str(tmp_path / "out/model")).rank == 4


@pytest.mark.usefixtures("parses_reviews_once")
def test_sentiment_job_writes_metrics_terms_and_reports(
    spark, data_dir, exports, tmp_path
):
    report = run_sentiment(spark, *exports[:2], str(tmp_path / "out"), k=5)
    assert_matches_sql(report.funnel, quality_sql.REVIEW_FUNNEL_COUNTS, data_dir)
    assert report.metrics.first().f1 > 0.75
    assert report.metrics.first().auroc > 0.75
    assert (report.phrases.count(), report.missing_values.count()) == (40, 10)
    sign_counts = report.polar_terms.groupBy("side", signum("weight")).count()
    assert rows(sign_counts) == [("negative", -1, 5), ("positive", 1, 5)]


@pytest.mark.usefixtures("parses_reviews_once")
def test_export_baskets_writes_one_line_per_user_and_never_overwrites(
    spark, data_dir, exports, tmp_path
):
    exported_df = baskets.export_baskets(spark, *exports[:2], str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        baskets.export_baskets(
            spark, *exports[:2], str(tmp_path / "out"), city="elsewhere"
        )
    item_names = run_sql(baskets_sql.BUILD_BASKETS, data_dir)["item_names"].to_pylist()
    assert_same_rows(
        exported_df, [(f"[{line.replace(',', ', ')}]",) for line in item_names]
    )


def test_basket_pipeline_resumes_from_completed_export(
    spark, data_dir, exports, tmp_path
):
    baskets_path = str(tmp_path / "baskets")
    rules_path = str(tmp_path / "rules")
    baskets.export_baskets(spark, *exports[:2], baskets_path)
    rules = baskets.run_basket_pipeline(
        spark,
        "no longer there",
        "no longer there",
        baskets_path,
        rules_path,
        resume=True,
    )
    assert_matches_sql(
        format_rules(rules).drop("n_antecedent"),
        baskets_sql.RULES_FROM_REVIEWS,
        data_dir,
    )


def test_recommender_job_accepts_typed_tables_and_custom_city(spark, exports, tmp_path):
    typed_paths = [str(tmp_path / name) for name in ("businesses", "reviews", "users")]
    for loader, source, target in zip(
        (load.load_businesses, load.load_reviews, load.load_users), exports, typed_paths
    ):
        loader(spark, source, target)
    job_params = {"rank": 2, "reg": 0.5, "max_iter": 2, "file_format": "parquet"}
    report = run_recommender(
        spark, *typed_paths, str(tmp_path / "out"), city="East Toronto", **job_params
    )
    assert (len(report.model.users.first().factors), report.model.reg) == (2, 0.5)
    recs_df = report.for_users.join(spark.read.parquet(typed_paths[0]), "business_id")
    assert rows(recs_df.select("city").distinct()) == [("East Toronto",)]


def test_cli_mine_rules_combines_multiple_shards(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"A, B"\nA\n')
    (tmp_path / "b.csv").write_text('"[B, A]"\n\n')
    shards = [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    cli.main(
        [
            "mine-rules",
            "--baskets",
            *shards,
            "--output",
            str(tmp_path / "rules"),
            "--min-confidence",
            "70",
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "rules"))) == [
        (("B",), ("A",), 2, 2, 100.0)
    ]


@pytest.fixture
def inbox(tmp_path):
    """Create an empty input directory for the streaming jobs and return its path."""
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


def test_cli_ingest_reviews_processes_new_files(spark, small_dir, inbox, tmp_path):
    dataset = Dataset(spark, small_dir)
    state_dir = str(tmp_path / "state")
    shutil.copy(dataset.path("reviews"), inbox)
    cli.main(["ingest-reviews", "--inbox", inbox, "--state", state_dir])
    assert (
        ReviewIngest(spark, state_dir).accepted.read().count()
        == filter_accepted_reviews(dataset.reviews).distinct().count()
    )


def test_cli_follow_baskets_processes_new_files(spark, small_dir, inbox, tmp_path):
    state_dir = str(tmp_path / "state")
    shutil.copy(Dataset(spark, small_dir).path("basket_lines"), inbox)
    cli.main(["follow-baskets", "--inbox", inbox, "--state", state_dir])
    set_sizes = run_sql(baskets_sql.FREQUENT_ITEMSETS, small_dir)[
        "set_size"
    ].to_pylist()
    assert PairRules(spark, state_dir).rules().count() == 2 * set_sizes.count(2)


def test_user_id_mapping_is_stable_and_idempotent(spark, table, tmp_path):
    user_ids_by_year = {
        2016: ["b", "a", None, "b"],
        2017: ["a", "B", "c"],
        2018: [],
        2019: ["A"],
    }
    for year in (2016, 2017, 2017, 2018, 2019, 2016):
        UserIdMapping(spark, str(tmp_path)).load(
            table([(user_id,) for user_id in user_ids_by_year[year]], "user_id string"),
            year,
        )
    expected = [
        ("a", 1, 2016),
        ("b", 2, 2016),
        ("B", 3, 2017),
        ("c", 4, 2017),
        ("A", 5, 2019),
    ]
    assert_same_rows(UserIdMapping(spark, str(tmp_path)).table.read(), expected)


def test_late_arriving_older_review_does_not_overwrite_newer(spark, table, tmp_path):
    older_ts = utc_datetime(2016, 1, 1)
    newer_ts = utc_datetime(2017, 1, 1)
    first_batch = [
        ("r1", "u", "kept", "5", newer_ts),
        ("r2", "u", "dated", "1", None),
        ("r3", "u", "tied", "1", older_ts),
    ]
    second_batch = [
        ("r4", "u", "kept", "2", older_ts),
        ("r0", "u", "dated", "3", older_ts),
        ("r5", "u", "tied", "4", older_ts),
    ]
    invalid_rows = [
        ("r6", "u", "kept", "NaN", newer_ts),
        ("r7", None, "kept", "1", newer_ts),
    ]
    schema = "review_id string, user_id string, business_id string, stars string, posted_at timestamp"
    for batch in (first_batch, second_batch + invalid_rows, first_batch):
        LatestRatings(spark, str(tmp_path)).merge(table(batch, schema))
    latest_df = (
        LatestRatings(spark, str(tmp_path))
        .table.read()
        .select("business_id", "review_id", "rating")
    )
    assert rows(latest_df) == [("dated", "r0", 3), ("kept", "r1", 5), ("tied", "r5", 4)]
