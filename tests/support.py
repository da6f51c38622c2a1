"""Test helpers for comparing results, plus brute-force reference implementations of the basket algorithms."""

import collections
import contextlib
import datetime
import io
import itertools
import random
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PRINT_LOCK = threading.Lock()


def to_arrow_table(records, schema):
    """Build an Arrow table from tuples and a Spark schema or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in records],
        to_arrow_schema(schema),
    )


def utc_datetime(*args):
    """Build a timezone-aware datetime in UTC."""
    return datetime.datetime(*args, tzinfo=datetime.UTC)


@contextlib.contextmanager
def override_conf(spark, key, value):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def rows(result):
    """Collect a DataFrame, Arrow table or iterable as deterministically sorted tuples, with timestamps in UTC."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    normalized_rows = [tuple(map(_to_hashable, row)) for row in result]
    return sorted(
        normalized_rows,
        key=lambda row: [
            f"{value:.6f}" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def assert_same_rows(actual, expected):
    """Assert that two results are equal as multisets of rows, within floating-point tolerance."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    try:
        assert_same_rows(df, expected)
    except AssertionError as error:
        error.add_note(f"Tables: {data_dir}")
        raise


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with _PRINT_LOCK, contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextlib.contextmanager
def capture_plans(spark):
    """Capture the physical plan of every query run in the block, including intermediate tables and counts."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    previous_id = get_latest_execution_id()
    yield plans
    executions = map(
        store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@contextlib.contextmanager
def capture_stage_metrics(spark):
    """Capture the metrics of every Spark stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += [
        stage
        for stage in map(store.lastStageAttempt, sorted(stage_ids))
        if stage.numCompleteTasks()
    ]


def measure_shuffle_write_bytes(spark, action):
    """Run ``action`` and return the number of shuffle bytes written by its tasks."""
    jvm_sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write():
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorList(True).head().totalShuffleWrite()

    initial_bytes = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - initial_bytes


def run_with_shuffle_loss(spark, action, max_attempts=10):
    """Run ``action`` until injected shuffle file loss triggers a stage retry, and return that run's result."""
    tracker = spark.sparkContext.statusTracker()
    for _ in range(max_attempts):
        with _inject_shuffle_loss(spark) as affected_job_ids:
            result = action()
        stage_ids = {
            stage_id
            for job in filter(None, map(tracker.getJobInfo, affected_job_ids))
            for stage_id in job.stageIds
        }
        if any(
            stage.currentAttemptId
            for stage in filter(None, map(tracker.getStageInfo, stage_ids))
        ):
            return result
    pytest.fail("No loss made a stage run again.")


@contextlib.contextmanager
def _inject_shuffle_loss(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle outputs. Yield the IDs of the affected jobs.

    Each job is affected at most once, because Spark aborts a stage after four consecutive failures.
    """
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()
    affected_job_ids = set()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(0.2):
            active_job_ids = set(tracker.getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(affected_job_ids):
                affected_job_ids.update(active_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


def generate_baskets(seed, n_baskets=60, n_items=12, longest=6):
    """Generate random baskets with skewed item popularity, including duplicate items and empty baskets."""
    rng = random.Random(seed)
    items = [f"é {i}" if i % 5 == 0 else f"item{i}" for i in range(n_items)]
    weights = [1 / (rank + 1) for rank in range(n_items)]
    return [
        rng.choices(items, weights, k=rng.randint(0, longest)) for _ in range(n_baskets)
    ]


def list_nonempty_subsets(items):
    """Return all non-empty subsets of ``items`` as sorted tuples."""
    items = sorted(set(items))
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in itertools.combinations(items, size)
    ]


def count_itemsets(baskets, min_count=1):
    """Return the support count of every itemset that appears in at least ``min_count`` baskets."""
    counts = collections.Counter(
        subset for basket in baskets for subset in list_nonempty_subsets(basket)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


def count_pairs(baskets):
    """Count the baskets containing each ordered pair of distinct items."""
    return collections.Counter(
        pair for basket in baskets for pair in itertools.permutations(set(basket), 2)
    )


def _to_hashable(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value
