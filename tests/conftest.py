"""The shared Spark session and the fixtures that build or locate test tables."""

import os

import pytest

from platewise.session import create_session_builder
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import to_arrow_table, override_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone far from UTC, so that code which assumes UTC fails."""
    session = (
        create_session_builder("platewise tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""
    return lambda rows, schema: spark.createDataFrame(to_arrow_table(rows, schema))


@pytest.fixture(scope="session")
def small_dir():
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    """Path to a sample dataset with enough signal for the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    """Run a test once with automatic broadcast joins and once without."""
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to tables with edge-case values, duplicate rows and hot keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
