import os
from functools import partial
from pathlib import Path

import pytest

from doublebill.queries.catalogue import catalogue
from doublebill.session import build_session, overriding
from doublebill.sources.scratch import materialize
from tests.helpers import connect_duckdb, run_concurrently
from tests.odd_rows import copy_with_edge_case_rows


def pytest_addoption(parser):
    parser.addoption(
        "--scale", help="use this folder of TEST_DATA_DIR for all tests on tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # On small tables, the JVM's optimising compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides session settings."""
    return partial(overriding, spark)


@pytest.fixture
def like_a_cluster(configured):
    """Disable automatic broadcast joins and partition coalescing to mimic large-scale plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(settings):
        yield


def _get_data_dir(config, default_scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / (
        config.getoption("--scale") or default_scale
    )


@pytest.fixture(scope="session")
def sample_dir(pytestconfig):
    """Return the directory of the unmodified sample tables."""
    return str(_get_data_dir(pytestconfig, "sf0.01"))


@pytest.fixture(scope="session")
def data_dir(pytestconfig, tmp_path_factory):
    """Return a directory of the smallest tables, with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(_get_data_dir(pytestconfig, "sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def larger_dir(pytestconfig, tmp_path_factory):
    """Return a directory of tables with enough users to measure accuracy, plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("larger_tables")
    copy_with_edge_case_rows(_get_data_dir(pytestconfig, "sf0.01"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def larger_duck(larger_dir):
    return connect_duckdb(larger_dir)


@pytest.fixture(scope="session")
def results(request, spark, larger_dir):
    marks = (
        mark for test in request.session.items for mark in test.iter_markers("query")
    )
    queries = catalogue()
    return run_concurrently(
        lambda name: materialize(queries[name].run(spark, larger_dir)),
        sorted({mark.args[0] for mark in marks}),
    )


@pytest.fixture
def result(request, results):
    """Return the output of the query named by the test's ``query`` mark on the larger tables."""
    return results[request.node.get_closest_marker("query").args[0]].result()
