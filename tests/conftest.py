"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import shrunken_limits


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "5")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark):
    with shrunken_limits(spark):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request):
    """Run a test once with the default limits and once with reduced limits."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture
def stop_once():
    """Return a context manager that injects a failure into a function and asserts that it propagates.

    The failure is raised on call number ``at_call``, before the function runs unless ``after`` is set.
    """

    @contextmanager
    def inject_failure(target, name, at_call=1, after=False):
        original = getattr(target, name)
        call_counter = count(1)

        def failing_wrapper(*args, **kwargs):
            if next(call_counter) != at_call:
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        with patch.object(target, name, failing_wrapper), pytest.raises(
            Exception, match="stopped by the test"
        ):
            yield

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the data directories. The edge-case tables are skewed and use reduced limits."""
    if request.param == "odd":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_dir")
