"""Shared fixtures for Spark sessions and test data directories."""

import os
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tocsin import settings
from tocsin.sources.filesystem import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with low thresholds that force large-table query plans on small inputs.

    It also uses a different ANSI mode and time zone, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, "0")
    session.conf.set(settings.ROWS_PER_TASK, "5")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(params=["spark", "cramped"])
def any_session(request):
    return request.getfixturevalue(request.param)


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return samples.write_data_folder(
        tmp_path_factory.mktemp("odd"), samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return samples.write_data_folder(
        tmp_path_factory.mktemp("empty"), samples.model_tables()
    )


@pytest.fixture
def crash():
    """Fail a job just before or after a write commits: ``with crash("before")`` or ``"after"``."""

    @contextmanager
    def crash_at_commit(when):
        original_create = Location.create

        def failing_create(location, text=""):
            if text or when == "after":
                original_create(location, text)
            if not text:
                raise OSError("simulated crash")

        with mock.patch.object(Location, "create", failing_create):
            with pytest.raises(Exception, match="simulated crash"):
                yield

    return crash_at_commit
