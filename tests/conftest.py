"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tabgrove.runtime import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = local_session(cores=4, memory="4g", settings=conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _override_spark_conf(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_large_data(spark):
    """Disable Spark's small-input optimisations: automatic broadcast joins and partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    yield from _override_spark_conf(spark, overrides)


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that even a small partition reaches Python in multiple batches."""
    yield from _override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    )


def _get_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_data_dir("sf0.1")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    """Parametrise a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)
