import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from filmstrata.sources.lake import Lake
from filmstrata.workspace import generate_unique_name
from tests.awkward_dataset import generate_edge_case_tables
from tests.rows import write_dataset
from tests.spark_settings import LARGE_DATA_CONF, SESSION_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_CONF)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Configure Spark to plan one test's queries as it would for large inputs."""
    settings(LARGE_DATA_CONF)


@pytest.fixture
def lake(spark, tmp_path):
    """Return an empty lake whose path has special characters to expose URL-encoding bugs."""
    return Lake(spark, str(tmp_path / "the lake+%41"), generate_unique_name("test"))


@pytest.fixture(scope="session")
def datasets():
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(datasets):
    return str(datasets / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(datasets):
    return str(datasets / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["large_sample", "awkward"])
def either_dataset(request):
    return request.getfixturevalue(request.param)
