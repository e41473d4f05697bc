"""Shared fixtures for the Spark session and the claims test datasets."""

import os
import uuid
from pathlib import Path

import pytest

from claimtrail import Workspace, build_session
from tests import samples

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Thousands of tiny queries finish sooner without the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "workspace"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small():
    """Realistic claims dataset with about 100 patients."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def large():
    """Realistic claims dataset with about 10,000 patients, enough to train a model."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def dirty(tmp_path_factory):
    """Claims with nulls, ties, duplicates and misspellings, skewed so that a third share one id."""
    return samples.write_input_tables(
        tmp_path_factory.mktemp("dirty"), **samples.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Dataset with the code lists but no claims."""
    return samples.write_input_tables(tmp_path_factory.mktemp("empty"))
