"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from tests import awkward, examples
from tests.helpers import write_tables
from tickweave.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", config)
    yield session
    session.stop()


@pytest.fixture
def configure(spark, request):
    """Return a function that overrides a Spark config value for the duration of the test."""

    def set_conf(key: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, key, spark.conf.get(key)))
        spark.conf.set(key, value)

    return set_conf


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    feeds = {
        "trades": examples.TRADES,
        "articles": examples.ARTICLES,
        "observations": examples.OBSERVATIONS,
    }
    return write_tables(
        tmp_path_factory.mktemp("example"), **feeds, series_catalog=examples.CATALOG
    )


@pytest.fixture
def tape(tmp_path) -> examples.TopicRecorder:
    return examples.TopicRecorder(tmp_path / "tape")


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
