"""Shared test fixtures: the Spark session, extract directories and warehouses."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallymart.plans.nightly import NightlyRun
from tallymart.session import build_session
from tallymart.sources.extracts import Extracts
from tallymart.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_INPUT_SETTINGS, deliver, make_isolated_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Test inputs are tiny, so prefer fast JVM startup over JIT optimisation.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn700m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
        ),
        "spark.buffer.pageSize": "2m",
        # Let the many test sessions share generated code and Python workers.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, spark):
    """Return a session parametrized to use either small-input or large-input query plans."""
    return make_isolated_session(
        spark, LARGE_INPUT_SETTINGS if request.param == "as_if_large" else {}
    )


@pytest.fixture
def large(spark):
    return make_isolated_session(spark, LARGE_INPUT_SETTINGS)


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def big_sample_dir():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return deliver(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return deliver(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def loaded_warehouse(spark, awkward_dir, tmp_path_factory):
    """Load a warehouse with one nightly run on edge-case data. Tests must not modify its mart."""
    loaded = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    NightlyRun(Extracts(spark, awkward_dir), loaded).run()
    return loaded
