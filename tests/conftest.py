"""Shared fixtures for the Spark session and source folders."""

from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from hfc_analytics.session import build_session
from tests.odd_network import generate_edge_case_network
from tests.support import make_source, get_sample_network_path

# The tests run many tiny queries, so fast JIT compilation matters more than peak performance.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Spark keeps the machine busy, so disable timing checks for property tests.
settings.register_profile(
    "patient", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("patient")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_source() -> str:
    """Return a source folder with a realistic network of 1,300 modems."""
    return get_sample_network_path("sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a source folder with the edge-case network."""
    return make_source(tmp_path_factory.mktemp("odd"), generate_edge_case_network())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a source folder in which every table is empty."""
    return make_source(tmp_path_factory.mktemp("empty"), {})
