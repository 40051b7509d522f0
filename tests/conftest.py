"""Shared Spark session and data directory fixtures."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.data_folders import get_data_dir
from wagemill.operators.lookup import BROADCAST_BYTES_KEY
from wagemill.operators.ordering import SLICE_ROWS_KEY
from wagemill.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "wagemill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={work_dir}",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            # Cache generated code: tests rerun the same small plans, so compilation dominates.
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a data directory with 30,000 realistic salary rows."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return a data directory like ``sample_dir`` at a tenth of the size."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with small, skewed tables full of edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Force the large-input code paths by disabling broadcasts and splitting groups into slices."""
    configure(BROADCAST_BYTES_KEY, "-1")
    configure(SLICE_ROWS_KEY, "3")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
