import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeprep import Lakehouse
from lakeprep.storage import unique_name
from tests.raw_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a time zone with DST to catch unintended conversions of timestamp_ntz values.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the standard, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(
        spark, str(tmp_path / "lake"), namespace_prefix=unique_name("test") + "_"
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of the test."""
    with ExitStack() as cleanup:

        def set_conf(key: str, value: object) -> None:
            previous = spark.conf.get(key, None)
            if previous is None:
                cleanup.callback(spark.conf.unset, key)
            else:
                cleanup.callback(spark.conf.set, key, previous)
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_ansi_mode(request: pytest.FixtureRequest, configure) -> None:
    configure("spark.sql.ansi.enabled", request.param)
