import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_dataset
from tollbook.operators.joins import BROADCAST_LIMIT_SETTING
from tollbook.plans.common import new_namespace
from tollbook.sinks.catalog import Namespace


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a SparkSession with non-UTC session and JVM time zones, since results must not depend on either."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-Duser.timezone=Asia/Kathmandu -Dderby.stream.error.file={tmp_dir}/derby.log"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def namespace(spark: SparkSession) -> Namespace:
    return new_namespace(spark, "test")


@pytest.fixture
def nothing_fits_a_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcasting so that joins run as if both sides were large."""
    config_keys = ("spark.sql.autoBroadcastJoinThreshold", BROADCAST_LIMIT_SETTING)
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set the environment variable TEST_DATA_DIR to the folder that holds {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"))
