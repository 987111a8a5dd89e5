import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from patronage.session import get_session
from tests.made_up_shop import write_synthetic_tables
from tests.odd_rows import write_tables_with_edge_cases


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose code that treats naive timestamps as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("patronage tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def data_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the small tables plus handwritten edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(small_dir, tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic customers and orders, including edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("shop")
    write_synthetic_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
