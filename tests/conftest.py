from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from farewatch.operators.skew import BROADCAST_BYTES_SETTING, HOT_ROWS_SETTING
from farewatch.session import build_session, temporary_settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session", autouse=True)
def warm_arrow() -> None:
    """Trigger Arrow's lazy pandas import up front so it does not count against a property test's deadline."""
    pa.array([])


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a small local session with one task retry and an unusual time zone that results must not depend on."""
    settings = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the large-table code paths: hot key handling, shuffle joins and multiple partitions."""
    settings = {
        HOT_ROWS_SETTING: "20",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small input tables containing nulls, duplicates, hot keys and malformed values."""
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)
