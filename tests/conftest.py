import os
from collections.abc import Iterator
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from pumpwatch.operators.joins import BROADCAST_LIMIT_SETTING
from pumpwatch.runtime import build_session
from pumpwatch.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables


def get_sample_tables_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a non-UTC time zone, since results must not depend on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_sample_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with many ties, nulls, duplicates and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Treat every lookup as too large to broadcast."""
    config_keys = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)


@pytest.fixture
def writes(monkeypatch) -> list[SimpleNamespace]:
    """Record each write's ``path`` and ``plan``, and whether Spark ``sorts`` its rows for a partitioned write."""
    recorded_writes = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        writer.has_folders = bool(columns)
        return original_partition_by(writer, *columns)

    def make_write_spy(original_write):
        def record_write(writer, path):
            requires_sort = getattr(writer, "has_folders", False)
            requires_sort &= (
                writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
                == "0"
            )
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            recorded_writes.append(
                SimpleNamespace(path=path, plan=plan, sorts=requires_sort)
            )
            original_write(writer, path)

        return record_write

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_write_spy(getattr(DataFrameWriter, name))
        )
    return recorded_writes
