import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardrecon.plans.maintenance import create_tables
from cardrecon.storage.files import write_parquet
from cardrecon.storage.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.made_up import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the time zone, so run the tests in a non-UTC zone.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture
def without_automatic_broadcasts(spark):
    """Disable automatic broadcast joins so query plans match those for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def reads(monkeypatch):
    """Return a function that counts how many writes so far read each of a DataFrame's files."""
    scanned_files = []

    def write_parquet_spy(df, *args):
        scanned_files.extend(df.inputFiles())
        write_parquet(df, *args)

    for module in ("scratch", "warehouse"):
        monkeypatch.setattr(
            f"cardrecon.storage.{module}.write_parquet", write_parquet_spy
        )
    return lambda df: [scanned_files.count(uri) for uri in sorted(df.inputFiles())]


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    new_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with new_warehouse.transaction() as transaction:
        create_tables(transaction)
    return new_warehouse
