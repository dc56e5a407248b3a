import os

import pytest
from pyspark.sql import SparkSession

from rarecast.operators import combining, encoding, ordering
from rarecast.session import SESSION_OPTIONS
from rarecast.sources.tables import read_table
from tests.awkward import write_edge_case_tables, write_learnable_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        **SESSION_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("learnable")
    write_learnable_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_huge(monkeypatch):
    """Force the operators to use their query plans for very large or very wide tables."""
    monkeypatch.setattr(combining, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(encoding, "MAX_SPELLED_OUT_COLUMNS", 0)
    monkeypatch.setattr(ordering, "MAX_UNSLICED_ROWS", 0)


@pytest.fixture
def responses(spark, small_dir):
    return read_table(spark, small_dir, "responses")


@pytest.fixture
def holdout(spark, small_dir):
    return read_table(spark, small_dir, "holdout")


@pytest.fixture
def workspace(tmp_path):
    return str(tmp_path / "workspace")
