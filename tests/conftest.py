import os
from pathlib import Path

import pytest

from studymart.session import build_session
from studymart.sources.platform import Sources
from studymart.sources.store import TableStore
from tests.awkward import make_edge_case_tables
from tests.support import setting, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
    }
    settings |= {
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = build_session(
        "local[*]",
        settings | {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample sources at the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture
def make_sources(spark, tmp_path_factory):
    """Return a factory that writes the given rows as source tables and opens them. Omitted tables are empty."""
    return lambda **tables: Sources(
        spark, write_sources(tmp_path_factory.mktemp("sources"), tables)
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins so every join uses its large-table strategy."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
