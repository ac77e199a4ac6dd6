import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from sheetledger.session import changed_settings, start_session
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables
from tests.settings import LARGE_INPUT_PLANS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_input_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-input query plans on small data: no broadcast joins, and shuffles keep multiple partitions."""
    with changed_settings(spark, LARGE_INPUT_PLANS):
        yield


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture every DataFrame written during the test: scratch tables, staged tables and exports."""
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: written_dfs.append(df) or original_init(writer, df),
    )
    return written_dfs
