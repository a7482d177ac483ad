"""Shared Spark session and source data fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from shelfwright import Stages, Target
from shelfwright.session import build_session
from shelfwright.settings import DEFAULTS, Settings
from tests.made_up import LOOKUP_TABLES, make_edge_case_tables, write_sources

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large UTC offset and a daylight-saving gap in October expose any time zone dependence.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(data_folder: str) -> str:
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_folder: str) -> str:
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stages_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Stages]:
    """Return a factory that builds Stages from source rows, with default calendar, locations and rules."""

    def build_stages(settings: Settings = DEFAULTS, **tables: list[tuple]) -> Stages:
        folder = write_sources(
            tmp_path_factory.mktemp("sources"), **{**LOOKUP_TABLES, **tables}
        )
        return Stages.read(spark, folder, settings)

    return build_stages


@pytest.fixture
def target(spark: SparkSession, tmp_path) -> Target:
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture
def untuned(spark: SparkSession) -> SparkSession:
    """Return a session with Spark's default planner settings."""
    return spark.newSession()


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write during the test, keyed by output path."""
    plans = {}

    def capture_plan_and_write(
        writer, path, *args, original_write=DataFrameWriter.parquet, **options
    ):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
