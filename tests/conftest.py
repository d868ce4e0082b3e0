from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from stayline.config import DEFAULTS, Settings, apply_overrides
from stayline.operators import joins
from stayline.queries import common
from stayline.session import build_session, default_options
from stayline.sources.scratch import materialize
from stayline.sources.small import create_small_dataframe
from stayline.sources.store import TableStore
from tests.odd_tables import make_edge_case_tables, write_tables


def get_sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("stayline-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to sample tables with about 200 customers."""
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_folder() -> str:
    """Path to sample tables with about 2,000 customers, enough for statistical assertions."""
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def features(spark: SparkSession, larger_folder: str) -> DataFrame:
    return materialize(common.features(spark, larger_folder))


@pytest.fixture(scope="session")
def planned(spark: SparkSession, larger_folder: str) -> DataFrame:
    return materialize(common.build_planned_actions(spark, larger_folder))


@pytest.fixture(scope="session")
def small_models() -> Settings:
    """Default settings with small ensembles, for testing the jobs that use the models."""
    return apply_overrides(
        DEFAULTS, {"models": {"forest_trees": 20, "boosting_trees": 5}}
    )


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Factory that builds a DataFrame from a schema and rows. Single-column rows may be scalars."""

    def create_df(schema: str, *rows: object) -> DataFrame:
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        return create_small_dataframe(spark, tuples, schema)

    return create_df


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def every_key_hot(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat keys with three or more rows as hot, so small inputs exercise skew handling."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins to mimic plans for large inputs."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_options(spark, options):
        yield
