from __future__ import annotations

from pathlib import Path

import pytest

from panelrisk.session import build_session
from panelrisk.sources.workspace import Workspace
from tests import odd_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small data spans many tasks, as large data would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def sample_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def damaged_data():
    """Return the path to the sample data with nulls and duplicates, or skip if it is missing."""
    if not Path(data_dir := data_folder("odd")).exists():
        pytest.skip(f"there is no {data_dir}")
    return data_dir


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Write a dataset in which every table that scales with the institution count is empty."""
    tables = odd_tables.generate_tables()
    static_names = ("survey_files", "feature_catalog", "model_nodes")
    truncated_tables = {
        name: rows if name in static_names else [] for name, rows in tables.items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), truncated_tables)
