"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from heatwise.operators.joins import BROADCAST_ROWS_SETTING
from heatwise.operators.series import BLOCK_ROWS_SETTING
from heatwise.queries.features import training_table
from heatwise.queries.models import train_and_save_model
from heatwise.session import build_session
from heatwise.sources.readers import read_table
from tests.made_up import write_edge_case_tables

# Force the large-data code paths on small tables: series are split into blocks, and lookups are not broadcast.
LARGE_DATA_SETTINGS = {
    BLOCK_ROWS_SETTING: 3,
    BROADCAST_ROWS_SETTING: -1,
    "spark.sql.optimizer.windowGroupLimitThreshold": -1,
}


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Plant timestamps are timezone-naive, so results must also be correct in a time zone with daylight saving.
        "spark.sql.session.timeZone": "Europe/Prague",
    }
    return build_session("heatwise tests", settings)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def month_dir() -> str:
    """Return the path of a sample dataset with enough heats to train a model."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def awkward_readings(spark, awkward_dir):
    return read_table(spark, awkward_dir, "measurements")


@pytest.fixture(scope="session")
def month_prepared(spark, month_dir):
    return training_table(spark, month_dir)


@pytest.fixture(scope="session")
def month_models(spark, month_dir):
    return train_and_save_model(spark, month_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(name: str, value) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    for name, value in LARGE_DATA_SETTINGS.items():
        configure(name, value)
