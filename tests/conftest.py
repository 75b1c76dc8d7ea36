"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from playtally.model.forest import SalesModel
from playtally.operators.cleaning import get_complete_listings
from playtally.schemas import INPUT_TABLE_SCHEMAS
from playtally.session import start_session
from playtally.sources.tables import read_table
from playtally.storage.folders import Location
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A DST gap in the feed's date range exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
            # Keep small inputs spread across multiple partitions, as large inputs would be.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    """Return a new, empty storage location."""
    return Location(spark, str(tmp_path / "job"))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of multi-file tables with ties, hot keys, duplicates and dirty data."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every input table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLE_SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    """Return a directory of edge-case tables whose sales depend on genre and, weakly, publisher."""
    tables = generate_edge_case_tables(learnable=True)
    return write_tables(tmp_path_factory.mktemp("learnable"), files=3, **tables)


@pytest.fixture(scope="session")
def training_rows(spark, learnable_dir):
    """Return the complete listings from ``learnable_dir``."""
    return get_complete_listings(read_table(spark, learnable_dir, "game_history"))


@pytest.fixture(scope="session")
def model(training_rows):
    """Return a sales model fitted on ``training_rows``."""
    return SalesModel.fit(training_rows)


@pytest.fixture(scope="session")
def saved_model(spark, model, tmp_path_factory):
    """Save the fitted model and return its location."""
    model_location = Location(spark, str(tmp_path_factory.mktemp("model")))
    model.save(model_location)
    return model_location
