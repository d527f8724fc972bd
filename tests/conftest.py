import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from catalog_press import DayTable
from catalog_press.settings import FAST_PLANNING_CONF
from catalog_press.sources.schemas import RESOURCE_SCHEMA
from tests.messy_catalog import generate_messy_rows
from tests.support import (
    LARGE_SCALE_CONF,
    get_sample_folder,
    session_settings,
    write_catalog,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config(map=FAST_PLANNING_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["usual", "as_if_huge"])
def either_route(request, spark):
    """Run a test once with default settings, and once with salted joins, split groups and no broadcasts."""
    with session_settings(
        spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}
    ):
        yield


@pytest.fixture(scope="session")
def catalogs(tmp_path_factory) -> dict[str, Path]:
    root = tmp_path_factory.mktemp("catalogs")
    return {
        "sample": get_sample_folder("sf0.01"),
        "messy": write_catalog(root / "messy", *generate_messy_rows(seed=1)),
        "messy_as_if_huge": write_catalog(root / "other", *generate_messy_rows(seed=2)),
        "empty": write_catalog(root / "empty"),
    }


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for uniquely named ``DayTable`` instances in the test's temporary directory."""

    def make_table(schema: StructType = RESOURCE_SCHEMA) -> DayTable:
        name = f"table_{uuid.uuid4().hex}"
        return DayTable(spark, name, tmp_path / name, schema)

    return make_table
