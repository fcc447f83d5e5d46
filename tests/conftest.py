import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pricewright.session import RECOMMENDED_SETTINGS
from tests import shop


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to catch jobs whose dates depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Generated tables with about 900,000 purchases."""
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Generated tables with about 90,000 purchases."""
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    """Generated tables with about 9,000 purchases."""
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> str:
    """Hand-written shop dataset, small enough to verify results manually."""
    return shop.write(tmp_path_factory.mktemp("shop"), shop.CLEAN_TABLES)


@pytest.fixture(scope="session")
def messy_shop_dir(tmp_path_factory) -> str:
    """Hand-written shop dataset with nulls, duplicates and malformed text added to every table."""
    return shop.write(tmp_path_factory.mktemp("messy_shop"), shop.DIRTY_TABLES)


@pytest.fixture(scope="session")
def empty_shop_dir(tmp_path_factory) -> str:
    return shop.write(
        tmp_path_factory.mktemp("empty_shop"), dict.fromkeys(shop.CLEAN_TABLES, [])
    )
