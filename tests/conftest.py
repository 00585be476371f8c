import os
from pathlib import Path

import pytest

from orderloom.session import build_session
from orderloom.sources.warehouse import Warehouse
from tests.odd_rows import edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        # Results must not depend on the session time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_shop() -> str:
    """Path to the smallest sample dataset, for comparisons with slow brute-force implementations."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def shop() -> str:
    """Path to the sample dataset with about 15,000 orders."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    """Path to the sample dataset with about 150,000 orders, enough for meaningful model evaluation."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop", "odd_shop", "empty_shop"])
def any_shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
