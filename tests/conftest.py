from __future__ import annotations

import os

import pytest

from carryover import build_session
from carryover.runtime.session import GROUP_ROWS_KEY
from tests.support.folders import write_data_dir
from tests.support.tangle import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a time zone far from the host's to verify that results don't depend on it.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """A session with a tiny per-task row limit, so that small inputs exercise the hot-key (skew) code paths."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_KEY, "4")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session", params=["spark", "cramped"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("tangled"), **generate_messy_tables(seed=1)
    )
