import os

import pytest

from milepost.session import (
    BLOCK_ROWS,
    BROADCAST_BYTES,
    SHUFFLE_PARTITIONS,
    TASK_EDGES,
    build_session,
    session_settings,
)
from milepost.sources.scratch import SHARED_FOLDER_SETTING
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables

SETTINGS = {
    SHUFFLE_PARTITIONS: "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture
def tight_limits(spark):
    """Lower the limits so small inputs exercise the code paths for hot keys, large lookups and large graphs."""
    limits = {BLOCK_ROWS.setting: 8, BROADCAST_BYTES.setting: 0, TASK_EDGES.setting: 10}
    with session_settings(spark, limits):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request):
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
