import os

import pytest

from lakeweir.operators.skew import BROADCAST_BYTES_SETTING, HOT_ROWS_SETTING
from lakeweir.session import build_session
from tests.awkward import write_lake
from tests.support import Lake

# Tests run thousands of tiny jobs, so the JVM is tuned for fast startup rather than throughput.
SMALL_DATA_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-Djdk.lang.Process.launchMechanism=VFORK"
    ),
}

STRESS_CONF = {
    HOT_ROWS_SETTING: "24",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.session.timeZone": "America/St_Johns",
}

# These modules monkeypatch the library, so nothing else may run concurrently with them.
PATCHING_TEST_FILES = ("test_jobs.py", "test_scale.py", "test_streams.py")


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    """Reorder tests so non-query tests overlap with the background queries started by the first query test."""
    query_tests = [item for item in items if "runs" in item.fixturenames]
    priorities = dict.fromkeys(query_tests, 2) | dict.fromkeys(query_tests[:1], 0)
    items.sort(
        key=lambda item: (
            3 if item.path.name in PATCHING_TEST_FILES else priorities.get(item, 1)
        )
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SMALL_DATA_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def hostile(spark):
    """A non-UTC session with a low hot-key threshold and a zero broadcast threshold. Results must not change."""
    session = spark.newSession()
    for name, value in STRESS_CONF.items():
        session.conf.set(name, value)
    return session


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample():
    """Generated tables at scale factor 0.01."""
    return Lake(data_folder("sf0.01"))


@pytest.fixture(scope="session")
def odd():
    """Generated tables with nulls, duplicate rows and duplicate keys. Skips the test if they are unavailable."""
    if not os.path.isdir(data_folder("odd")):
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return Lake(data_folder("odd"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Handwritten tables of edge-case rows."""
    lake_dir = str(tmp_path_factory.mktemp("awkward"))
    write_lake(lake_dir, seed=7)
    return Lake(lake_dir)


@pytest.fixture
def root(tmp_path):
    """A temporary path for job output."""
    return str(tmp_path / "lake")
