import os
from pathlib import Path

import pytest
from tierline.lakehouse import Lakehouse
from tierline.operators.skew import HOT_ROWS_SETTING
from tierline.session import build_session


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    """Run one query test first to start all queries in the background while other tests run.

    Tests that inspect session-wide state or need names in the catalog run after the query tests.
    Tests from other directories run last because they may reconfigure the session.
    """
    query_tests = [item for item in items if "result" in item.fixturenames]
    priorities = dict.fromkeys(query_tests, 2) | dict.fromkeys(query_tests[:1], 0)

    def get_priority(item):
        if not item.path.is_relative_to(Path(__file__).parent):
            return 4
        needs_isolation = (
            item.get_closest_marker("alone") or "named_lakehouse" in item.fixturenames
        )
        return 3 if needs_isolation else priorities.get(item, 1)

    items.sort(key=get_priority)


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shared_folder):
    """Create a session in a time zone that observes DST, which must not affect any result."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(shared_folder),
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny plans once each, so the optimizing JIT is not worth it.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Create a session with automatic broadcast joins disabled and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_ROWS_SETTING, "5")
    return session


@pytest.fixture(scope="module", params=["spark", "large_spark"], ids=["small", "large"])
def either_spark(request):
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample extracts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lakehouse"))
