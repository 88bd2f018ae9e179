import os

import pytest

from footfall import build_session, storage
from footfall.operators.skew import MAX_BROADCAST_ROWS_CONF, MIN_HOT_ROWS_CONF
from footfall.session import session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use an unusual UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("footfall tests", settings)
    yield session
    storage.remove_work_folders(session)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def as_if_huge(spark):
    """Treat any key with a few rows as hot, and every table as too large to broadcast."""
    with session_settings(spark, {MIN_HOT_ROWS_CONF: 3, MAX_BROADCAST_ROWS_CONF: 0}):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test with both the small-input and the large-input query plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
