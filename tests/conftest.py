"""Shared test fixtures, including the local Spark session and sample exports."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from adlantern.session import build_session
from adlantern.sources.tables import StoredTable
from tests.builders import write_exports
from tests.messy_exports import generate_messy_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "adlantern tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            # On small inputs, full JIT compilation and debug tracing aren't worth the overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample exports at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs still span many tasks."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def stop_after_writes(monkeypatch):
    """Inject a failure after a given number of table writes. Later writes create their files, then raise."""

    @contextmanager
    def inject_failure(max_writes):
        original_write = StoredTable._write
        attempts = count(1)

        def write_then_fail(table, df):
            folders = original_write(table, df)
            if next(attempts) > max_writes:
                raise RuntimeError("stopped by the test")
            return folders

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StoredTable, "_write", write_then_fail)
            yield

    return inject_failure
