from __future__ import annotations

import logging
import os
from pathlib import Path

import pytest

from clickyield.schemas import TABLE_SCHEMAS
from clickyield.session import build_session
from tests import odd_tables
from tests.building import with_settings, write_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "6g",
        "spark.python.daemon.module": "tests.warm_daemon",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        # Test queries finish too quickly to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("clickyield tests", "local[*]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in odd_tables.build_tables().items():
        write_rows(data_dir, table_name, rows, parts=3)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        write_rows(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture
def strained(spark):
    """Yield a session that forces the large-table and skew code paths, in a time zone with DST."""
    settings = {
        "spark.clickyield.hotKeyMinRows": "1",
        "spark.clickyield.broadcastMaxBytes": "0",
        "spark.clickyield.sliceMinRows": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with with_settings(spark, settings):
        yield spark


@pytest.fixture
def reports(caplog):
    """Provide a function that returns the metrics logged so far for a subject."""
    caplog.set_level(logging.INFO, "clickyield")
    return lambda subject: [
        record.figures
        for record in caplog.records
        if getattr(record, "subject", None) == subject
    ]
