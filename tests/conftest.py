from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridlake.runtime import RECOMMENDED_SETTINGS
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.tables import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a daylight saving time zone to expose any time zone dependence."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which has one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"), f"test_{os.urandom(6).hex()}_")


@pytest.fixture
def setting(spark):
    """Override Spark session settings and restore them after the test."""
    original_values = {}

    def set_conf(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_once(monkeypatch):
    """Simulate a job crash by making a table's method fail once, before or after it runs."""

    def inject_failure(table: Table, method: str, *, after: bool = False) -> None:
        original = getattr(Table, method)
        failure_pending = [True]

        def fail_once(self, *args, **kwargs):
            if self.name != table.name or not failure_pending:
                return original(self, *args, **kwargs)
            failure_pending.clear()
            if after:
                original(self, *args, **kwargs)
            raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(Table, method, fail_once)

    return inject_failure
