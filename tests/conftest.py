import itertools
import json
import os
from pathlib import Path

import pytest

from riskframes.session import build_session
from riskframes.sources import storage
from riskframes.sources.warehouse import Warehouse
from tests.inputs import generate_edge_case_tables, write_inputs

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Query planning dominates the runtime on tables this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("riskframes-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_before_completing(monkeypatch):
    """Simulate a killed job by failing one table write just before it is marked complete."""

    def inject_failure(table):
        original_write_text = storage.write_text
        commit_counter = itertools.count()

        def fail_first_commit(spark, location, text):
            is_commit = location.endswith(f"/{table.name}.json") and json.loads(
                text
            ) == {"built": True}
            if is_commit and next(commit_counter) == 0:
                raise InterruptedError("stopped by the test")
            original_write_text(spark, location, text)

        monkeypatch.setattr(storage, "write_text", fail_first_commit)

    return inject_failure


@pytest.fixture
def files_of(warehouse):
    """Return a function that lists a table's data files, relative to the table directory."""

    def list_files(table):
        table_dir = Path(warehouse.path(table))
        return {file.relative_to(table_dir) for file in table_dir.rglob("part-*")}

    return list_files
