import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import pytest

from doortime.session import get_session
from doortime.sources.files import Location
from tests.odd_tables import write_edge_case_tables
from tests.tables import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "doortime-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that fails a job between writing and committing the named table."""

    @contextmanager
    def inject_commit_failure(table_name: str):
        create_marker = Location.create_marker

        def failing_create_marker(location: Location) -> None:
            if location.uri.split("/")[-3] == table_name:
                raise InterruptedError("stopped by the test")
            create_marker(location)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "create_marker", failing_create_marker)
            yield

    return inject_commit_failure


@pytest.fixture
def namespace() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def executed_plans(spark):
    """Return a context manager that captures the physical plans of the actions run inside it.

    The list it yields is populated on exit.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_latest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return map(executions.apply, reversed(range(executions.size())))

    @contextmanager
    def capture_plans():
        last_id = next(
            (execution.executionId() for execution in iter_executions_latest_first()),
            -1,
        )
        plans = []
        yield plans
        new_executions = takewhile(
            lambda execution: execution.executionId() > last_id,
            iter_executions_latest_first(),
        )
        plans += [execution.physicalPlanDescription() for execution in new_executions]

    return capture_plans
