import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from leadmill.session import session_builder
from leadmill.storage.output_folder import OutputFolder
from tests.support.awkward import generate_edge_case_tables
from tests.support.limits import LOW_LIMITS, settings_for
from tests.support.tables import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward-1,empty",
        help="inputs on which every job is compared with its second version: folders of TEST_DATA_DIR, "
        "awkward-<seed> or empty, separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "table_folder" in metafunc.fixturenames:
        metafunc.parametrize(
            "table_folder",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = set()

    def apply_settings(settings: dict[str, str]) -> None:
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def low_limits(configure):
    configure(LOW_LIMITS)


@pytest.fixture(scope="session")
def table_folder(request, tmp_path_factory) -> str:
    kind, _, seed = request.param.partition("-")
    if kind == "awkward":
        return write_tables(
            tmp_path_factory.mktemp(kind), **generate_edge_case_tables(int(seed))
        )
    if kind == "empty":
        return write_tables(tmp_path_factory.mktemp(kind))
    return str(request.getfixturevalue("data_dir") / request.param)


@pytest.fixture
def any_input(configure, table_folder) -> str:
    """Provide each input dataset listed in `--tables`, with its session settings applied."""
    configure(settings_for(table_folder))
    return table_folder


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return an input folder of edge-case tables."""
    return write_tables(
        tmp_path_factory.mktemp("input"), **generate_edge_case_tables(2)
    )


@pytest.fixture
def stopped(monkeypatch):
    """Return a context manager that injects and expects a failure just before or after the nth commit."""

    @contextmanager
    def fail_at_commit(number: int = 1, after: bool = False):
        original_commit = OutputFolder.commit
        call_counter = count(1)

        def failing_commit(output):
            should_fail = next(call_counter) == number
            if after or not should_fail:
                original_commit(output)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(OutputFolder, "commit", failing_commit)
            yield

    return fail_at_commit


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output folder path that requires URI escaping."""
    return str(tmp_path / "out put")
