"""Shared pytest fixtures for the Spark session and source tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest

from gridframe.plans.ingest import steps
from gridframe.session import build_session
from gridframe.sources.warehouse import read_table
from tests.samples.landed import landed
from tests.support import collect_tuples, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of source tables under TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # A time zone with a half-hour offset and its own DST transitions exposes any reliance on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request) -> str:
    """Return the directory containing the full source tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture
def warehouse(tmp_path) -> str:
    """Return the path of an empty warehouse."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes landed files and other tables to a new directory, with increasing file IDs."""
    delivery_ids = count(1)

    def write_delivery(tables=None, **downloads) -> str:
        delivery_id = next(delivery_ids)
        return write_tables(
            tmp_path / f"delivery{delivery_id}",
            landed_files=landed(100 * delivery_id, **downloads),
            **(tables or {}),
        )

    return write_delivery


@pytest.fixture
def stored(spark, warehouse):
    """Return a function that reads a warehouse table by name."""
    return lambda name: read_table(spark, f"{warehouse}/{name}")


@pytest.fixture
def parsed_files(monkeypatch) -> list[list[int]]:
    """Record the IDs of the files that each load parses."""
    file_ids_by_run = []
    original_report_problems = steps.report_problems

    def record_file_ids(store, feed, parsed) -> None:
        file_ids_by_run.append(
            sorted(
                file_id
                for (file_id,) in collect_tuples(parsed.select("file_id").distinct())
            )
        )
        original_report_problems(store, feed, parsed)

    monkeypatch.setattr(steps, "report_problems", record_file_ids)
    return file_ids_by_run


@pytest.fixture(scope="module")
def started_checks(spark):
    """Yield the thread pool for `side_by_side` and the futures of its submitted checks."""
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_checks):
    """Return a function that runs `check(name)` concurrently for a test parametrized by `name`.

    Small Spark jobs spend most of their time waiting, so the first case submits the checks for all selected cases,
    and each case then reports its own result.
    """
    pool, futures = started_checks

    def run_check(check, name: str) -> None:
        if (request.function, name) not in futures:
            for case in (
                item
                for item in request.session.items
                if item.function is request.function
            ):
                futures[request.function, case.callspec.params["name"]] = pool.submit(
                    check, **case.callspec.params
                )
        futures[request.function, name].result()

    return run_check
