"""Tests that jobs on landed files match a plain Python reference that reads one file at a time."""

from pathlib import Path
from shutil import rmtree

import pytest

from gridframe.plans.registry import entry_points
from gridframe.sources.warehouse import Warehouse
from tests.expected import feeds
from tests.samples import landed
from tests.support import assert_rows_equal, has_parameter, write_tables

JOBS = [name for name in entry_points() if hasattr(feeds, name)]
# These jobs return their resume point, which changes when they are rerun on the same tables.
JOBS_WITH_RUN_REPORT = ("exchange_refresh", "exchange_resume_run")


@pytest.fixture(scope="module")
def odd_files(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        landed_files=landed.make_all_landed_files(),
        map_regions=landed.REGIONS,
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_on_edge_cases_and_is_idempotent(
    spark, odd_files, side_by_side, name
):
    def check_job(name):
        job = entry_points()[name]
        expected = getattr(feeds, name)(odd_files)
        assert expected
        for run_index, args in enumerate(
            [(Warehouse(spark).root,)] * 3 if has_parameter(job, "warehouse") else [()]
        ):
            assert_rows_equal(job(spark, odd_files, *args), expected)
            if name in JOBS_WITH_RUN_REPORT or (
                run_index == 1 and not Path(*args, "applied").exists()
            ):
                break
            # Simulate a crash just before the files are marked as applied, so the third run must reprocess them.
            if run_index == 1:
                rmtree(Path(*args, "applied"))

    side_by_side(check_job, name)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_on_full_tables(spark, tables, side_by_side, name):
    side_by_side(
        lambda name: assert_rows_equal(
            entry_points()[name](spark, tables), getattr(feeds, name)(tables)
        ),
        name,
    )
