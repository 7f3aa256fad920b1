"""Readers for JSON Lines run logs, where a run may have multiple entries as its status changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.numbers import number
from gridframe.functions.text import non_empty
from gridframe.functions.times import parse_date, parse_instant
from gridframe.sources.json_files import read_json_lines
from gridframe.sources.landed import FILE_ORDER, filter_valid_lines, last_lines


def _read_latest_entries(
    files: DataFrame,
    schema: str,
    string_fields: tuple[str, ...],
    **parsed_columns: Column,
) -> DataFrame:
    columns = {
        **{name: non_empty(f"record.{name}") for name in string_fields},
        **parsed_columns,
    }
    lines = (
        filter_valid_lines(read_json_lines(files, schema))
        .withColumns(columns)
        .select(*FILE_ORDER, *columns)
    )
    return last_lines(lines, ["run_id"]).drop(*FILE_ORDER)


def job_runs(files: DataFrame) -> DataFrame:
    """Return the latest log entry for each load job run."""
    schema = "run_id string, job string, action string, status string, started_at string, seconds string"
    string_fields = ("run_id", "job", "action", "status")
    return _read_latest_entries(
        files,
        schema,
        string_fields,
        started_at=parse_instant("record.started_at"),
        seconds=number("record.seconds"),
    )


def forecast_runs(files: DataFrame) -> DataFrame:
    """Return the latest log entry for each forecast run, including its `points`."""
    schema = """run_id string, area string, target_date string, variant string, status string, created_at string,
        points array<string>"""
    return _read_latest_entries(
        files,
        schema,
        ("run_id", "area", "variant", "status"),
        target_date=parse_date("record.target_date"),
        created_at=parse_instant("record.created_at"),
        points=F.transform("record.points", number),
    )
