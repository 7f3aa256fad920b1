"""Helpers for building small test tables and comparing results."""

import inspect
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.plans.statements import build_statement
from gridframe.sources.tables import SCHEMAS


def utc(text: str) -> datetime:
    """Parse an ISO timestamp without an offset as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def has_parameter(entry_point, parameter: str) -> bool:
    """Return whether the entry point's signature includes the given parameter."""
    return parameter in inspect.signature(entry_point).parameters


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts whose missing columns become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables) -> str:
    """Write source tables to a folder as Parquet files and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_duckdb_query(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    """Run the named query's SQL statement in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(build_statement(name))
        rows = [
            tuple(v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in row)
            for row in result.fetchall()
        ]
        return result.columns, rows


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(actual: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that a DataFrame has exactly the expected rows, in any order, comparing doubles within a tolerance."""
    types = [data_type for _, data_type in actual.dtypes]
    exact_indices = [
        i
        for i, data_type in enumerate(types)
        if "<" not in data_type and data_type != "double"
    ]
    double_indices = [i for i, data_type in enumerate(types) if data_type == "double"]

    def sort_key(row):
        values = [row[i] for i in exact_indices] + [
            row[i] and round(row[i], 6) for i in double_indices
        ]
        return [(False, 0) if value is None else (True, value) for value in values]

    actual_rows = sorted(collect_tuples(actual), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual.columns}\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}: {(actual_rows[len(expected_rows):] + expected_rows[len(actual_rows):])[:3]}"


@contextmanager
def setting(spark, name: str, value: str):
    """Temporarily override a Spark session setting."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


@contextmanager
def unreadable(paths):
    """Temporarily zero out the data in Parquet files, keeping their footers, so that reading any row fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.write_bytes(
            content[:4] + bytes(len(content) - 4 - footer_size) + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    yield
    for path, content in original_contents.items():
        assert path.exists()
        path.write_bytes(content)


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read by Parquet scans after predicate pushdown. The DataFrame must already be collected."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        scanned = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName().startswith("Scan parquet")
            else 0
        )
        return scanned + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())
