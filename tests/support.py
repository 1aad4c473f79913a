"""Helpers for comparing Spark results with expected rows and with DuckDB."""

import csv
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def table_rows(table: pa.Table) -> list[tuple]:
    """Return an Arrow table's rows as tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the schema and rows match the SQL result, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = table_rows(actual)
    sql_rows = table_rows(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        sql_rows = sorted(sql_rows, key=_sort_key)
    for left, right in zip(actual_rows, sql_rows):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
    assert len(actual_rows) == len(sql_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> list:
    def nulls_first_key(value: object) -> tuple:
        if isinstance(value, list):
            return 1, [nulls_first_key(item) for item in value]
        return (0, 0) if value is None else (1, value)

    non_float_keys = [
        nulls_first_key(None if isinstance(value, float) else value) for value in row
    ]
    return non_float_keys + [nulls_first_key(value) for value in row]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def read_csv_folder(folder: Path) -> list[dict[str, str]]:
    """Read CSV part files recursively with Python's csv module, skipping `_earlier` folders."""
    records = []
    for path in sorted(
        {*folder.rglob("part-*.csv")} - {*folder.rglob("_earlier/**/*.csv")}
    ):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def utc(*parts: int) -> datetime:
    """Build a UTC timestamp."""
    return datetime(*parts, tzinfo=UTC)


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
