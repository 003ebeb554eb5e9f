"""Helpers for comparing Spark results with other Spark or DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`, each a single file or a folder of files."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"create view {table_path.stem} as select * from read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if isinstance(value, float):
        return 1, round(value, 8)
    if isinstance(value, list | dict):
        return 1, repr(value)
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
    return actual == expected


def assert_same_result(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both results have the same column names, order and types, and the same rows, including duplicates."""
    actual_table = actual.toArrow()
    expected_table = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    for actual_row, expected_row in zip(
        sorted_rows(actual_table), sorted_rows(expected_table)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert actual_table.num_rows == expected_table.num_rows
