"""Helpers for comparing results row by row, ignoring row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from orderloom import crosscheck
from orderloom.sources.inputs import SCHEMAS


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run a query in DuckDB over the input tables in `source_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query_name: str, source_dir: str) -> None:
    """Assert that the schema and rows match the cross-check query, ignoring `processed_timestamp`."""
    assert_same_table(
        result.drop("processed_timestamp").toArrow(),
        run_sql(crosscheck.build_query(query_name), source_dir),
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_rows(actual), _rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a relative tolerance of 1e-12 for floats."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if tuple(actual_row) != tuple(expected_row):
            assert list(actual_row) == [
                pytest.approx(x, rel=1e-12) if isinstance(x, float) else x
                for x in expected_row
            ]
    assert len(actual) == len(expected)


def values(result: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples, or as sorted scalars if one column is named. Nulls sort first."""
    rows = sorted(
        map(tuple, result.select(*columns or result.columns).collect()),
        key=_nulls_first,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares floats last, so that rounding errors cannot misalign rows."""
    exact_values = [0 if isinstance(value, float) else value for value in row]
    return _nulls_first((*exact_values, *row))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(column.name, format_type(column.type)) for column in table.schema]


def _rows(table: pa.Table) -> list[tuple]:
    """Return rows as tuples, casting dates and timestamps to integers to avoid time zones and year limits."""
    columns = [
        (
            column.cast(pa.int32() if pa.types.is_date(column.type) else pa.int64())
            if pa.types.is_temporal(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))
