"""Helpers for comparing Spark results with expected rows."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point summation error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    left, right = (
        _to_sorted_pandas(table, exact_columns, float_columns)
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        left[exact_columns], right[exact_columns], check_exact=True
    )
    pd.testing.assert_frame_equal(
        left[float_columns], right[float_columns], rtol=1e-9, atol=1e-9
    )
    for name in float_columns:
        assert (
            actual[name].null_count == expected[name].null_count
        ), f"{name} mixes NaN and null"


def rows_of(frame, *columns: str) -> list[tuple]:
    """Collect some or all columns of a small DataFrame as sorted tuples, nulls first."""
    return sort_rows((frame.select(*columns) if columns else frame).collect())


def assert_rows(frame, *expected: tuple) -> None:
    """Assert the DataFrame has exactly the expected rows, ignoring order and rounding error."""
    assert rows_of(frame) == [
        pytest.approx(row, abs=1e-9) for row in sort_rows(expected)
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def get_query_plan(frame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain("formatted")
    return buffer.getvalue()


def count_exchange_rows(frame, exchange_type: str = "Shuffle") -> float:
    """Run a query and sum the row counts of its exchanges of one type: Shuffle or Broadcast."""
    frame.collect()
    row_counts = re.findall(
        rf"{exchange_type}QueryStage .*rowCount=([\d.E+]+)", get_query_plan(frame)
    )
    return sum(map(float, row_counts))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_sorted_pandas(
    table: pa.Table, exact_columns: list[str], float_columns: list[str]
) -> pd.DataFrame:
    frame = table.to_pandas(integer_object_nulls=True, ignore_metadata=True)
    sort_keys = frame[exact_columns].join(frame[float_columns].astype("float32"))
    return frame.loc[
        sort_keys.sort_values([*exact_columns, *float_columns]).index
    ].reset_index(drop=True)
