"""Compare results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gridlake.queries import sql


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving timestamps exactly as stored."""
    return _to_tuples(df.toArrow())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, treating NaNs as equal and allowing float tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, statement_name: str, data_dir: Path) -> None:
    """Assert that the column names, types and rows match DuckDB's result for the named statement."""
    assert_matches_text(actual, sql.load_statement(statement_name), data_dir)


def assert_matches_text(actual: DataFrame, sql_text: str, data_dir: Path) -> None:
    """Assert that the column names, types and rows match DuckDB's result for ``sql_text``."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).to_view(path.stem)
        expected = connection.sql(sql_text).to_arrow_table()
    result = actual.toArrow()
    assert _column_types(result) == _column_types(
        expected
    ), f"{_column_types(result)} != {_column_types(expected)}"
    assert_same_rows(_to_tuples(result), _to_tuples(expected))


def _to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _column_types(table) -> list[tuple]:
    return [(column.name, str(column.type)) for column in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
