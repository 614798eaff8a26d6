"""Helpers for comparing a job's schema and rows with a DuckDB result or another DataFrame."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from obslake.sources.inputs import INPUTS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUTS:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, comparing float columns last so the order is robust to rounding errors."""
    table = _to_arrow(table)
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(value: object) -> tuple:
        return (0,) if value is None else (2,) if value != value else (1, value)

    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and with a float tolerance of 1e-9."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for got, wanted in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=False
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert actual.num_rows == expected.num_rows


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
