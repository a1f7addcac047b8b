"""Helpers for comparing Spark results against reference queries run in DuckDB."""

from __future__ import annotations

from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtally.sources.schemas import TABLES


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def run_sql(sql: str, tables_dir: str, names: Iterable[str] = TABLES) -> pa.Table:
    """Run a query in DuckDB, with a view for each named input table in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in names:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, sql: str, tables_dir: str, names: Iterable[str] = TABLES
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles use a tolerance."""
    actual, expected = _normalise_types(df.toArrow()), _normalise_types(
        run_sql(sql, tables_dir, names)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, dtype in zip(actual.column_names, actual.schema.types):
        actual_col, expected_col = actual[name], expected[name]
        if dtype == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            rows = [table.slice(index, 1).to_pylist() for table in (actual, expected)]
            raise AssertionError(f"{rows[0]} differs from the expected {rows[1]}")


def _normalise_types(table: pa.Table) -> pa.Table:
    def normalise_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return table.cast(
        pa.schema((field.name, normalise_type(field.type)) for field in table.schema)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-double columns first so that rounding differences cannot misalign rows."""
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in fields])


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
