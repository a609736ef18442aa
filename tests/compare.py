"""Helpers to run SQL on a directory of tables and compare tables ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(tables_dir: str | None, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query with the tables in ``tables_dir`` and any ``extra_tables`` as views."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet") if tables_dir else ():
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def to_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return to_arrow_table(data).to_pylist()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors don't affect row order."""
    exact_columns, float_columns = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            float_columns[name] = column
        elif not pa.types.is_nested(column.type) and not pa.types.is_null(column.type):
            exact_columns[name] = column
    keys = exact_columns | float_columns
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    actual = to_arrow_table(actual)
    if isinstance(expected, list):
        assert all(list(row) == actual.column_names for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    actual, expected = _sort_rows(actual), _sort_rows(to_arrow_table(expected))
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name}: {actual_col.type} is not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    repr(a) == repr(b)
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        first_mismatch = np.flatnonzero(~matches)[:1]
        assert matches.all(), (
            name,
            actual.take(first_mismatch).to_pylist(),
            expected.take(first_mismatch).to_pylist(),
        )
