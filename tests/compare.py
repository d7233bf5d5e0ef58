"""Helpers for comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatwise.schema import TABLES


def run_sql(sql: str, data_dir: str, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and the named Spark DataFrames."""
    with duckdb.connect() as connection:
        for name, schema in TABLES.items():
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).select(*schema.names).create_view(
                    name
                )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def run_scalar_sql(sql: str, data_dir: str, **dataframes: DataFrame):
    """Run a DuckDB query and return its scalar result."""
    return run_sql(sql, data_dir, **dataframes)[0][0].as_py()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and values match. Floats use a tolerance, and NaN is distinct from null."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {[pair for pair in zip(actual_col, expected_col) if pair[0] != pair[1]][:5]}"


def column(df: DataFrame, name: str, by: str = "id") -> list:
    """Collect the values of column ``name``, ordered by column ``by``."""
    return [row[name] for row in df.orderBy(by).collect()]


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
