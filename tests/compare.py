"""Helpers for comparing Spark and DuckDB results on the same source tables."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.queries.statements import build_statement


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the source tables in `folder` registered as views."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


@cache
def stated(name: str, folder: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return the result."""
    return connect(folder).sql(build_statement(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if _is_exact_type(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(expected_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"lengths in {name}"
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def _is_exact_type(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_nested(data_type))
