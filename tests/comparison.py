"""Helpers for comparing Spark results with each other and with DuckDB."""

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in os.listdir(data_dir):
            name, path = file.removesuffix(".parquet"), os.path.join(data_dir, file)
            path_glob = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{path_glob}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use ``rtol=1e-9``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.num_rows == expected.num_rows
    actual, expected = _flatten_double_arrays(actual), _flatten_double_arrays(expected)
    assert actual.schema.types == expected.schema.types
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.schema.names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_cols:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        ), name
        left, right = (
            table[name].drop_null().to_numpy() for table in (actual, expected)
        )
        np.testing.assert_allclose(
            left, right, 1e-9, 1e-12, equal_nan=False, err_msg=name
        )


def _flatten_double_arrays(table: pa.Table) -> pa.Table:
    """Replace each float array column with a length column and one column per element."""
    for field in table.schema:
        if pa.types.is_list(field.type) and pa.types.is_floating(field.type.value_type):
            arrays = table[field.name].to_pylist()
            lengths = [-1 if values is None else len(values) for values in arrays]
            table = table.drop_columns(field.name).append_column(
                field.name, pa.array(lengths, "int64")
            )
            for i in range(max(lengths, default=0)):
                elements = [
                    values[i] if i < n else None for values, n in zip(arrays, lengths)
                ]
                table = table.append_column(
                    f"{field.name}_{i}", pa.array(elements, "double")
                )
    return table


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return [tuple(row) for row in df.orderBy(*range(1, len(df.columns) + 1)).collect()]
