"""Helpers for comparing Spark results with DuckDB results over the same data folder."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.sources.datasets import DATASET_SCHEMAS, dataset_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each dataset in ``data_dir`` loaded as a table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in DATASET_SCHEMAS:
        path = dataset_path(data_dir, name)
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        conn.execute(f"CREATE TABLE {name} AS SELECT * FROM '{file_pattern}'")
    return conn


def assert_matches_sql(
    result_df: DataFrame, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the schema and rows match the query's, ignoring row order and float rounding."""
    actual = result_df.toArrow()
    expected = pa.table(conn.sql(sql))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
