"""Helpers for building small test datasets and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from wardflow.sources.dataset import INPUT_SCHEMAS

# Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows):
    """Sort rows by their non-float values so that two results can be compared row by row."""
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order, comparing floats to nine significant digits."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(actual, wanted):
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view registered for each input table."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows(df, zip(*expected.to_pydict().values()))


def read_records(data_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_file(path, table_name, rows):
    """Write tuples to one Parquet file with the schema of the input table ``table_name``."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_dataset(folder, **tables):
    """Write one Parquet file per input table to ``folder`` from tuples. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_file(
            f"{folder}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)
