"""Helpers for comparing results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.rows import TABLES


def to_records(table):
    """Convert a DataFrame or Arrow table to a list of dicts with naive UTC timestamps."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def to_sorted_tuples(df, *columns):
    """Collect the given DataFrame columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(tuple(row.values()) for row in to_records(selected_df))


def read_records(data_dir, table_name):
    return to_records(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def list_data_files(directory):
    """Return the data files under a directory. Spark never reuses names, so rewrites are detectable."""
    return set(Path(directory).rglob("part-*"))


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def column_types(table):
    def format_type(data_type):
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return {field.name: format_type(field.type) for field in table.schema}


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[key], expected_row[key]) for key in actual_row
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
