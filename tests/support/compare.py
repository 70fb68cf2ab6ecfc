"""Compare DataFrames with SQL results and with each other, as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedsift.plans.sql import load_statement
from feedsift.sources.datasets import TABLE_SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB and return the result."""
    return run_sql(load_statement(name), data_dir)


def normalize_timestamps(result: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamp columns to epoch microseconds so comparisons do not depend on time zones."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in normalize_timestamps(result).columns))
    )


def collect_row_counts(result: DataFrame | pa.Table) -> Counter:
    return Counter(collect_tuples(result))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and unordered rows match, with a 1e-9 float tolerance."""
    actual = normalize_timestamps(actual)
    expected = normalize_timestamps(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return collect_tuples(
        table.sort_by([(field.name, "ascending") for field in sort_fields])
    )


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
