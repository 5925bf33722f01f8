"""Compare a Spark result with a DuckDB or Spark result by columns, types and rows, ignoring order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with a view for each table in the folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        {field.name: _normalize_type(field.type) for field in table.schema}
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], set(schemas[0].items()) ^ set(schemas[1].items())
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, (differences, expected_row)


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, folder: str) -> None:
    assert_same_rows(actual, run_sql(sql, folder))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_rows(table: pa.Table) -> list[dict]:
    sort_columns = sorted(
        table.column_names,
        key=lambda name: (pa.types.is_floating(table[name].type), name),
    )
    return sorted(
        table.to_pylist(), key=lambda row: [str(row[name]) for name in sort_columns]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
