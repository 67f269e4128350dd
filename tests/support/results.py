"""Collect and compare results. Collecting through Arrow keeps them independent of the local time zone."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.sources.tables import TABLE_SCHEMAS


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def column(df: DataFrame, name: str, sort_col: str = "log_id") -> list:
    return [row[name] for row in records(df, sort_col)]


def collect_sorted_tuples(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect the given columns as tuples in ascending order, with nulls last."""
    return [tuple(row.values()) for row in records(df.select(*cols), *cols)]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL on a warehouse."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats are compared with a tolerance of 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def list_data_files(directory: Path | str) -> set[Path]:
    """List Parquet files recursively. File names are unique, so a rewritten file has a new path."""
    return set(Path(directory).rglob("*.parquet"))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        floats = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), repr(
            floats
        )

    return sorted(
        zip(*map(_to_python_values, table.columns), strict=True), key=sort_key
    )


def _to_python_values(values: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(values.type):
        values = values.cast(pa.timestamp("us", values.type.tz)).cast(pa.int64())
    return values.to_pylist()


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
