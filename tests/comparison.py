"""Compare query results against their reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railclock.queries.sql import statement

# Added before doubles are rounded for sorting, so that short decimals never fall on a rounding boundary.
_ROUNDING_OFFSET = np.pi * 1e-7


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet datasets in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql))


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(list(zip(table.column_names, types))))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot change which rows are compared."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(pc.add(column, _ROUNDING_OFFSET), 5)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(n): column for n, column in enumerate(exact_columns + rounded_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _equality_mask(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    left_null, right_null = (column.is_null().to_numpy() for column in (left, right))
    if pa.types.is_floating(left.type):
        equal = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    else:
        equal = pc.equal(left, right).fill_null(True).to_numpy()
    return equal & (left_null == right_null)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and with a 1e-9 tolerance for doubles."""
    actual = _strip_timezones(actual.flatten())
    expected = _strip_timezones(expected.flatten())
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual_sorted = _sort_table(actual)
    expected_sorted = _sort_table(expected)
    for name in actual_sorted.column_names:
        first_mismatch = np.flatnonzero(
            ~_equality_mask(actual_sorted[name], expected_sorted[name])
        )[:1]
        assert (
            not first_mismatch.size
        ), f"{name} differs:\n{actual_sorted.take(first_mismatch).to_pylist()}\n{expected_sorted.take(first_mismatch).to_pylist()}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames match on the columns of ``expected``."""
    assert_same_table(actual.select(*expected.columns).toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, query_name: str, data_dir: str | Path) -> int:
    """Assert that a DataFrame matches the named SQL query's result on ``data_dir``, and return the row count."""
    expected = run_sql(statement(query_name), data_dir)
    assert_same_table(actual.toArrow(), expected)
    return expected.num_rows
