"""Helpers for comparing a DataFrame with a DuckDB query result over the same tables."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

# Sums rounded to six decimals can differ in the last digit depending on summation order.
_ABSOLUTE_TOLERANCE = 1.5e-6


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    result_df: DataFrame, expected: pa.Table, partial: bool = False
) -> None:
    """Assert equal schemas and rows, ignoring row order. `partial` checks only expected columns."""
    actual = result_df.toArrow()
    if partial:
        actual = actual.select(expected.column_names)
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"{found} is not {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors cannot reorder them."""
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                (True, 0)
                if row[i] is None
                else (False, round(row[i], 8) if is_float[i] else row[i])
            )
            for i in column_order
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=_ABSOLUTE_TOLERANCE)
    return found == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def inspect_write_plans(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call `inspect` with the physical plan of each DataFrame written to Parquet in the context."""
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **options) -> None:
        inspect(get_physical_plan(writer._df))
        original_parquet(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield
