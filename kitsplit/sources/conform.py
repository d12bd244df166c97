"""Conform DataFrames to a table definition: defaults, casts and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from kitsplit.sources.tables import MAX_TEXT_LENGTH, NOW, TEXT, USER, Table


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's schema does not match the target table."""


def check_columns(df: DataFrame, table: Table) -> None:
    """Raise `SchemaMismatchError` unless column names and types match the table, in any order."""
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    expected = {field.name: field.dataType.simpleString() for field in table.schema}
    mismatches = [
        f"{name}: expected {expected.get(name, 'no such column')}, found {actual.get(name, 'none')}"
        for name in {**expected, **actual}
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"rows do not fit {table.name}: " + "; ".join(mismatches)
        )


def default_sql(table: Table, column: str) -> str:
    """Return the SQL for a column's default. Timestamp and user are constant within a write."""
    default = table.defaults.get(column)
    value_sql = {None: "NULL", NOW: "localtimestamp()", USER: "current_user()"}.get(
        default, repr(default)
    )
    return f"CAST({value_sql} AS {table.schema[column].dataType.simpleString()})"


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name, then reorder and cast them to match its schema.

    Missing columns are filled with their default, or null if they have none. Existing nulls
    are preserved.
    """
    input_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in table.schema.names if name not in input_columns]
    if missing_columns:
        df = df.selectExpr(
            "*", *[f"{default_sql(table, name)} AS {name}" for name in missing_columns]
        )
    return df.to(table.schema)


def cast_strictly(df: DataFrame, table: Table) -> DataFrame:
    """Cast each column to its type in the table, failing the query on any invalid value.

    Oversized strings and numeric overflows raise an error instead of being truncated or set to
    null, regardless of ANSI mode.
    """
    return df.selectExpr(*[_strict_cast_sql(table.schema[name]) for name in df.columns])


def _strict_cast_sql(field: StructField) -> str:
    name = field.name
    dtype = field.dataType.simpleString()
    cast_sql = f"try_cast({name} AS {dtype})"
    if field.dataType == TEXT:
        is_invalid = f"length({cast_sql}) > {MAX_TEXT_LENGTH}"
        constraint = f"{MAX_TEXT_LENGTH} characters"
    else:
        is_invalid = f"{name} IS NOT NULL AND {cast_sql} IS NULL"
        constraint = dtype
    error_sql = (
        f"raise_error(concat('{name} does not fit {constraint}: ', string({name})))"
    )
    return f"if({is_invalid}, {error_sql}, {cast_sql}) AS {name}"
