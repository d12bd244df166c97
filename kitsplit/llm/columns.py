"""Column helpers and the document key shared by the operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    xxhash64,
)

from kitsplit.operators.skew import MaterializedTable


def text_or_empty(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), body)[0]


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    return df.withColumns(fields).drop(temp_col)


def document_key(*extra_cols: str) -> Column:
    """Build an id and content hash key that identifies documents despite null or duplicate ids.

    The hash covers `text` and `extra_cols`. Keys are never null, and sort by `doc_id`
    with nulls last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text", *extra_cols).alias("content"),
    )


def apply_copy_counts(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Drop or replicate documents to match their target counts, preserving all columns.

    For each `doc` (a value of `key`), `copy_counts` holds the current count in `rows` and the
    target count in `copies`. Entries where both are 1 are no-ops and are left out of the join.
    """
    key_col = temp_column_name()
    counts_col = temp_column_name()
    changes = MaterializedTable(
        copy_counts.filter("rows != 1 OR copies != 1").select(
            col("doc").alias(key_col), struct("rows", "copies").alias(counts_col)
        )
    )
    rows, copies = (
        coalesce(col(counts_col)[name], lit(1)) for name in ("rows", "copies")
    )
    keyed = docs.withColumn(key_col, key)
    result = changes.attach(keyed, [key_col], "left", spread_by=[key_col]).filter(
        copies > 0
    )
    if not changes.rows.filter(rows > 1).isEmpty():
        result = result.filter(rows == 1).union(
            result.filter(rows > 1).dropDuplicates([key_col])
        )
    return result.withColumn(key_col, explode(sequence(lit(1), copies))).drop(
        key_col, counts_col
    )
