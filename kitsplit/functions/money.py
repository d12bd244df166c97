"""Rounding, aggregation and ratios for monetary amounts.

Spark casts a double to a decimal via its shortest decimal representation and rounds half away
from zero (HALF_UP), which is the rounding that finance expects.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

AMOUNT_TYPE = "decimal(38,4)"
CENTS_TYPE = "decimal(18,2)"
REVENUE_DECIMALS = 6


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_amount(value: Column | str) -> Column:
    """Cast the value to a decimal with scale 4."""
    return _column(value).cast(AMOUNT_TYPE)


def to_cents(value: Column | str) -> Column:
    """Cast the value to a decimal with scale 2."""
    return _column(value).cast(CENTS_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def sum_amounts(value: Column | str) -> Column:
    """Compute an exact control total, casting each value to four decimal places before summing."""
    return sum_or_zero(to_amount(value))


def sum_revenue(value: Column | str) -> Column:
    """Sum weighted revenue shares, rounding only the final total."""
    return F.round(sum_or_zero(value), REVENUE_DECIMALS)


def share(part: Column | str, total: Column | str) -> Column:
    """Return `part / total` unrounded, or null if `total` is zero or either input is null."""
    return try_divide(part, total)
