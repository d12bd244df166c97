"""Largest remainder allocation of amounts into whole-cent shares that sum to the total.

Each part gets its pro rata share of the absolute amount, rounded down. Leftover cents go one each
to the largest remainders, with ties going to the earlier part. Signs and nulls are preserved.

`apportion_packed` avoids a shuffle but requires each group's parts in one array. `apportion` takes
one row per part and supports groups of any size. Both produce the same shares.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from kitsplit.functions.money import CENTS_TYPE
from kitsplit.operators.groups import Groups

MAX_PACKED_PARTS = 1000

# In these SQL templates, {0} is a placeholder for the name of an amount column.
_TO_CENTS_SQL = f"bigint(CAST({{0}} AS {CENTS_TYPE}) * 100)"


def _prorate_sql(basis: str, operator: str) -> str:
    """Build SQL for abs(cents) * basis `div` or `%` the total, using decimals on overflow."""
    integer_product = f"try_multiply(abs({{0}}_cents), {basis})"
    decimal_product = (
        f"CAST(abs({{0}}_cents) AS decimal(18,0)) * CAST({basis} AS decimal(19,0))"
    )
    return f"coalesce({integer_product} {operator} basis_total, bigint({decimal_product} {operator} basis_total))"


def _signed_share_exprs(magnitude: str, amount_cols: Sequence[str]) -> list[str]:
    """Build SQL converting `magnitude` from cents to money, with each amount's sign and name."""
    signed = f"CAST({magnitude} AS decimal(18,0)) * if({{0}}_cents < 0, -0.01, 0.01)"
    return [
        f"CAST({signed} AS {CENTS_TYPE}) AS {{0}}".format(amount)
        for amount in amount_cols
    ]


def _add_amount_columns(
    df: DataFrame, amount_cols: Sequence[str], **templates: str
) -> DataFrame:
    """Add a column `<amount>_<name>` for each amount and template."""
    exprs = [
        f"{sql} AS {{0}}_{name}".format(a)
        for name, sql in templates.items()
        for a in amount_cols
    ]
    return df.selectExpr("*", *exprs)


def price_to_basis(price: str) -> Column:
    """Round a price to four decimal places and scale it to an integer for exact proportions."""
    return expr(f"bigint(CAST({price} AS decimal(22,4)) * 10000)")


def apportion(
    parts: DataFrame, groups: Groups, amount_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Replace each amount column with the part's allocated share.

    Each row must have its group's amounts and `basis_total`, and its own positive `basis`.
    """
    other_cols = [name for name in parts.columns if name not in amount_cols]
    parts = _add_amount_columns(parts, amount_cols, cents=_TO_CENTS_SQL)
    parts = _add_amount_columns(
        parts,
        amount_cols,
        floor=_prorate_sql("basis", "div"),
        rest=_prorate_sql("basis", "%"),
    )
    parts = groups.totals(
        parts, [order_col], **{f"{a}_given": F.sum(f"{a}_floor") for a in amount_cols}
    )
    for amount in amount_cols:
        parts = groups.rank(
            parts, f"{amount}_place", [desc(f"{amount}_rest"), order_col]
        )
    magnitude = "{0}_floor + int({0}_place <= abs({0}_cents) - {0}_given)"
    return parts.selectExpr(*other_cols, *_signed_share_exprs(magnitude, amount_cols))


def is_packable(part_count: str) -> Column:
    """Check whether a group's part count and `basis_total` fit the limits of `apportion_packed`."""
    max_basis_total = 2**63 // MAX_PACKED_PARTS
    return expr(
        f"{part_count} <= {MAX_PACKED_PARTS} AND basis_total <= {max_basis_total}"
    )


def apportion_packed(df: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Explode `parts` into one row per `part`, with its allocated share in each amount column.

    `parts` must be an array of structs whose positive `basis` values sum to `basis_total`.
    """
    other_cols = [name for name in df.columns if name not in (*amount_cols, "parts")]
    # The priority ranks parts by remainder, breaking ties in favour of the earlier part.
    floor = _prorate_sql("p.basis", "div")
    priority = f"{_prorate_sql('p.basis', '%')} * {MAX_PACKED_PARTS} - i"
    df = _add_amount_columns(df, amount_cols, cents=_TO_CENTS_SQL)
    df = _add_amount_columns(
        df,
        amount_cols,
        floors=f"if({{0}}_cents != 0, transform(parts, p -> {floor}), NULL)",
        claims=f"if({{0}}_cents != 0, transform(parts, (p, i) -> {priority}), NULL)",
    )
    leftover_cents = (
        "int(aggregate({0}_floors, abs({0}_cents), (rest, given) -> rest - given))"
    )
    df = _add_amount_columns(
        df,
        amount_cols,
        first_unmet=f"sort_array({{0}}_claims, false)[{leftover_cents}]",
    )
    magnitude = "coalesce({0}_floors[index] + int({0}_claims[index] > {0}_first_unmet), {0}_cents)"
    return df.selectExpr("*", "posexplode(parts) AS (index, part)").selectExpr(
        *other_cols, "part", *_signed_share_exprs(magnitude, amount_cols)
    )
