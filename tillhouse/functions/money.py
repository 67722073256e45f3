"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.names import ColumnOrName, as_column, quoted

MONEY_TOTAL_TYPE = "decimal(38,2)"


def percent_of(amount: ColumnOrName, percent: ColumnOrName) -> Column:
    """Return ``percent`` (0 to 100) of an amount, unrounded. Multiplying by 0.01 keeps it exact."""
    return as_column(amount) * as_column(percent) * F.expr("0.01BD")


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to the nearest cent, with ties rounded away from zero (HALF_UP)."""
    return F.round(amount, 2)


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of an amount column, or null if all values are null."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace null with zero and cast to ``MONEY_TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def totals(*names: str) -> list[Column]:
    """Return the exact sum of each named column, aliased to its original name."""
    return [
        F.expr(f"CAST(sum({name}) AS {MONEY_TOTAL_TYPE}) AS {name}")
        for name in map(quoted, names)
    ]


def sum_money(name: str) -> Column:
    """Return the exact sum of a ``decimal(18,2)`` column, aliased to its original name.

    Spark sums decimals of up to eight digits as longs, and wider ones as objects, which is slower
    and increases shuffle size. To avoid that, the millions and the remainder are summed separately.
    """
    amount = quoted(name)
    millions = f"BIGINT({amount}) DIV 1000000"
    remainder = (
        f"CAST(IF({millions} = 0, {amount}, {amount} % 1000000) AS decimal(8,2))"
    )
    return F.expr(
        f"CAST(sum({millions}) * 1000000BD + sum({remainder}) AS {MONEY_TOTAL_TYPE}) AS {amount}"
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
