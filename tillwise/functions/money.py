"""Exact money arithmetic and ratios that handle division by zero.

Amounts stay decimal, so a total does not depend on how the rows were partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nullif, signum, try_divide, when

from tillwise.functions.columns import ColumnOrName, to_column


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to decimal(38,2), the type of all reported monetary values."""
    return to_column(amount).cast("decimal(38,2)")


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to the money type, replacing null with 0."""
    return to_money(coalesce(amount, lit(0)))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return to_money(F.sum(amount))


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))


def integer_sum_or_zero(number: ColumnOrName) -> Column:
    """Sum non-null integers such as units or row counts, returning 0 if there are none."""
    return coalesce(F.sum(number), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def safe_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null if ``total`` is 0."""
    return safe_divide(to_column(part) * 100, total)


def decimal_literal(number: float) -> Column:
    """Convert a float to a decimal literal via its string form, so that 0.15 does not become 0.1499..."""
    return lit(Decimal(str(number)))


def compare_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, threshold: float
) -> Column:
    """Return -1, 0 or 1 if the exact ratio is below, at or above ``threshold``, or null if the denominator is 0."""
    difference = to_column(numerator) - to_column(denominator) * decimal_literal(
        threshold
    )
    return when(
        to_column(denominator) != 0, signum(difference) * signum(denominator)
    ).cast("int")


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide integers or decimals and round the exact quotient once, half away from zero.

    Spark's decimal division already rounds to six places, and rounding again turns 0.0049996 into 0.01.
    To avoid double rounding, the quotient is first truncated to one extra decimal place.
    """
    scale_factor = 10 ** (places + 1)
    divisor = nullif(denominator, lit(0))
    scaled = to_column(numerator).cast("decimal(32,4)") * scale_factor
    truncated = (scaled - scaled % divisor) / divisor / scale_factor
    return F.round(truncated, places).cast(f"decimal(38,{places})")


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the percentage rounded to two decimal places, or null if ``total`` is 0."""
    return rounded_ratio(to_column(part) * 100, total)


def rounded_mean(value: ColumnOrName, places: int = 2) -> Column:
    """Round the exact mean of the non-null values, returning null if there are none."""
    return rounded_ratio(F.sum(value), count(value), places)


def rounded_double(value: ColumnOrName, places: int = 2) -> Column:
    """Round a double to a decimal, ignoring floating-point error in its last digits."""
    return F.round(to_column(value).cast("decimal(38,10)"), places).cast(
        f"decimal(38,{places})"
    )


def derived_unit_cost(unit_price: ColumnOrName, margin: ColumnOrName) -> Column:
    """Compute unit cost as the list price less the planned margin."""
    return to_money(F.round(to_column(unit_price) * (1 - to_column(margin)), 2))


def derived_revenue(
    quantity: ColumnOrName, unit_price: ColumnOrName, discount: ColumnOrName
) -> Column:
    """Compute revenue as quantity times unit price, less the discount."""
    return to_money(
        F.round(
            to_column(quantity) * to_column(unit_price) * (1 - to_column(discount)), 2
        )
    )


def extended_amount(quantity: ColumnOrName, unit_amount: ColumnOrName) -> Column:
    """Multiply a quantity by a unit price or unit cost."""
    return to_money(to_column(quantity) * to_column(unit_amount))
