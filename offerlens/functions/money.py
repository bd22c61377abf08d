"""Monetary aggregates that are independent of row order.

Amounts arrive as doubles but are summed as decimals, so a total is the same under any partitioning
and the difference of two running totals is exact. The rare amounts that overflow the decimal type
are summed separately as doubles, so they neither fail the job nor get dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TYPE = "decimal(27,9)"
_DECIMAL_LIMIT = 1e18


def decimal_part(amount: Column) -> Column:
    """Cast the amount to a decimal, returning null on overflow."""
    return amount.try_cast(_DECIMAL_TYPE)


def overflow_part(amount: Column) -> Column:
    """Return the amount if it overflows :func:`decimal_part`, otherwise null."""
    return F.when(F.abs(amount) >= _DECIMAL_LIMIT, amount)


def combine_sums(
    decimal_sum: Column, overflow_sum: Column, *, cents: bool = False
) -> Column:
    """Add the decimal and overflow sums. ``cents`` rounds the decimal sum, half away from zero."""
    decimal_sum = (F.round(decimal_sum, 2) if cents else decimal_sum).cast("double")
    return F.coalesce(decimal_sum + overflow_sum, decimal_sum, overflow_sum)


def total(amount: Column, *, cents: bool = False) -> Column:
    """Sum the amounts in a group, returning null if there are none."""
    return combine_sums(
        F.sum(decimal_part(amount)), F.sum(overflow_part(amount)), cents=cents
    )


def sum_or_zero(amount: Column, *, cents: bool = False) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return F.coalesce(total(amount, cents=cents), F.lit(0.0))


def mean(amount: Column) -> Column:
    """Average the amounts in a group. Dividing whole cents makes equal means bit-identical."""
    total_cents = combine_sums(
        F.sum(decimal_part(amount)) * 100, F.sum(overflow_part(amount)) * 100
    )
    return F.try_divide(total_cents, F.count(amount) * 100)
