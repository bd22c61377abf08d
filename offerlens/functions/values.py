"""Parse numbers, ids and dates from raw input. Invalid values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def parse_number(value: Column) -> Column:
    """Parse a finite double from a number or a string."""
    return finite_or_null(value.try_cast("double"))


def parse_id(value: Column) -> Column:
    """Parse a 64-bit id from a number or a string such as ``"12.0"``; null if not an integer."""
    return to_exact_long(value.try_cast("decimal(38,18)"))


def to_exact_long(number: Column) -> Column:
    """Cast to a 64-bit integer, returning null if the cast would be lossy."""
    return F.when(number % 1 == 0, number.try_cast("bigint"))


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date of exactly eight ASCII digits. Year 0 is invalid."""
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))
