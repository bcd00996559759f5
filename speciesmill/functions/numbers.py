"""Safe numeric parsing and arithmetic for columns that may contain invalid values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept strings such as "1d", "0x1p3" and "Infinity".
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def try_parse_double(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces. Return null for invalid input."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def try_parse_int(text: Column) -> Column:
    """Parse an integer of at most nine digits, ignoring surrounding spaces. Return null for invalid input."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full bigint range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows where the condition is true, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))
