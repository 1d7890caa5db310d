"""Numeric parsing, validation and formatting."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    printf,
    regexp_replace,
    sequence,
    transform,
    when,
)

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_MAX_FRACTION_DIGITS = 16


def is_finite(number: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < math.inf


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in a numeric column with null."""
    return when(is_finite(column), col(column))


def is_positive(column: str) -> Column:
    """Check whether a column is finite and positive. Uses plain comparisons to allow Parquet predicate pushdown."""
    number = col(column)
    return (number > 0) & (number < math.inf)


def clamped_log(number: Column | str) -> Column:
    """Return the natural log of a product or ratio of positive numbers, kept finite on overflow or underflow."""
    clamped = least(greatest(number, lit(math.ulp(0.0))), lit(sys.float_info.max))
    return when(isnotnull(number), log(clamped))


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", number - pmod(number, divisor), lit(divisor))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string with an optional exponent as a finite double, or return null if it is invalid.

    A plain cast would also accept ``NaN``, ``1d``, ``0x1p3`` and surrounding whitespace.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_integer(text: Column) -> Column:
    """Parse a decimal string as a 64-bit integer, or return null if it is invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def shortest_text(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, such as ``187.25``, ``61840.0`` or ``1.25E7``.

    Before Java 19 a cast can emit extra digits in scientific notation (``2e23`` becomes
    ``1.9999999999999998E23``), so for that notation each precision is tried in turn.
    """
    cast_text = number.cast("string")
    candidates = transform(
        sequence(lit(1), lit(_MAX_FRACTION_DIGITS)),
        lambda precision: printf(format_string("%%.%dE", precision), number),
    )
    shortest = get(F.filter(candidates, lambda text: text.cast("double") == number), 0)
    scientific = regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    return when(cast_text.contains("E"), coalesce(scientific, cast_text)).otherwise(
        cast_text
    )
