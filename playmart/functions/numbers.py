"""Exact conversions between strings, decimals and integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, floor, lit, when

from playmart.functions.text import to_sql_literal

_PLAIN_NUMBER_PATTERN = r"\A[+-]?\d+(\.\d*)?\z"
_NUMBER_PATTERN = r"\A([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"

# One more than the maximum scale, which is enough for both truncation and half-up rounding.
_FRACTION_DIGITS = 10


def whole(value: Column | str) -> Column:
    """Cast a decimal to bigint, truncating toward zero."""
    return (col(value) if isinstance(value, str) else value).cast("bigint")


def to_scale(value: Column, scale: int, rounding: str = "down") -> Column:
    """Round a decimal to ``scale`` places, returning null if it overflows 18 digits of precision.

    A plain cast rounds half up, so rounding toward zero must be done explicitly.
    """
    if rounding == "down" and scale == 0:
        value = value.try_cast("bigint")
    elif rounding == "down":
        value = when(value < 0, ceil(value, scale)).otherwise(floor(value, scale))
    return value.try_cast(f"decimal(18,{scale})")


def parse_integer(column: str, sql_type: str) -> Column:
    """Parse a string column as an integer, truncating toward zero; null on invalid input or overflow.

    Plain decimal notation is truncated at the decimal point, which is exact at any length and
    much cheaper than building a decimal.
    """
    fast_path = f"try_cast(substring_index(`{column}`, '.', 1) AS {sql_type})"
    fallback = (
        f"try_cast(try_cast({_wide_decimal_sql(column)} AS bigint) AS {sql_type})"
    )
    return expr(
        f"if(`{column}` RLIKE {to_sql_literal(_PLAIN_NUMBER_PATTERN)}, {fast_path}, {fallback})"
    )


def parse_decimal(column: str, scale: int, rounding: str = "down") -> Column:
    """Parse a string column as decimal(18, scale); null on invalid input or overflow."""
    if scale == 0 and rounding == "down":
        return parse_integer(column, "decimal(18,0)")
    return to_scale(expr(_wide_decimal_sql(column)), scale, rounding)


def _wide_decimal_sql(column: str) -> str:
    """Build SQL that parses plain or scientific notation, truncated to ``_FRACTION_DIGITS`` places.

    The decimal point is shifted with string operations, so no rounding occurs.
    """
    sign, integer_digits, fraction_digits, exponent = (f"parts[{i}]" for i in range(4))
    digits = f"concat({integer_digits}, {fraction_digits})"
    point_position = (
        f"length({integer_digits}) + coalesce(try_cast({exponent} AS double), 0)"
    )
    # Clamping is safe: beyond these bounds the result is zero or overflows anyway.
    point_position = f"int(greatest(-{_FRACTION_DIGITS}, least({point_position}, length({digits}) + 40)))"
    padded = f"rpad('{'0' * _FRACTION_DIGITS}' || {digits}, {point_position} + {2 * _FRACTION_DIGITS}, '0')"
    shifted = (
        f"concat({sign}, '0', trim(LEADING '0' FROM {padded}), 'e-{_FRACTION_DIGITS}')"
    )

    parts = f"split(regexp_replace(`{column}`, {to_sql_literal(_NUMBER_PATTERN)}, '$1 $2 $3 $4'), ' ')"
    number = f"try_cast(transform(array({parts}), parts -> {shifted})[0] AS decimal(38,{_FRACTION_DIGITS}))"
    return f"if(`{column}` RLIKE {to_sql_literal(_NUMBER_PATTERN)}, {number}, NULL)"


def total_seconds(length: Column | str) -> Column:
    """Sum track lengths, treating nulls as 0."""
    return coalesce(F.sum(length), lit(0)).cast("decimal(28,5)")
