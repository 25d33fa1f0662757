"""Numeric expressions for NaN handling, integer conversion and decimal rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, nanvl, pmod, when


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, which aggregates skip. Spark sorts NaN above all numbers and propagates it in sums."""
    return nanvl(value, lit(None))


def whole_number(value: Column) -> Column:
    """Cast the value to a 32-bit integer, returning null if the cast would be lossy."""
    int_value = value.try_cast("int")
    return when(int_value == value, int_value)


def is_fractional(value: Column) -> Column:
    """Check whether a non-null, non-NaN value cannot be represented exactly as a 32-bit integer."""
    return nan_to_null(value).isNotNull() & whole_number(value).isNull()


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def round_decimal_sql(value: str, scale: int) -> str:
    """Build SQL that matches database decimal rounding: to 15 significant digits first, then half away from zero.

    The first step removes floating-point summation error, so 2.6749999999999994 rounds to 2.68 regardless of
    summation order. NaN, infinities and values too large to have a fractional part are returned unchanged.
    """
    scientific = f"format_string('%.16e', {value})"
    mantissa = (
        f"bround(try_cast(split_part({scientific}, 'e', 1) AS decimal(18,16)), 14)"
    )
    decimal = f"try_cast(concat({mantissa}, 'e', split_part({scientific}, 'e', 2)) AS decimal(38,18))"
    scaled = f"({value}) * 1e{scale}"
    # String conversion is slow and only needed near a rounding tie. Adding zero normalises -0.0 to 0.0.
    return f"""CASE WHEN abs({scaled}) < 1e9 AND abs({scaled} - rint({scaled})) < 0.499
                    THEN rint({scaled}) / 1e{scale} + 0
                    ELSE coalesce(double(round({decimal}, {scale})), {value}) END"""


def round_decimal(value: str, scale: int) -> Column:
    """Round the SQL expression ``value`` using ``round_decimal_sql``, so tables and SQL views round consistently."""
    return expr(round_decimal_sql(value, scale))
