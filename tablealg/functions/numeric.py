"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def non_finite(c: Column) -> Column:
    """True for NaN or an infinity (null is neither finite nor non-finite)."""
    return c.isNotNull() & (F.isnan(c) | (F.abs(c) == F.lit(INF)))


def positive_zero(c: Column) -> Column:
    """Map -0.0 to 0.0 and leave every other value (NaN included) alone."""
    return F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)


def nonzero(c: Column) -> Column:
    """True unless the value is 0.0 or -0.0; NaN and infinities count as non-zero."""
    return c.isNotNull() & (F.isnan(c) | (c != F.lit(0.0)))


def md5_uniform(text: Column) -> Column:
    """A number in [0, 1): the first 8 hex digits of MD5(text) divided by 2^32."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def format_number(c: Column) -> Column:
    """Text for a double: whole values without a decimal point, others as the
    shortest decimal that reads back to the same double."""
    whole = is_finite(c) & (c == F.floor(c)) & (F.abs(c) < F.lit(9.0e18))
    text = c.cast("string")
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), "0+$", "")
    power = F.substring_index(text, "E", -1).try_cast("int")
    spelled = F.when(power < 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)) \
        .when(F.length(digits) <= power + 1, F.concat(sign, F.rpad(digits, power + 1, "0"))) \
        .otherwise(F.concat(sign, F.substr(digits, F.lit(1), power + 1), F.lit("."), F.substr(digits, power + 2)))
    return F.when(whole, positive_zero(c).cast("bigint").cast("string")) \
        .when(F.contains(text, F.lit("E")), spelled).otherwise(text)
