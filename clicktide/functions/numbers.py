"""Strict string-to-integer parsers that return null for input Spark's built-in casts would trim or truncate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, substring, when

_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign as ``data_type``. Return null for other input or on overflow."""
    # Padding is the only invalid input the cast accepts, so checking the first and last characters avoids a regex.
    is_unpadded = substring(text, 1, 1).between("+", "9") & substring(
        text, -1, 1
    ).between("0", "9")
    return when(is_unpadded, text.try_cast(data_type))


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number, such as ``20``, ``18.0`` or ``1e2``, as a 32-bit integer. Return null otherwise."""
    double_value = text.try_cast("double")
    int_value = double_value.try_cast("int")
    # Also compare significant digits to catch fractional parts too small for double precision.
    is_exact = (int_value == double_value) & (
        _significant_digits(text) == _significant_digits(int_value.cast("string"))
    )
    return coalesce(
        parse_integer(text, "int"),
        when(text.rlike(_DECIMAL_PATTERN) & is_exact, int_value),
    )


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|[-+.]", ""), lit("0"))
