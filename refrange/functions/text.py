"""Column expressions for cleaning input text and formatting values as strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r\n"


def tidy(cell: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks; return null if the result is empty."""
    trimmed = F.btrim(cell, F.lit(WHITESPACE_CHARS))
    return F.when(trimmed != "", trimmed)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(conditions[name], name) for name in sorted(conditions)])
    )


def format_magnitude(number: Column) -> Column:
    """Format a double's absolute value as a plain decimal: ``52`` and ``0.0005``, not ``52.0`` or ``5.0E-4``."""
    text = F.abs(number).cast("string")
    # Java zero-pads a double's shortest representation, which never needs more than 325 decimal places.
    decimal_text = F.when(
        text.contains("E"), F.format_string("%.325f", F.abs(number))
    ).otherwise(text)
    return F.rtrim(F.rtrim(decimal_text, F.lit("0")), F.lit("."))


def format_lat_lon(lat: Column, lon: Column) -> Column:
    """Format a position like ``51.5N 2.25W``. Zero is treated as north or east."""
    return F.concat(
        format_magnitude(lat),
        F.when(lat >= 0, "N ").otherwise("S "),
        format_magnitude(lon),
        F.when(lon >= 0, "E").otherwise("W"),
    )


def ordinal(number: Column) -> Column:
    """Format an integer as an ordinal, e.g. ``1st``, ``2nd``, ``3rd``, ``11th`` or ``21st``."""
    last_digit = F.when(~(number % 100).between(11, 13), number % 10)
    suffix = (
        F.when(last_digit == 1, "st")
        .when(last_digit == 2, "nd")
        .when(last_digit == 3, "rd")
        .otherwise("th")
    )
    return F.concat(number.cast("string"), suffix)


def format_yes_no(flag: Column) -> Column:
    return F.when(flag, "Yes").otherwise("No")
