"""Compact hash keys that replace wide composite keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from refrange.schemas import NIGHTS, SETUP, STRING

# Defaults substituted for nulls when matching rows to the same detector and night.
CONTEXT_DEFAULTS = {
    "detector_height_m": "0",
    "roost_species": "''",
    "linear_feature_adjacent_id": "-1",
    "linear_feature_25m_id": "-1",
    "anthropogenic_feature_adjacent_id": "-1",
    "anthropogenic_feature_25m_id": "-1",
    "temperature_c": "-100",
    "rainfall_id": "-1",
    "wind_speed_mph": "-1",
    "notes": "''",
}
FINGERPRINT_BYTES = 16


def fingerprint(*expressions: str) -> Column:
    """Return a null-safe 16-byte hash of the SQL expressions, where null matches only null.

    Shuffling and sorting on this hash is several times cheaper than on twenty columns and free text.
    A single 64-bit hash would collide within a few billion rows; with two, the probability of any collision
    among a trillion rows is about one in 10^15.
    """
    values = ", ".join(expressions)
    # xxhash64 skips nulls, so prefix the second hash's input with null flags. This also seeds it differently.
    null_flags = ", ".join(f"isnull({expression})" for expression in expressions)
    hash_exprs = [
        f"lpad(hex(xxhash64({hash_args})), 16, '0')"
        for hash_args in (values, f"{null_flags}, {values}")
    ]
    return F.expr(f"unhex(concat({', '.join(hash_exprs)}))")


def null_text_as_empty(column_names: Iterable[str]) -> list[str]:
    """Return SQL expressions for the given ``NIGHTS`` columns, coalescing null strings to empty strings."""
    return [
        f"coalesce({name}, '')" if NIGHTS[name].dataType == STRING else name
        for name in column_names
    ]


def has_context() -> Column:
    return F.expr(
        "easting IS NOT NULL AND northing IS NOT NULL AND import_guid IS NOT NULL"
    )


def context_key() -> Column:
    """Return a hash key for a row's detector, night and import; null if the position or import is missing."""
    key_exprs = [
        (
            f"coalesce({name}, {CONTEXT_DEFAULTS[name]})"
            if name in CONTEXT_DEFAULTS
            else name
        )
        for name in (
            *SETUP,
            "easting",
            "northing",
            "date_start",
            "notes",
            "import_guid",
        )
    ]
    return F.when(has_context(), fingerprint(*key_exprs))
