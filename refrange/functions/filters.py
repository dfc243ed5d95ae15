"""Predicates that select the nights in a reference range.

Each accepts literals or columns, so it works as a filter for one target or as a join condition for many.
With literals, all range predicates are pushed down to the Parquet scan. A null on either side never matches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RADIUS_KM = 100
SEASON_DAYS = 30
TEMPERATURE_MARGIN_C = 2
WIND_MARGIN_MPH = 2
DAYS_IN_YEAR = 365


def is_supplied() -> Column:
    """Match user-supplied rows, excluding those generated for parent taxa."""
    return ~F.col("autogenerated")


def within_radius(
    x: Column | float, y: Column | float, radius_km: Column | float = DEFAULT_RADIUS_KM
) -> Column:
    """Match rows whose planar distance from a grid position is strictly less than ``radius_km``."""
    x, y, radius_m = (
        F.lit(x).cast("double"),
        F.lit(y).cast("double"),
        F.lit(radius_km) * 1000.0,
    )
    dx = F.col("easting") - x
    dy = F.col("northing") - y
    # Use an integer bounding box so it can be checked against the Parquet column statistics.
    in_easting_range, in_northing_range = (
        F.col(axis).between(F.floor(centre - radius_m), F.ceil(centre + radius_m))
        for axis, centre in (("easting", x), ("northing", y))
    )
    return (
        in_easting_range & in_northing_range & (dx * dx + dy * dy < radius_m * radius_m)
    )


def within_season_range(
    first_day: Column | int, last_day: Column | int, margin: int = SEASON_DAYS
) -> Column:
    """Match rows within ``margin`` days of a day-of-year range, in any year. Does not wrap at the year boundary."""
    return F.col("day_of_year").between(
        F.lit(first_day) - margin, F.lit(last_day) + margin
    )


def within_season_circular(day: Column | int, margin: int = SEASON_DAYS) -> Column:
    """Match rows within ``margin`` days of a day of year, wrapping at the year boundary."""
    day = F.lit(day)
    row_day = F.col("day_of_year")
    wrap_offset = DAYS_IN_YEAR - margin
    in_previous_year = (day < margin) & (row_day >= day + wrap_offset)
    in_next_year = (day > wrap_offset) & (row_day <= day - wrap_offset)
    return within_season_range(day, day, margin) | in_previous_year | in_next_year


def within_temperature(
    low: Column | float, high: Column | float, margin: int = TEMPERATURE_MARGIN_C
) -> Column:
    return F.col("temperature_c").between(F.lit(low) - margin, F.lit(high) + margin)


def within_wind(
    low: Column | int, high: Column | int, margin: int = WIND_MARGIN_MPH
) -> Column:
    return F.col("wind_speed_mph").between(
        F.lit(low).cast("long") - margin, F.lit(high).cast("long") + margin
    )


def in_scope(
    uploader_id: int | None = None, square_ids: Iterable[int] | None = None
) -> Column:
    """Match rows from the given uploader in any of the given 10 km squares. Both filters are optional."""
    uploader_filter = (
        F.lit(True) if uploader_id is None else F.col("created_by_id") == uploader_id
    )
    return (
        uploader_filter
        if square_ids is None
        else uploader_filter & F.col("map_sq_10km_id").isin(*square_ids)
    )


def optional_filter(enabled: Column, condition: Column) -> Column:
    """Return ``condition`` where ``enabled`` is true, and true where it is false or null."""
    return ~F.coalesce(enabled, F.lit(False)) | condition
