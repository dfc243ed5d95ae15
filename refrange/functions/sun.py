"""Sunset and sunrise times from the Astronomical Almanac's low-precision solar formulae, accurate to a minute."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(2000, 1, 1)
# In degrees: Earth's axial tilt, and the altitude of the sun's centre when its upper edge is on the horizon.
OBLIQUITY = 23.439
HORIZON = -0.833


def sunset_minutes(night: Column, lat: Column, lon: Column) -> Column:
    """Return the minutes from 12:00 UTC on the date ``night`` to sunset."""
    solar_noon, half_day = _solar_noon_and_half_day(
        F.datediff(night, F.lit(EPOCH)) + 0.25, lat, lon
    )
    return solar_noon + half_day


def sunrise_minutes(night: Column, lat: Column, lon: Column) -> Column:
    """Return the minutes from 12:00 UTC on the date ``night`` to sunrise the next morning."""
    solar_noon, half_day = _solar_noon_and_half_day(
        F.datediff(night, F.lit(EPOCH)) + 0.75, lat, lon
    )
    return solar_noon - half_day + 24 * 60


def _solar_noon_and_half_day(
    days_since_epoch: Column, lat: Column, lon: Column
) -> tuple[Column, Column]:
    """Return the offset of solar noon from 12:00 UTC and the time from solar noon to sunset, both in minutes."""
    mean_anomaly = F.radians(days_since_epoch * 0.9856003 + 357.528)
    equation_of_centre = F.sin(mean_anomaly) * 1.915 + F.sin(mean_anomaly * 2) * 0.020
    ecliptic_lon = F.radians(
        days_since_epoch * 0.9856474 + 280.460 + equation_of_centre
    )
    equation_of_time = (
        F.sin(ecliptic_lon * 2) * 2.466
        - F.sin(ecliptic_lon * 4) * 0.053
        - equation_of_centre
    )
    declination = F.asin(F.sin(ecliptic_lon) * math.sin(math.radians(OBLIQUITY)))
    phi = F.radians(lat)
    cos_hour_angle = (
        math.sin(math.radians(HORIZON)) - F.sin(phi) * F.sin(declination)
    ) / (F.cos(phi) * F.cos(declination))
    return (lon + equation_of_time) * -4, F.degrees(F.acos(cos_hour_angle)) * 4
