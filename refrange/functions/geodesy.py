"""Coordinate transformations between WGS84 degrees, Web Mercator and the British National Grid.

Constants come from Ordnance Survey's *A Guide to Coordinate Systems in Great Britain*; the datum shift
is accurate to a few metres. The projection uses the Krueger series, which is accurate to a millimetre.

Each step maps one set of intermediate columns to the next. Keeping the steps separate computes each value once,
whereas a single nested expression would repeat it thousands of times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

TransformStep = Callable[..., Sequence[Column]]


@dataclass(frozen=True)
class Ellipsoid:
    major: float
    minor: float

    @property
    def eccentricity_squared(self) -> float:
        return 1 - (self.minor / self.major) ** 2


WGS84 = Ellipsoid(6_378_137.0, 6_356_752.314245)
AIRY = Ellipsoid(6_377_563.396, 6_356_256.909)

# Helmert transformation from WGS84 to OSGB36: translation in metres, scale in ppm and rotation in arcseconds.
HELMERT_TRANSLATION = (-446.448, 125.157, -542.060)
HELMERT_SCALE_PPM = 20.4894
HELMERT_ROTATION = (-0.1502, -0.2470, -0.8421)

# The grid's true origin in degrees and in metres, and the scale factor on its central meridian.
ORIGIN_LAT, ORIGIN_LON = 49.0, -2.0
ORIGIN_EASTING = 400_000.0
ORIGIN_NORTHING = -100_000.0
MERIDIAN_SCALE = 0.9996012717

# Latitude and longitude bounds within which the grid and its datum shift are valid.
GRID_LATITUDES = (49, 62)
GRID_LONGITUDES = (-10, 4)

_N = (AIRY.major - AIRY.minor) / (AIRY.major + AIRY.minor)
_E = math.sqrt(AIRY.eccentricity_squared)
_RADIUS = MERIDIAN_SCALE * AIRY.major / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_TO_PLANE_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16,
    13 * _N**2 / 48 - 3 * _N**3 / 5,
    61 * _N**3 / 240,
)
_FROM_PLANE_COEFFS = (
    -_N / 2 + 2 * _N**2 / 3 - 37 * _N**3 / 96,
    -(_N**2) / 48 - _N**3 / 15,
    -17 * _N**3 / 480,
)
_FROM_SPHERE_COEFFS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3,
    7 * _N**2 / 3 - 8 * _N**3 / 5,
    56 * _N**3 / 15,
)


def _equator_northing() -> float:
    sin_lat = math.sin(math.radians(ORIGIN_LAT))
    conformal_lat = math.atan(
        math.sinh(math.atanh(sin_lat) - _E * math.atanh(_E * sin_lat))
    )
    arc = conformal_lat + sum(
        coeff * math.sin(2 * j * conformal_lat)
        for j, coeff in enumerate(_TO_PLANE_COEFFS, 1)
    )
    return ORIGIN_NORTHING - _RADIUS * arc


def is_valid_position(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180)


def is_near_grid(lat: Column, lon: Column) -> Column:
    return lat.between(*GRID_LATITUDES) & lon.between(*GRID_LONGITUDES)


def web_mercator(lat: Column, lon: Column) -> Column:
    """Project a position in degrees to Web Mercator; null at the poles, where the projection is undefined."""
    x = F.radians(lon) * WGS84.major
    y = F.log(F.tan(F.radians(lat) / 2 + math.pi / 4)) * WGS84.major
    return F.when(F.abs(lat) < 90, F.struct(x.alias("x"), y.alias("y")))


def mercator_degrees(point: Column) -> tuple[Column, Column]:
    """Convert a Web Mercator point to latitude and longitude.

    Results are rounded to about 0.1 mm so that whole-degree coordinates round-trip exactly.
    """
    lat = F.degrees(F.atan(F.sinh(point["y"] / WGS84.major)))
    lon = F.degrees(point["x"] / WGS84.major)
    return F.rint(lat * 1e9) / 1e9, F.rint(lon * 1e9) / 1e9


def _to_cartesian(ellipsoid: Ellipsoid, lat: Column, lon: Column) -> Sequence[Column]:
    phi = F.radians(lat)
    lam = F.radians(lon)
    e_squared = ellipsoid.eccentricity_squared
    sin_lat = F.sin(phi)
    normal_radius = ellipsoid.major / F.sqrt(1 - sin_lat * sin_lat * e_squared)
    axis_distance = normal_radius * F.cos(phi)
    return (
        axis_distance * F.cos(lam),
        axis_distance * F.sin(lam),
        normal_radius * (1 - e_squared) * sin_lat,
    )


def _shift_datum(sign: int, x: Column, y: Column, z: Column) -> Sequence[Column]:
    dx, dy, dz = (sign * metres for metres in HELMERT_TRANSLATION)
    rx, ry, rz = (
        sign * math.radians(arcseconds / 3600) for arcseconds in HELMERT_ROTATION
    )
    scale = 1 + sign * HELMERT_SCALE_PPM * 1e-6
    return (
        x * scale - y * rz + z * ry + dx,
        x * rz + y * scale - z * rx + dy,
        y * rx - x * ry + z * scale + dz,
    )


def _to_degrees(
    ellipsoid: Ellipsoid, x: Column, y: Column, z: Column
) -> Sequence[Column]:
    """Convert Cartesian coordinates to latitude and longitude using Bowring's closed-form formula."""
    e_squared = ellipsoid.eccentricity_squared
    axis_distance = F.sqrt(x * x + y * y)
    reduced_lat = F.atan2(z * ellipsoid.major, axis_distance * ellipsoid.minor)
    sin_reduced = F.sin(reduced_lat)
    cos_reduced = F.cos(reduced_lat)
    numerator = z + sin_reduced * sin_reduced * sin_reduced * (
        ellipsoid.minor * e_squared / (1 - e_squared)
    )
    denominator = axis_distance - cos_reduced * cos_reduced * cos_reduced * (
        ellipsoid.major * e_squared
    )
    return F.degrees(F.atan2(numerator, denominator)), F.degrees(F.atan2(y, x))


def _to_sphere(lat: Column, lon: Column) -> Sequence[Column]:
    """Return the northward and eastward Transverse Mercator angles on the conformal sphere."""
    sin_lat = F.sin(F.radians(lat))
    lam = F.radians(lon - ORIGIN_LON)
    isometric_lat = F.atanh(sin_lat) - F.atanh(sin_lat * _E) * _E
    return F.atan2(F.sinh(isometric_lat), F.cos(lam)), F.atanh(
        F.sin(lam) / F.cosh(isometric_lat)
    )


def _from_sphere(north: Column, east: Column) -> Sequence[Column]:
    conformal_lat = F.asin(F.sin(north) / F.cosh(east))
    phi = sum(
        (
            F.sin(conformal_lat * (2 * j)) * coeff
            for j, coeff in enumerate(_FROM_SPHERE_COEFFS, 1)
        ),
        conformal_lat,
    )
    return F.degrees(phi), F.degrees(F.atan2(F.sinh(east), F.cos(north))) + ORIGIN_LON


def _add_series(
    terms: Sequence[float], north: Column, east: Column
) -> Sequence[Column]:
    harmonics = [
        (north * (2 * j), east * (2 * j), coeff) for j, coeff in enumerate(terms, 1)
    ]
    return (
        sum(
            (
                F.sin(north_angle) * F.cosh(east_angle) * coeff
                for north_angle, east_angle, coeff in harmonics
            ),
            north,
        ),
        sum(
            (
                F.cos(north_angle) * F.sinh(east_angle) * coeff
                for north_angle, east_angle, coeff in harmonics
            ),
            east,
        ),
    )


def _to_metres(north: Column, east: Column) -> Sequence[Column]:
    return east * _RADIUS + ORIGIN_EASTING, north * _RADIUS + _equator_northing()


def _from_metres(easting: Column, northing: Column) -> Sequence[Column]:
    return (northing - _equator_northing()) / _RADIUS, (
        easting - ORIGIN_EASTING
    ) / _RADIUS


# OSGB36 latitude and longitude to easting and northing.
PROJECTION_STEPS: tuple[TransformStep, ...] = (
    _to_sphere,
    partial(_add_series, _TO_PLANE_COEFFS),
    _to_metres,
)
# WGS84 latitude and longitude to easting and northing.
DEGREES_TO_GRID: tuple[TransformStep, ...] = (
    partial(_to_cartesian, WGS84),
    partial(_shift_datum, 1),
    partial(_to_degrees, AIRY),
    *PROJECTION_STEPS,
)
# Easting and northing to WGS84 latitude and longitude.
GRID_TO_DEGREES: tuple[TransformStep, ...] = (
    _from_metres,
    partial(_add_series, _FROM_PLANE_COEFFS),
    _from_sphere,
    partial(_to_cartesian, AIRY),
    partial(_shift_datum, -1),
    partial(_to_degrees, WGS84),
)
