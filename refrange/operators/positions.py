"""Georeferencing: entered spatial references, national grid coordinates and 10 km squares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.functions import geodesy, grid
from refrange.functions.text import format_lat_lon, tidy
from refrange.operators.numbering import get_max_id, with_new_ids

SQUARE_SIZE_M = 10_000
# Half a metre plus a 1 mm tolerance, since points are stored at millimetre precision.
_HALF_METRE = 0.501

_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
# Degrees written with compass letters (51.5N 2.25W) or with signs (51.5, -2.25).
_COMPASS_DEGREES = rf"^{_NUMBER} *([NS]) *{_NUMBER} *([EW])\z"
_SIGNED_DEGREES = rf"^-?{_NUMBER} *, *-?{_NUMBER}\z"


def apply_conversion_steps(
    df: DataFrame,
    steps: Sequence[geodesy.TransformStep],
    inputs: Sequence[Column],
    *output_cols: str,
) -> DataFrame:
    """Apply conversion ``steps`` to ``inputs``, one projection per step, and add the results as ``output_cols``."""
    original_cols, values = df.columns, inputs
    for step in steps:
        temp_cols = [f"stage_value_{i}" for i in range(len(values))]
        df = df.withColumns(dict(zip(temp_cols, values)))
        values = step(*map(F.col, temp_cols))
    # A downstream filter on the results would be pushed down through the projections and expand into one huge
    # expression. A generator prevents this, as Spark cannot push down predicates on its output.
    results = F.inline(
        F.array(
            F.struct(*[value.alias(name) for name, value in zip(output_cols, values)])
        )
    )
    return df.select(*original_cols, results)


def project_to_grid(df: DataFrame, lat: Column, lon: Column) -> DataFrame:
    """Add ``grid_easting`` and ``grid_northing`` in whole metres; null for positions far from the grid."""
    near_grid = geodesy.is_near_grid(lat, lon)
    steps = (*geodesy.DEGREES_TO_GRID, _round_to_metres)
    return apply_conversion_steps(
        df,
        steps,
        (F.when(near_grid, lat), F.when(near_grid, lon)),
        "grid_easting",
        "grid_northing",
    )


def _round_to_metres(*metres: Column) -> list[Column]:
    """Round half down to the nearest metre, so that the centre of a one-metre square stays in that square."""
    return [F.ceil(value - _HALF_METRE).cast("int") for value in metres]


def locate_passes(passes: DataFrame) -> DataFrame:
    """Add the spatial reference text, its system and the Web Mercator point for each row's ``lat`` and ``lon``."""
    lat, lon = F.col("lat"), F.col("lon")
    return passes.withColumns(
        {
            "entered_sref": format_lat_lon(lat, lon),
            "entered_sref_system": F.lit(grid.DEGREES_SYSTEM),
            "geom": geodesy.web_mercator(lat, lon),
        }
    )


def georeference(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``easting``, ``northing`` and ``geom`` from the entered spatial reference of prepared lines.

    The status is ``located``, ``missing``, ``unreadable``, or ``off_grid`` for lat/lon far from Britain, which
    has a ``geom`` but no grid position. A grid reference resolves to the exact centre of its square.
    """
    lat = F.col("typed_lat")
    lon = F.col("typed_lon")
    on_grid = F.col("on_grid")
    parsed = _parse_degrees(_parse_grid_reference(lines)).withColumn(
        "on_grid", grid.is_on_grid()
    )
    grid_coords = [F.when(on_grid, F.col(axis)) for axis in ("easting", "northing")]
    converted = apply_conversion_steps(
        project_to_grid(parsed, lat, lon),
        geodesy.GRID_TO_DEGREES,
        grid_coords,
        "square_lat",
        "square_lon",
    )

    is_valid_lat_lon = geodesy.is_valid_position(lat, lon)
    status = (
        F.when(F.isnull("entered_sref") | F.isnull("entered_sref_system"), "missing")
        .when(on_grid | F.isnotnull("grid_easting"), "located")
        .when(is_valid_lat_lon, "off_grid")
        .otherwise("unreadable")
    )
    point = geodesy.web_mercator(
        F.coalesce("square_lat", lat), F.coalesce("square_lon", lon)
    )
    return converted.select(
        *lines.columns,
        status.alias("status"),
        F.coalesce(grid_coords[0], "grid_easting").alias("easting"),
        F.coalesce(grid_coords[1], "grid_northing").alias("northing"),
        F.when(on_grid | is_valid_lat_lon, point).alias("geom"),
    )


def _parse_grid_reference(lines: DataFrame) -> DataFrame:
    """Parse an entered grid reference into ``easting`` and ``northing``, which may lie outside the grid."""
    sref = F.upper(F.replace(F.col("entered_sref"), F.lit(" ")))
    is_parsable = (
        F.col("entered_sref_system") == grid.GRID_SYSTEM
    ) & grid.is_grid_reference(sref)
    easting, northing = grid.reference_centre(F.col("square"))
    return lines.withColumn("square", F.when(is_parsable, sref)).withColumns(
        {"easting": easting, "northing": northing}
    )


def _parse_degrees(lines: DataFrame) -> DataFrame:
    """Parse entered degrees into ``typed_lat`` and ``typed_lon``, converting compass notation to signed first."""
    sref = F.when(
        F.col("entered_sref_system") == grid.DEGREES_SYSTEM, F.upper("entered_sref")
    )
    compass_as_signed = F.translate(
        F.regexp_replace(sref, _COMPASS_DEGREES, "$2$1,$4$3"), "NESW", "++--"
    )
    signed = F.when(sref.rlike(_SIGNED_DEGREES), sref).when(
        sref.rlike(_COMPASS_DEGREES), compass_as_signed
    )
    lat, lon = (
        F.substring_index("degrees", ",", side).try_cast("double") for side in (1, -1)
    )
    return lines.withColumn("degrees", signed).withColumns(
        {"typed_lat": lat, "typed_lon": lon}
    )


def is_missing_point() -> Column:
    return F.isnull("geom.x") | F.isnull("geom.y")


def georeference_nights(nights: DataFrame) -> DataFrame:
    """Fill in missing positions of submitted nights, adding ``status`` where the entered reference was used.

    If ``geom`` is incomplete, it and the coordinates are derived from the entered reference, or set to null if that
    cannot be located. Otherwise ``geom`` is kept, and both coordinates are projected from it if either is missing.
    """
    missing_geom = nights.filter(is_missing_point()).select(
        F.struct("*").alias("night"), *_normalize_reference()
    )
    position_cols = {
        name: F.when(grid.has_position(), F.col(name))
        for name in ("geom", "easting", "northing")
    }
    columns = [
        position_cols.get(name, F.col("night")[name]).alias(name)
        for name in nights.columns
    ]
    projected = _with_projection(
        nights.filter(~is_missing_point()), ~grid.has_position()
    ).select(*nights.columns)
    return (
        georeference(missing_geom)
        .select(*columns, "status")
        .unionByName(projected, allowMissingColumns=True)
    )


def _normalize_reference() -> list[Column]:
    system = F.upper(tidy("entered_sref_system"))
    return [
        tidy("entered_sref").alias("entered_sref"),
        system.alias("entered_sref_system"),
    ]


def _with_projection(nights: DataFrame, condition: Column) -> DataFrame:
    """Set ``easting`` and ``northing`` from ``geom`` for rows that satisfy ``condition``."""
    lat, lon = geodesy.mercator_degrees(F.when(condition, F.col("geom")))
    with_lat_lon = nights.withColumns({"geom_lat": lat, "geom_lon": lon})
    return project_to_grid(
        with_lat_lon, F.col("geom_lat"), F.col("geom_lon")
    ).withColumns(
        {
            axis: F.when(condition, F.col(f"grid_{axis}")).otherwise(F.col(axis))
            for axis in ("easting", "northing")
        }
    )


def recover_positions(nights: DataFrame) -> DataFrame:
    """Georeference only the nights with an incomplete ``geom``, preserving any existing coordinate pair."""
    existing_coords = F.when(grid.has_position(), F.struct("easting", "northing"))
    missing_geom = nights.filter(is_missing_point()).select(
        "id", *_normalize_reference(), existing_coords.alias("given")
    )
    coordinates = {
        axis: F.coalesce(f"given.{axis}", axis) for axis in ("easting", "northing")
    }
    return georeference(missing_geom).withColumns(coordinates).drop("given")


def backfill_nights(nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """Backfill nights of known taxa that are missing a coordinate or taxon key, and flag them as ``refilled``.

    These rows get their taxon's current key. If either coordinate is missing, both are projected from ``geom``.
    """
    taxon_keys = taxa.selectExpr(
        "id AS taxa_taxon_list_id", "external_key AS taxon_key", "true AS known_taxon"
    )
    is_incomplete = ~grid.has_position() | F.isnull("external_key")
    flagged = nights.join(taxon_keys, "taxa_taxon_list_id", "left").withColumn(
        "refilled", F.isnotnull("known_taxon") & is_incomplete
    )
    external_key = F.when(F.col("refilled"), F.col("taxon_key")).otherwise(
        F.col("external_key")
    )
    backfilled = _with_projection(
        flagged, F.col("refilled") & ~grid.has_position()
    ).withColumn("external_key", external_key)
    return backfilled.select(*nights.columns, "refilled")


def with_map_square(
    nights: DataFrame, squares: DataFrame, id_col: str = "map_sq_10km_id"
) -> DataFrame:
    """Add the centre ``x`` and ``y`` of each row's 10 km square, and the square's minimum id in ``squares``."""
    square_ids = (
        squares.filter(F.col("size") == SQUARE_SIZE_M)
        .groupBy("x", "y")
        .agg(F.min("id").alias(id_col))
    )
    return (
        nights.drop(id_col)
        .withColumns(_square_centre())
        .join(square_ids, ["x", "y"], "left")
    )


def find_missing_squares(nights: DataFrame, squares: DataFrame) -> DataFrame:
    """Return the distinct 10 km squares that contain located nights but are not in ``squares``, with new ids."""
    required = (
        nights.filter(grid.has_position())
        .withColumns(_square_centre())
        .select("x", "y")
        .distinct()
    )
    missing = required.withColumn("size", F.lit(SQUARE_SIZE_M)).join(
        squares, ["x", "y", "size"], "left_anti"
    )
    return with_new_ids(
        missing, ["x", "y"], above=get_max_id(squares.select("id"))
    ).select(*squares.columns)


def _square_centre() -> dict[str, Column]:
    axes = {"x": "easting", "y": "northing"}
    return {
        name: grid.cell_centre(axis, SQUARE_SIZE_M).try_cast("int")
        for name, axis in axes.items()
    }
