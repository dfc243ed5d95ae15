"""Column expressions for British National Grid squares and references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRID_SYSTEM = "OSGB"
DEGREES_SYSTEM = "4326"
GRID_WIDTH_M, GRID_HEIGHT_M = 700_000, 1_300_000
# Letters for a 5x5 block of squares, in row-major order from the north-west corner. A reference's first letter
# identifies a 500 km square (the grid origin is at the corner of S); the second identifies a 100 km square.
GRID_LETTERS = "ABCDEFGHJKLMNOPQRSTUVWXYZ"


def has_position() -> Column:
    return F.expr("easting IS NOT NULL AND northing IS NOT NULL")


def is_on_grid() -> Column:
    """Return whether a row's position is within the lettered grid bounds; false if the position is missing."""
    in_bounds = F.col("easting").between(0, GRID_WIDTH_M - 1) & F.col(
        "northing"
    ).between(0, GRID_HEIGHT_M - 1)
    return has_position() & in_bounds


def cell_index(coordinate: Column | str, cell_size: int) -> Column:
    """Return the index, along one axis, of the cell containing a coordinate. Both arguments are in metres."""
    return F.floor(
        (F.col(coordinate) if isinstance(coordinate, str) else coordinate) / cell_size
    )


def cell_centre(coordinate: Column | str, cell_size: int) -> Column:
    return cell_index(coordinate, cell_size) * cell_size + cell_size // 2


def square_reference(digits: int) -> Column:
    """Return a row's grid reference with ``digits`` digits per axis, or null if it is outside the grid.

    With 0, 1 and 5 digits, easting 651410 and northing 313177 give ``TG``, ``TG51`` and ``TG5141013177``.
    """

    def get_letter(cell_size: int, origin_column: int, origin_row: int) -> Column:
        column = origin_column + cell_index("easting", cell_size) % 5
        row = origin_row - cell_index("northing", cell_size) % 5
        return F.substring(F.lit(GRID_LETTERS), (row * 5 + column + 1).cast("int"), 1)

    offsets = [
        F.lpad((F.col(axis) % 100_000).cast("string"), 5, "0")
        for axis in ("easting", "northing")
    ]
    digit_groups = [F.substring(offset, 1, digits) for offset in offsets if digits]
    return F.when(
        is_on_grid(),
        F.concat(get_letter(500_000, 2, 3), get_letter(100_000, 0, 4), *digit_groups),
    )


def sample_grid_ref() -> Column:
    """Return a night's entered grid reference without spaces, or else a 1 m reference derived from its position."""
    entered_ref = F.replace(F.col("entered_sref"), F.lit(" "))
    return F.when(F.col("entered_sref_system") == GRID_SYSTEM, entered_ref).otherwise(
        square_reference(5)
    )


def is_grid_reference(text: Column) -> Column:
    """Return whether a string matches the grid reference format. Expects upper case with no spaces."""
    return text.rlike(r"^[A-HJ-Z]{2}([0-9]{2}){0,5}\z")


def reference_centre(grid_ref: Column) -> tuple[Column, Column]:
    """Parse a well-formed grid reference into the easting and northing of its square's centre, rounded down."""
    major, minor = (
        F.instr(F.lit(GRID_LETTERS), F.substring(grid_ref, pos, 1)) - 1
        for pos in (1, 2)
    )
    digits = (F.length(grid_ref) / 2 - 1).cast("int")

    def parse_offset(start: Column) -> Column:
        # Append a 5 to get the centre of the square; rpad truncates it for 1 m squares.
        return F.rpad(
            F.concat(F.substring(grid_ref, start, digits), F.lit("5")), 5, "0"
        ).try_cast("int")

    easting = (major % 5 - 2) * 500_000 + minor % 5 * 100_000 + parse_offset(F.lit(3))
    northing = (
        (3 - F.floor(major / 5)) * 500_000
        + (4 - F.floor(minor / 5)) * 100_000
        + parse_offset(digits + 3)
    )
    return easting.cast("int"), northing.cast("int")
