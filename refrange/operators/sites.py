"""Cluster detector positions into sites and compute national survey coverage."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.functions.filters import DEFAULT_RADIUS_KM, within_radius
from refrange.functions.grid import cell_index, has_position
from refrange.functions.scores import MIN_RELIABLE_RANGE_SIZE
from refrange.operators.components import with_component
from refrange.operators.joins import (
    broadcast_if_small,
    join_salted,
    repartition_for_fan_out,
)
from refrange.operators.positions import SQUARE_SIZE_M
from refrange.operators.ranking import TAXON_RANGE_KEY
from refrange.sources.workspace import materialize

SITE_LINK_M = 250
# Cell ids are column-major, with this many ids reserved for each grid column.
_CELL_COLUMN_STRIDE = 1 << 32


def cluster_positions(nights: DataFrame, link_m: int = SITE_LINK_M) -> DataFrame:
    """Group the distinct positions of ``nights`` into sites by single-linkage clustering within ``link_m`` metres.

    Positions are bucketed into grid cells small enough that any two in the same cell are linked. This reduces the
    problem to finding linked neighbouring cells and the connected components of that much smaller graph.
    """
    cell_size = math.isqrt(link_m**2 // 2) + 1
    positions = nights.filter(has_position()).groupBy("easting", "northing")
    positions = positions.agg(
        F.min("id").alias("first_id"), F.count("*").alias("nights")
    )
    positions = materialize(
        positions.withColumn("cell", _cell_id("easting", "northing", cell_size))
    )
    members = materialize(
        with_component(
            positions, "cell", _find_linked_cells(positions, cell_size, link_m)
        )
    )
    sites = members.groupBy("component").agg(
        F.min("first_id").alias("site_id"), F.count("*").alias("site_positions")
    )
    return join_salted(members, sites, ["component"], spread_by="first_id").select(
        "easting", "northing", "site_id", "site_positions", "nights"
    )


def _find_linked_cells(positions: DataFrame, cell_size: int, link_m: int) -> DataFrame:
    """Find pairs of cells whose closest positions are within ``link_m`` of each other.

    For two neighbouring cells, only the outermost position on each one-metre grid line can be the closest. At
    most ``cell_size`` positions per cell are therefore compared, regardless of density.
    """
    steps = range(1, (link_m - 1) // cell_size + 2)
    east_offsets = [
        east * _CELL_COLUMN_STRIDE + north
        for east in steps
        for north in range(-steps[-1], steps[-1] + 1)
    ]

    def find_edges(axis: str, cross_axis: str, offsets: list[int]) -> DataFrame:
        line_bounds = positions.groupBy("cell", F.col(cross_axis).alias("line"))
        line_bounds = line_bounds.agg(
            F.min(axis).alias("rear"), F.max(axis).alias("front")
        )
        candidates = line_bounds.withColumn("offset", F.explode(F.lit(offsets)))
        candidates = candidates.selectExpr(
            "cell", "line", "front", "cell + offset AS neighbour"
        )
        neighbours = line_bounds.selectExpr(
            "cell AS neighbour", "line AS facing_line", "rear"
        )
        axis_delta = F.col("rear") - F.col("front")
        cross_delta = F.col("facing_line") - F.col("line")
        is_linked = axis_delta * axis_delta + cross_delta * cross_delta <= link_m**2
        return (
            candidates.join(neighbours, "neighbour")
            .filter(is_linked)
            .select("cell", "neighbour")
        )

    return find_edges("easting", "northing", east_offsets).union(
        find_edges("northing", "easting", list(steps))
    )


def compute_coverage(
    squares: DataFrame,
    nights: DataFrame,
    radius_km: int = DEFAULT_RADIUS_KM,
    min_nights: int = MIN_RELIABLE_RANGE_SIZE,
) -> DataFrame:
    """Count the nights and taxa within ``radius_km`` of each 10 km square's centre, per pass definition.

    ``well_covered_taxa`` counts the taxa with at least ``min_nights`` nights.

    Nights are pre-aggregated by position and by 10 km cell. Cells fully inside the radius contribute their totals,
    so individual positions are tested only in boundary cells.
    """
    valid_nights = nights.filter(has_position() & F.isnotnull("external_key"))
    positions = valid_nights.groupBy("easting", "northing", *TAXON_RANGE_KEY).agg(
        F.count("*").alias("nights")
    )
    positions = positions.withColumn(
        "cell", _cell_id("easting", "northing", SQUARE_SIZE_M)
    )
    cells = positions.groupBy("cell", *TAXON_RANGE_KEY).agg(
        F.sum("nights").alias("nights")
    )
    positions = repartition_for_fan_out(positions, *TAXON_RANGE_KEY, "easting")
    cells = repartition_for_fan_out(cells, *TAXON_RANGE_KEY)

    cells_in_radius = _find_cells_in_radius(
        squares.filter(F.col("size") == SQUARE_SIZE_M), radius_km * 1000
    )
    max_cells = (2 * radius_km * 1000 // SQUARE_SIZE_M + 2) ** 2
    interior_cells, boundary_cells = (
        broadcast_if_small(cells_in_radius.filter(condition), squares, max_cells)
        for condition in ("covered", "NOT covered")
    )
    boundary_positions = positions.join(boundary_cells, "cell").filter(
        within_radius(F.col("x"), F.col("y"), radius_km)
    )
    count_cols = ["square_id", *TAXON_RANGE_KEY, "nights"]
    return (
        cells.join(interior_cells, "cell")
        .select(*count_cols)
        .union(boundary_positions.select(*count_cols))
        .groupBy("square_id", *TAXON_RANGE_KEY)
        .agg(F.sum("nights").alias("taxon_nights"))
        .groupBy("square_id", "pass_definition_id")
        .agg(
            F.sum("taxon_nights").alias("nights"),
            F.count("*").alias("taxa"),
            F.count_if(F.col("taxon_nights") >= min_nights).alias("well_covered_taxa"),
        )
    )


def _find_cells_in_radius(squares: DataFrame, radius_m: int) -> DataFrame:
    """Find the 10 km cells within ``radius_m`` of each square's centre, flagging those fully inside as ``covered``."""
    half_width = (SQUARE_SIZE_M - 1) / 2
    axis_distances = []
    for axis in ("x", "y"):
        centre = F.col(axis).cast("long")
        first_cell, last_cell = (
            cell_index(centre + sign * radius_m, SQUARE_SIZE_M) for sign in (-1, 1)
        )
        squares = squares.withColumn(
            f"cell_{axis}", F.explode(F.sequence(first_cell, last_cell))
        )
        axis_distances.append(
            F.abs(F.col(f"cell_{axis}") * SQUARE_SIZE_M + half_width - centre)
        )

    def is_in_radius(dx: Column, dy: Column) -> Column:
        return dx * dx + dy * dy < radius_m**2

    return squares.filter(
        is_in_radius(
            *[
                F.greatest(distance - half_width, F.lit(0))
                for distance in axis_distances
            ]
        )
    ).select(
        F.col("id").alias("square_id"),
        "x",
        "y",
        (F.col("cell_x") * _CELL_COLUMN_STRIDE + F.col("cell_y")).alias("cell"),
        is_in_radius(*[distance + half_width for distance in axis_distances]).alias(
            "covered"
        ),
    )


def _cell_id(x: str, y: str, cell_size: int) -> Column:
    return cell_index(x, cell_size) * _CELL_COLUMN_STRIDE + cell_index(y, cell_size)
