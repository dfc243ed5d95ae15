"""Join targets to their cohorts, the nights that they can be compared with.

A target is a row with an envelope and filter settings. All targets are matched in a single scan of the nights.
Each is indexed by the 100 km grid cells that its search radius overlaps, so a night is only tested against nearby
targets. Callers aggregate the matches immediately, so they are never shuffled or materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.functions import filters
from refrange.functions.grid import cell_index
from refrange.operators.joins import fits_broadcast, shuffle_join_salted

CELL_SIZE_M = 100_000
# A target with a larger radius, or none, is replicated to as many surrogate cells as the largest indexed radius
# covers real ones. Each night is also hashed to one surrogate cell, which avoids skew from a single hot join key.
MAX_INDEXED_RADIUS_KM = 200
MAX_CELLS = (2 * MAX_INDEXED_RADIUS_KM * 1000 // CELL_SIZE_M + 1) ** 2
_FIRST_SURROGATE_ID = 1 << 40


@dataclass(frozen=True)
class Filters:
    """Filter settings that select one target's cohort. The defaults are the recommended values."""

    radius_km: int | None = filters.DEFAULT_RADIUS_KM
    season: bool = True
    detector_make_id: int | None = None
    temperature: bool = False
    wind: bool = False

    def as_switches(self) -> dict[str, int | bool | None]:
        """Return the settings keyed by the filter column names of a request or candidate."""
        return {
            "filter_spatial_km": self.radius_km,
            "filter_date": self.season,
            "filter_detector_make_id": self.detector_make_id,
            "filter_temp": self.temperature,
            "filter_wind": self.wind,
        }


def build_filter_conditions(
    wrap_season: bool, target_col: Callable[[str], Column] = F.col
) -> dict[str, Column]:
    """Build a predicate on nights for each filter. Filters that the target disables evaluate to true.

    ``target_col`` resolves the target's values by name, by default as columns of the joined row. With
    ``wrap_season``, the target must span a single day, and its season window wraps around the year boundary.
    """
    radius_km = target_col("filter_spatial_km")
    make_id = target_col("filter_detector_make_id")
    if wrap_season:
        in_season = filters.within_season_circular(target_col("doy_from"))
    else:
        in_season = filters.within_season_range(
            target_col("doy_from"), target_col("doy_to")
        )
    in_temperature_range = filters.within_temperature(
        target_col("temperature_c_low"), target_col("temperature_c_high")
    )
    in_wind_range = filters.within_wind(
        target_col("wind_speed_mph_low"), target_col("wind_speed_mph_high")
    )
    return {
        "season": filters.optional_filter(target_col("filter_date"), in_season),
        "radius": radius_km.isNull()
        | filters.within_radius(target_col("x_avg"), target_col("y_avg"), radius_km),
        "make": make_id.isNull() | (F.col("detector_make_id") == make_id),
        "temperature": filters.optional_filter(
            target_col("filter_temp"), in_temperature_range
        ),
        "wind": filters.optional_filter(target_col("filter_wind"), in_wind_range),
    }


def matches_filters() -> Column:
    """Return whether a night satisfies every active filter for the envelope it is joined to."""
    return reduce(and_, build_filter_conditions(wrap_season=False).values())


class Cohorts:
    """Matches a table of targets to their cohorts. The ``same`` columns are additional equi-join keys.

    ``only`` restricts which filters are applied. If the targets are too large to broadcast, a salted shuffle join
    is used, which distributes the nights of a skewed cell across all tasks by their ``id``.
    """

    def __init__(
        self,
        targets: DataFrame,
        same: Sequence[str],
        wrap_season: bool = False,
        only: Sequence[str] | None = None,
    ) -> None:
        self._wrap_season = wrap_season
        self._same = list(same)
        self._applied = [
            name
            for name in build_filter_conditions(wrap_season)
            if only is None or name in only
        ]
        self._targets = _explode_to_cells(targets).dropna(subset=[*same, "cell"])
        self._few = fits_broadcast(targets, MAX_CELLS)
        self._scan_filter, self._all_local = self._around_all(targets)

    def match(self, nights: DataFrame) -> DataFrame:
        """Return one row per target and night in its cohort, with the columns of both."""
        return self._join(nights, "inner")

    def narrow(self, nights: DataFrame) -> DataFrame:
        """Prefilter the nights to a superset of all cohorts, without duplicating rows or shuffling."""
        return (
            self._join(nights, "left_semi")
            if self._few and self._all_local
            else nights.filter(self._scan_filter)
        )

    def _join(self, nights: DataFrame, how: str) -> DataFrame:
        cell = _cell_id(
            cell_index("easting", CELL_SIZE_M), cell_index("northing", CELL_SIZE_M)
        )
        if not self._all_local:
            surrogate_cell = (
                F.pmod(F.hash("easting", "northing", "day_of_year"), MAX_CELLS)
                + _FIRST_SURROGATE_ID
            )
            cell = F.explode(F.array(surrogate_cell, cell))
        indexed_nights = nights.filter(self._scan_filter).withColumn("cell", cell)
        conditions = build_filter_conditions(self._wrap_season)
        join_keys = [*self._same, "cell"]
        filter_condition = reduce(
            and_, [conditions[name] for name in self._applied], F.lit(True)
        )
        if self._few:
            key_aliases = {name: f"target_{name}" for name in join_keys}
            keys_match = reduce(
                and_,
                [F.col(name) == F.col(alias) for name, alias in key_aliases.items()],
            )
            targets = self._targets.withColumnsRenamed(key_aliases).hint("broadcast")
            return indexed_nights.join(
                targets, keys_match & filter_condition, how
            ).drop("cell", *key_aliases.values())
        joinable_nights = indexed_nights.dropna(subset=join_keys)
        targets = self._targets.hint("merge")
        return shuffle_join_salted(
            joinable_nights, targets, join_keys, how, where=filter_condition
        ).drop("cell")

    def _around_all(self, targets: DataFrame) -> tuple[Column, bool]:
        """Return a range predicate covering all cohorts, for file skipping, and whether all targets use real cells."""
        radius_m = F.col("filter_spatial_km") * 1000.0
        has_season_bounds = F.col("filter_date")
        first_day = F.col("doy_from") - filters.SEASON_DAYS
        last_day = F.col("doy_to") + filters.SEASON_DAYS
        if self._wrap_season:
            has_season_bounds &= (first_day >= 0) & (last_day <= filters.DAYS_IN_YEAR)
        ranges = {name: (F.col(name), F.col(name)) for name in self._same}
        if "season" in self._applied:
            ranges["day_of_year"] = (F.when(has_season_bounds, first_day), last_day)
        if "radius" in self._applied:
            for axis, centre in (
                ("easting", F.col("x_avg")),
                ("northing", F.col("y_avg")),
            ):
                ranges[axis] = (F.floor(centre - radius_m), F.ceil(centre + radius_m))
        extent_aggs = [
            F.when(F.every(low.isNotNull()), F.struct(F.min(low), F.max(high)))
            for low, high in ranges.values()
        ]
        is_local = (
            F.col("filter_spatial_km")
            .between(0, MAX_INDEXED_RADIUS_KM)
            .eqNullSafe(True)
        )
        all_local, *extents = targets.agg(F.every(is_local), *extent_aggs).first()
        range_filters = [
            F.col(name).between(*bounds)
            for name, bounds in zip(ranges, extents)
            if bounds
        ]
        return reduce(and_, range_filters, F.lit(True)), bool(all_local)


def _cell_id(grid_column: Column, grid_row: Column) -> Column:
    return grid_column * (1 << 16) + grid_row


def _explode_to_cells(targets: DataFrame) -> DataFrame:
    radius_km = F.col("filter_spatial_km")
    radius_m = F.when(radius_km.between(0, MAX_INDEXED_RADIUS_KM), radius_km * 1000)

    def explode_axis(centre: str) -> Column:
        first, last = (
            cell_index(F.col(centre) + radius_m * sign, CELL_SIZE_M) for sign in (-1, 1)
        )
        return F.explode_outer(F.sequence(first, last))

    surrogate_cells = F.sequence(
        F.lit(_FIRST_SURROGATE_ID), F.lit(_FIRST_SURROGATE_ID + MAX_CELLS - 1)
    )
    cells = F.when(radius_m.isNull(), surrogate_cells).otherwise(
        F.array(_cell_id(F.col("cell_column"), F.col("cell_row")))
    )
    exploded = targets.withColumn("cell_column", explode_axis("x_avg")).withColumn(
        "cell_row", explode_axis("y_avg")
    )
    return exploded.withColumn("cell", F.explode(cells)).drop("cell_column", "cell_row")
