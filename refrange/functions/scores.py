"""Percentiles and activity bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity band labels for reports and for manually entered records, and the lower bounds of the top four bands.
REPORT_BANDS = ("low", "low/medium", "medium", "medium/high", "high")
MANUAL_BANDS = ("low", "low/moderate", "moderate", "moderate/high", "high")
BAND_PERCENTILES = (20, 40, 60, 80)
# Minimum number of nights for a reference range to be considered reliable.
MIN_RELIABLE_RANGE_SIZE = 1000


def whole_percentile(fraction: Column) -> Column:
    """Convert a fraction to an integer percentile, rounding half to even."""
    return F.rint(fraction * 100).cast("int")


def report_band(fraction: Column) -> Column:
    """Return the activity band for an unrounded fraction: 0.196 is ``low``."""
    return _assign_band(
        fraction, [percentile / 100 for percentile in BAND_PERCENTILES], REPORT_BANDS
    )


def manual_band(percentile: Column) -> Column:
    """The band of a rounded percentile: 0.196 becomes 20, which is ``low/moderate``."""
    return _assign_band(percentile, BAND_PERCENTILES, MANUAL_BANDS)


def report_scores(fraction: Column) -> dict[str, Column]:
    return {
        "percentile": whole_percentile(fraction),
        "activity_level": report_band(fraction),
    }


def ranks_below(total: Column, other: Column) -> Column:
    """Return whether one nightly total is strictly less than another. Null (not yet computed) totals rank highest."""
    return total.isNotNull() & (other.isNull() | (total < other))


def _assign_band(
    value: Column, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    band = F.when(value >= thresholds[-1], labels[-1])
    for upper_bound, label in zip(thresholds, labels):
        band = band.when(value < upper_bound, label)
    return band
