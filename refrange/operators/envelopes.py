"""Envelopes: the day-of-year range, centroid, weather ranges and taxa of a group of nights.

A reference range is built around the envelope of the nights being scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.functions.filters import is_supplied
from refrange.functions.grid import sample_grid_ref

# The columns that identify a sample; see ``with_sample_key``.
SAMPLE_KEY = ("grid_ref", "date_start", "sample_location")


def with_sample_key(nights: DataFrame) -> DataFrame:
    """Add the sample key columns. A sample is one location on one night, regardless of import."""
    return nights.withColumns(
        {"grid_ref": sample_grid_ref(), "sample_location": sample_location()}
    )


def sample_location() -> Column:
    return F.coalesce("location_name", F.lit(""))


def has_single_pass_definition() -> Column:
    """Aggregate check that a group has one pass definition, as counts are not comparable across definitions."""
    return F.min("pass_definition_id") == F.max("pass_definition_id")


def compute_envelopes(
    nights: DataFrame, *key_cols: str, day: Column | None = None
) -> DataFrame:
    """Compute one envelope per ``key_cols`` group, skipping null keys. Generated and duplicate rows are included.

    The season is the range of ``day``, which defaults to the day of year of each night's date.
    """
    day = F.dayofyear("date_start") if day is None else day
    return (
        nights.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.min(day).alias("doy_from"),
            F.max(day).alias("doy_to"),
            F.avg("easting").alias("x_avg"),
            F.avg("northing").alias("y_avg"),
            F.min("temperature_c").alias("temperature_c_low"),
            F.max("temperature_c").alias("temperature_c_high"),
            F.min("wind_speed_mph").alias("wind_speed_mph_low"),
            F.max("wind_speed_mph").alias("wind_speed_mph_high"),
            F.sort_array(
                F.collect_set(F.when(is_supplied(), F.col("external_key")))
            ).alias("taxon_keys"),
            F.sort_array(F.collect_set("pass_definition_id")).alias(
                "pass_definition_ids"
            ),
            has_single_pass_definition().alias("analysable"),
        )
    )


def point_envelope() -> list[Column]:
    """Return the envelope columns for a row with a single date, position, temperature and wind speed."""
    day = F.dayofyear("date_start")
    return [
        day.alias("doy_from"),
        day.alias("doy_to"),
        F.col("easting").cast("double").alias("x_avg"),
        F.col("northing").cast("double").alias("y_avg"),
        F.col("temperature_c").alias("temperature_c_low"),
        F.col("temperature_c").alias("temperature_c_high"),
        F.col("wind_speed_mph").alias("wind_speed_mph_low"),
        F.col("wind_speed_mph").alias("wind_speed_mph_high"),
    ]
