"""Timing of bat activity within a night."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrange.functions.dates import (
    timestamp_in_night,
    pass_hour,
    pass_night,
    seconds_since_noon,
)
from refrange.functions.geodesy import is_near_grid
from refrange.functions.sun import sunset_minutes
from refrange.operators.joins import join_null_safe
from refrange.operators.lookups import with_species
from refrange.sources.workspace import materialize

DETECTOR_KEY = ("import_guid", "detector_identity")


def compute_hourly_profile(passes: DataFrame, taxa: DataFrame) -> DataFrame:
    """Count bats per detector, species and hour, with the mean per surveyed night and each hour's share."""
    hourly_counts = materialize(
        with_species(passes, taxa)
        .groupBy(
            *DETECTOR_KEY,
            "species",
            pass_hour().alias("hour"),
            pass_night().alias("night"),
        )
        .agg(F.sum("number_of_bats").alias("bats"))
    )
    survey_effort = hourly_counts.groupBy(*DETECTOR_KEY).agg(
        F.count_distinct("night").alias("nights_surveyed")
    )
    profile = hourly_counts.groupBy(*DETECTOR_KEY, "species", "hour")
    profile = profile.agg(
        F.sum("bats").alias("bats"), F.count("*").alias("nights_active")
    )
    total_bats = F.sum("bats").over(Window.partitionBy(*DETECTOR_KEY, "species"))
    return join_null_safe(profile, survey_effort, DETECTOR_KEY).withColumns(
        {
            "bats_per_night": F.col("bats") / F.col("nights_surveyed"),
            "share": F.try_divide("bats", total_bats),
        }
    )


def find_first_passes(passes: DataFrame) -> DataFrame:
    """Find the first and last pass per detector, position, taxon and night, and the first's delay after sunset."""
    lat = F.col("lat")
    lon = F.col("lon")
    night = F.col("night")
    timed_passes = passes.filter(is_near_grid(lat, lon)).withColumns(
        {"night": pass_night(), "seconds": seconds_since_noon()}
    )
    activity_spans = timed_passes.groupBy(
        *DETECTOR_KEY, "lat", "lon", "taxa_taxon_list_id", "night"
    ).agg(
        F.min(F.struct("seconds", "id")).alias("first"),
        F.max("seconds").alias("last_seconds"),
        F.sum("number_of_bats").alias("bats"),
    )
    return activity_spans.select(
        F.col("first.id").alias("first_pass_id"),
        *DETECTOR_KEY,
        "taxa_taxon_list_id",
        "night",
        timestamp_in_night(night, F.col("first.seconds")).alias("first_pass"),
        timestamp_in_night(night, F.col("last_seconds")).alias("last_pass"),
        "bats",
        (F.col("first.seconds") / 60 - sunset_minutes(night, lat, lon)).alias(
            "minutes_after_sunset"
        ),
    )
