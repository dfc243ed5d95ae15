"""Activity patterns by time of night, location and taxon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refrange.functions.filters import is_supplied
from refrange.operators.sites import cluster_positions
from refrange.operators.taxonomy import compute_yearly_totals
from refrange.operators.timing import find_first_passes, compute_hourly_profile
from refrange.sources.store import read_table, read_tables


def within_night_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly distribution of each taxon's nightly activity at each detector."""
    return compute_hourly_profile(*read_tables(spark, data_dir, "passes", "taxa"))


def first_pass_after_sunset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxon's first pass of the night relative to sunset. An early pass suggests a nearby roost."""
    return find_first_passes(read_table(spark, data_dir, "passes"))


def cluster_detector_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster detector positions into sites by proximity, since location names are free text and often missing."""
    return cluster_positions(
        read_table(spark, data_dir, "nights").filter(is_supplied())
    )


def sum_full_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly activity through the full taxonomy, beyond the two levels that nightly totals cover."""
    nights, taxa = read_tables(spark, data_dir, "nights", "taxa")
    return compute_yearly_totals(nights.filter(is_supplied()), taxa)
