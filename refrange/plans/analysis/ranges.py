"""Jobs that summarise the inputs and sizes of reference ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refrange.operators import duplicates
from refrange.operators.envelopes import SAMPLE_KEY, compute_envelopes, with_sample_key
from refrange.operators.sites import compute_coverage
from refrange.sources.store import read_table, read_tables


def import_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each import's season, centre, weather range and taxa, and whether it can be analysed."""
    return compute_envelopes(read_table(spark, data_dir, "nights"), "import_guid")


def sample_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's day of year, centre, weather range and taxa, and whether it can be analysed."""
    envelopes = compute_envelopes(
        with_sample_key(read_table(spark, data_dir, "nights")), *SAMPLE_KEY
    )
    return envelopes.withColumnsRenamed(
        {"sample_location": "location_name", "doy_from": "day_of_year"}
    ).drop("doy_to")


def dedupe_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and re-uploaded nights, keeping the highest total."""
    return duplicates.distinct_records(read_table(spark, data_dir, "nights"))


def reference_range_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each taxon's national reference range under the three counting methods used in reports."""
    return duplicates.national_range_sizes(read_table(spark, data_dir, "nights"))


def approx_range_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct nights in each taxon's national range for every day of the year."""
    return duplicates.seasonal_range_sizes(read_table(spark, data_dir, "nights"))


def reference_coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nights within 100 km of each 10 km square, and the taxa with enough nights in that radius."""
    return compute_coverage(*read_tables(spark, data_dir, "map_squares", "nights"))
