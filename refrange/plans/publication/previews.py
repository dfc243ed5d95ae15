"""Read-only jobs that preview which records would be published, and when."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from refrange.operators import publication
from refrange.operators.publication import (
    PublicationSettings,
    as_samples,
    attribute_values,
    publishable,
)
from refrange.plans import run_time
from refrange.sources.store import read_table, read_tables


def publish_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group publishable nights into public sample records, blurring locations where requested."""
    return as_samples(publishable(read_table(spark, data_dir, "nights"))).select(
        "first_night_id",
        "occurrences",
        "date_start",
        "date_end",
        "date_type",
        "sref",
        "sref_system",
        "location_name",
        "privacy_precision",
        "record_status",
    )


def publish_attributes(
    spark: SparkSession,
    data_dir: str,
    settings: PublicationSettings = PublicationSettings(),
) -> DataFrame:
    """Unpivot the detector, habitat, weather and count columns of publishable nights into attribute values."""
    nights, terms = read_tables(spark, data_dir, "nights", "terms")
    eligible_nights = publishable(nights)
    sample_values = attribute_values(
        as_samples(eligible_nights),
        "sample",
        "first_night_id",
        settings.sample_attributes,
        terms,
    )
    occurrence_values = attribute_values(
        eligible_nights, "occurrence", "id", settings.occurrence_attributes, terms
    )
    return sample_values.union(occurrence_values).withColumnRenamed(
        "owner_id", "night_id"
    )


def publication_schedule(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the publication date of each publishable night, assuming 2,000 are published per day."""
    return publication.schedule(
        read_table(spark, data_dir, "nights"), run_time(as_of).date()
    )


def public_distribution_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxon's yearly distribution at 10 km resolution, using only rows that may be made public."""
    return publication.distribution_atlas(read_table(spark, data_dir, "nights"))
