"""Listings from which a user selects what to analyse. Each can be filtered by uploader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from refrange.functions.filters import in_scope
from refrange.operators import listings
from refrange.sources.store import read_table, read_tables


def list_imports(
    spark: SparkSession,
    data_dir: str,
    uploader_id: int | None = None,
    square_ids: Sequence[int] | None = None,
) -> DataFrame:
    """List night imports with their upload time, detector names, uploader and size, earliest first."""
    nights, uploaders = read_tables(spark, data_dir, "nights", "uploaders")
    return listings.summarise_night_imports(
        nights.filter(in_scope(uploader_id, square_ids)), uploaders
    )


def list_pass_imports(
    spark: SparkSession, data_dir: str, uploader_id: int | None = None
) -> DataFrame:
    """List pass imports with their upload time, map references, uploader and size, earliest first."""
    passes, uploaders = read_tables(spark, data_dir, "passes", "uploaders")
    return listings.summarise_pass_imports(
        passes.filter(in_scope(uploader_id)), uploaders
    )


def list_samples(
    spark: SparkSession, data_dir: str, uploader_id: int | None = None
) -> DataFrame:
    """List each recorded location and night with its distinct record count, by grid reference, date and name."""
    return listings.summarise_samples(
        read_table(spark, data_dir, "nights").filter(in_scope(uploader_id))
    )


def list_scoped_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the imports that match the uploader or 10 km square of each queued listing request."""
    requests, nights, uploaders = read_tables(
        spark, data_dir, "analysis_requests", "nights", "uploaders"
    )
    return listings.summarise_scoped_imports(
        requests.filter("kind = 'listing'"), nights, uploaders
    )
