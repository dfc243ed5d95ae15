"""Streaming publication of nights as they are accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refrange.operators.joins import filter_by_values
from refrange.operators.publication import (
    as_occurrences,
    cannot_be_blurred,
    failures,
    may_be_released,
)
from refrange.operators.refresh import latest_edits
from refrange.sources.store import Transaction, Store
from refrange.sources.workspace import materialize
from refrange.streaming.runner import Source, start

_LOCATION_COLUMNS = (
    "entered_sref",
    "entered_sref_system",
    "easting",
    "northing",
    "location_name",
)
_REQUIRED_COLUMNS = (
    "id",
    "taxa_taxon_list_id",
    "date_start",
    "passes",
    "sensitivity",
    *_LOCATION_COLUMNS,
)


def start_publication(source: Source, store: Store) -> StreamingQuery:
    """Start the query that appends incoming nights to ``published_nights`` without duplicates.

    Private rows are withheld, sensitive locations are blurred, and rows that cannot be blurred are logged as failures.
    This live feed does not mark nights as published, so the publication run still creates their full records later.
    """
    return start(
        "publication",
        source.read(store.spark, "new_nights"),
        source,
        store,
        _publish_batch,
    )


def _publish_batch(change: Transaction, arrived: DataFrame) -> None:
    edits_df = materialize(
        latest_edits(arrived).select(*_REQUIRED_COLUMNS).filter(may_be_released())
    )
    feed_df = change.read_near(
        "published_nights", edits_df.withColumnRenamed("id", "night_id")
    )
    with_occurrence_df = (
        change.read("nights").filter("occurrence_id IS NOT NULL").select("id")
    )
    published_ids_df = with_occurrence_df.union(feed_df.select("night_id"))
    # New nights have the highest ids, so these bounds let the scans skip most of the history.
    in_range = F.col("id").between(
        *map(F.lit, edits_df.agg(F.min("id"), F.max("id")).first())
    )
    unpublished_df = materialize(
        edits_df.join(
            filter_by_values(published_ids_df.filter(in_range), edits_df, "id"),
            "id",
            "left_anti",
        )
    )
    occurrences_df = as_occurrences(unpublished_df.filter(~cannot_be_blurred()))
    change.append(
        "published_nights", occurrences_df.withColumnRenamed("id", "night_id")
    )
    change.upsert("publication_failures", failures(unpublished_df))


def stream_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new nights, and return the published ones."""
    store = Store.copy_of(spark, data_dir)
    start_publication(
        Source.replaying(store.read("new_nights")), store
    ).awaitTermination()
    return store.read("published_nights")
