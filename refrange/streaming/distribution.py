"""Incrementally update the national distribution of nightly counts as nights are added and corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refrange.functions.filters import is_supplied
from refrange.operators.joins import filter_by_values
from refrange.operators.ranking import nights_below
from refrange.operators.refresh import latest_edits
from refrange.sources.store import Transaction, Store
from refrange.sources.workspace import materialize
from refrange.streaming.runner import Source, start

_GROUP_KEYS = ("taxa_taxon_list_id", "pass_definition_id")
_BIN_KEYS = (*_GROUP_KEYS, "passes")
_VERSION_KEY = "distribution_version"


def start_distribution(source: Source, store: Store) -> StreamingQuery:
    """Start the query that maintains ``count_distribution``, initializing it from the supplied nights on the first run.

    ``counted_nights`` tracks the histogram bin of each night, so that a correction can retract its previous count. The
    table is append-only, and the latest ``version`` of a night is the current one.
    """
    if store.note(_VERSION_KEY) is None:
        with store.commit() as txn:
            supplied_df = txn.read("nights").filter(is_supplied())
            txn.replace("counted_nights", supplied_df.withColumn("version", F.lit(0)))
            txn.replace(
                "count_distribution",
                _sum_weights_by_bin(_assign_weight(supplied_df, 1)),
            )
            txn.notes[_VERSION_KEY] = 0
    return start(
        "distribution",
        source.read(store.spark, "new_nights"),
        source,
        store,
        _apply_changes,
    )


def current_distribution(store: Store) -> DataFrame:
    """Return the number of nights at each pass count, and the number below it, per taxon and pass definition."""
    return store.read("count_distribution").withColumn(
        "nights_below", nights_below(_GROUP_KEYS, "passes")
    )


def stream_reference_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new and edited nights, and return the resulting distribution."""
    store = Store.copy_of(spark, data_dir)
    start_distribution(
        Source.replaying(store.read("new_nights")), store
    ).awaitTermination()
    return current_distribution(store)


def _apply_changes(change: Transaction, arrived: DataFrame) -> None:
    updates_df = materialize(latest_edits(arrived).select("id", *_BIN_KEYS))
    versions_df = filter_by_values(
        change.read_near("counted_nights", updates_df), updates_df, "id"
    )
    previous_df = versions_df.groupBy("id").agg(
        *(F.max_by(name, "version").alias(name) for name in _BIN_KEYS)
    )
    delta_df = _assign_weight(updates_df, 1).union(_assign_weight(previous_df, -1))
    change.notes[_VERSION_KEY] += 1
    change.append(
        "counted_nights",
        updates_df.withColumn("version", F.lit(change.notes[_VERSION_KEY])),
    )
    change.replace(
        "count_distribution",
        _sum_weights_by_bin(change.read("count_distribution").union(delta_df)),
    )


def _assign_weight(nights_df: DataFrame, weight: int) -> DataFrame:
    return nights_df.select(*_BIN_KEYS, F.lit(weight).alias("nights"))


def _sum_weights_by_bin(weighted_df: DataFrame) -> DataFrame:
    return (
        weighted_df.groupBy(*_BIN_KEYS)
        .agg(F.sum("nights").alias("nights"))
        .filter("nights > 0")
    )
