"""Streaming rollup of incoming passes into the nightly records used by reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refrange.functions.filters import is_supplied
from refrange.operators.rollup import QUIET_PERIOD
from refrange.operators.taxonomy import get_ancestors, copied_columns_key
from refrange.plans import run_time
from refrange.plans.maintenance.scheduled import maintain
from refrange.sources.store import Transaction, Store
from refrange.sources.workspace import (
    materialize,
    make_folder_path,
    short_lived_interims,
)
from refrange.streaming.runner import Source, start


def start_reference_set(
    source: Source, store: Store, clock: Callable[[], datetime] = run_time
) -> StreamingQuery:
    """Append incoming passes as unprocessed, and run maintenance on each import once it is idle according to ``clock``.

    Maintenance rolls up, locates and sums the import's nights, and merges late passes into them. The query is
    stateless and touches only the partitions of imports that become idle. While it polls, maintenance runs even if
    no new data arrives.
    """

    def append_passes(txn: Transaction, passes_df: DataFrame) -> None:
        txn.append(
            "passes",
            passes_df.withColumns({"processed": F.lit(False), "night_id": F.lit(None)}),
        )

    def run_maintenance() -> None:
        maintain(store, clock())

    # Imports may have become idle while no query was running.
    with short_lived_interims():
        run_maintenance()
    return start(
        "reference_set",
        source.read(store.spark, "passes"),
        source,
        store,
        append_passes,
        run_maintenance,
        run_maintenance,
    )


def stream_passes_to_reference_set(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Stream all stored passes into an empty store, advance the clock past the quiet period, and return the nights."""
    source = Store.open(spark, data_dir)
    store = create_store_with_lookups(source)
    passes_df = source.read("passes")
    now = run_time(as_of)
    start_reference_set(
        Source.replaying(passes_df), store, lambda: now
    ).awaitTermination()
    maintain(
        store, (passes_df.agg(F.max("created_on")).first()[0] or now) + QUIET_PERIOD
    )
    return get_nights_with_first_pass(store)


def create_store_with_lookups(source: Store) -> Store:
    """Create a store that contains only the taxa and map squares lookup tables from ``source``."""
    store = Store(source.spark, make_folder_path(source.spark, "store"))
    with store.commit() as txn:
        for table in ("taxa", "map_squares"):
            txn.replace(table, source.read(table))
    return store


def get_nights_with_first_pass(store: Store) -> DataFrame:
    """Return each night with its lowest pass id. Generated nights take it from the supplied nights they derive from."""
    nights_df, passes_df, taxa_df = store.read_all("nights", "passes", "taxa")
    first_pass_df = passes_df.groupBy(F.col("night_id").alias("id")).agg(
        F.min("id").alias("first_pass_id")
    )
    output_cols = [
        "taxa_taxon_list_id",
        "autogenerated",
        "id",
        "import_guid",
        "external_key",
        "date_start",
        "sensitivity",
    ]
    output_cols += ["easting", "northing", "passes", "passes_summed"]
    keyed_df = nights_df.select(*output_cols, copied_columns_key().alias("copied"))
    supplied_df = materialize(
        keyed_df.filter(is_supplied()).join(first_pass_df, "id", "left")
    )
    ancestor_first_pass_df = (
        supplied_df.join(
            get_ancestors(taxa_df).filter("depth > 0"),
            F.expr("taxa_taxon_list_id = taxon_id"),
        )
        .groupBy("copied", F.col("ancestor_id").alias("taxa_taxon_list_id"))
        .agg(F.min("first_pass_id").alias("first_pass_id"))
    )
    generated_df = keyed_df.filter(~is_supplied()).join(
        ancestor_first_pass_df, ["copied", "taxa_taxon_list_id"], "left"
    )
    return supplied_df.unionByName(generated_df).select("first_pass_id", *output_cols)
