"""Running totals that roll up passes into nights, and species into genera and groups.

The queries are stateless; see ``partial_sums``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refrange.functions.keys import context_key, fingerprint, has_context
from refrange.operators import rollup
from refrange.operators.taxonomy import build_lineage
from refrange.plans import run_time
from refrange.sources.store import Transaction, Store
from refrange.sources.workspace import materialize
from refrange.streaming.partial_sums import RunningTotals
from refrange.streaming.reference_set import create_store_with_lookups
from refrange.streaming.runner import Source, start

LIVE_NIGHTS = RunningTotals(
    "live_nights", {"first_pass_id": F.min, "pass_rows": F.sum, "passes": F.sum}
)
TAXON_TOTALS = RunningTotals(
    "taxon_totals",
    {
        "first_night_id": F.min,
        "own_passes": F.sum,
        "passes_summed": F.sum,
        "autogenerated": F.bool_and,
    },
)


def start_nights(
    source: Source, store: Store, clock: Callable[[], datetime] = run_time
) -> StreamingQuery:
    """Incrementally aggregate unprocessed passes into ``live_nights``; a night spanning batches yields one row.

    The passes are also stored, so the next maintenance run rolls them up into the nights used by reports.
    """

    def aggregate_batch(txn: Transaction, passes: DataFrame) -> None:
        pending_passes = passes.filter(rollup.is_waiting())
        passes_with_night = rollup.with_night(
            pending_passes.filter(rollup.has_valid_position()), txn.read("taxa")
        )
        increments = passes_with_night.selectExpr(
            "*", "id AS first_pass_id", "1 AS pass_rows", "number_of_bats AS passes"
        )
        LIVE_NIGHTS.add(txn, increments, clock())
        txn.append("passes", pending_passes)

    def compact() -> None:
        LIVE_NIGHTS.fold_quiet(store, clock())

    return start(
        "nights",
        source.read(store.spark, "passes"),
        source,
        store,
        aggregate_batch,
        compact,
        compact,
    )


def stream_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored passes into an empty store and return nightly counts of the unprocessed passes."""
    source_store = Store.open(spark, data_dir)
    store = create_store_with_lookups(source_store)
    start_nights(
        Source.replaying(source_store.read("passes")), store
    ).awaitTermination()
    LIVE_NIGHTS.fold_quiet(store, run_time() + rollup.QUIET_PERIOD)
    return current_nights(store)


def current_nights(store: Store) -> DataFrame:
    return LIVE_NIGHTS.current(store).selectExpr(
        "first_pass_id",
        "import_guid",
        "taxa_taxon_list_id",
        "external_key",
        "night",
        "detector_identity AS location_name",
        "pass_rows",
        "passes",
    )


def start_taxon_totals(
    source: Source, store: Store, clock: Callable[[], datetime] = run_time
) -> StreamingQuery:
    """Maintain ``taxon_totals``: pass counts per detector, night and taxon, including two levels of descendants."""
    lineage = materialize(
        build_lineage(store.read("taxa")).selectExpr(
            "taxon_id AS taxa_taxon_list_id",
            "ancestor_id AS taxon_id",
            "depth > 0 AS autogenerated",
        )
    )

    def aggregate_batch(txn: Transaction, nights: DataFrame) -> None:
        keyed_nights = nights.filter(has_context()).withColumn("context", context_key())
        increment_cols = {
            "total_key": fingerprint("context", "taxon_id"),
            "first_night_id": F.col("id"),
            "own_passes": F.expr("if(autogenerated, 0, passes)"),
            "passes_summed": F.col("passes"),
        }
        TAXON_TOTALS.add(
            txn,
            keyed_nights.join(lineage, "taxa_taxon_list_id").withColumns(
                increment_cols
            ),
            clock(),
        )

    def compact() -> None:
        TAXON_TOTALS.fold_quiet(store, clock())

    return start(
        "taxon_totals",
        source.read(store.spark, "new_nights"),
        source,
        store,
        aggregate_batch,
        compact,
        compact,
    )


def stream_taxon_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the new nights into an empty store and return the totals for their taxa, genera and groups."""
    source_store = Store.open(spark, data_dir)
    store = create_store_with_lookups(source_store)
    start_taxon_totals(
        Source.replaying(source_store.read("new_nights")), store
    ).awaitTermination()
    TAXON_TOTALS.fold_quiet(store, run_time() + rollup.QUIET_PERIOD)
    return current_taxon_totals(store)


def current_taxon_totals(store: Store) -> DataFrame:
    return TAXON_TOTALS.current(store).drop("total_key")
