"""Streaming ingestion of uploaded lines of individual passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refrange.plans.ingest.imports import Lookups, import_pass_lines
from refrange.sources.store import Transaction, Store, read_table
from refrange.sources.workspace import make_folder_path
from refrange.streaming.runner import Source, start


def start_pass_ingest(
    source: Source, store: Store, lookups_folder: str | None = None
) -> StreamingQuery:
    """Start the query that routes each line to the passes table or the quarantine, handling duplicate and late lines.

    Lines are deduplicated against the stored outcomes, so the query itself is stateless. The lookup tables are
    reloaded for each batch from ``lookups_folder``, which defaults to the store.
    """

    def ingest_batch(txn: Transaction, lines_df: DataFrame) -> None:
        import_pass_lines(
            txn, lines_df, Lookups.read(store.spark, lookups_folder or store.folder)
        )

    return start(
        "pass_ingest",
        source.read(store.spark, "pass_uploads"),
        source,
        store,
        ingest_batch,
    )


def ingest_tally(store: Store) -> DataFrame:
    """Return each import's accepted and rejected line counts, total accepted bats, and first rejected line number."""
    passes_df, accepted_df, rejected_df = store.read_all(
        "passes", "accepted_pass_lines", "rejected_pass_lines"
    )
    imported_df = passes_df.join(accepted_df, "id", "left_semi").select(
        "import_guid", "id", "number_of_bats"
    )
    outcomes_df = imported_df.unionByName(
        rejected_df.select("import_guid", "line_no"), allowMissingColumns=True
    )
    return outcomes_df.groupBy("import_guid").agg(
        F.count("id").alias("accepted"),
        F.count("line_no").alias("rejected"),
        F.coalesce(F.sum("number_of_bats"), F.lit(0)).alias("bats"),
        F.min("line_no").alias("first_rejected_line"),
    )


def stream_pass_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending pass uploads into a new store, and return an ingestion summary for each file."""
    store = Store(spark, make_folder_path(spark, "store"))
    source = Source.replaying(read_table(spark, data_dir, "pass_uploads"))
    start_pass_ingest(source, store, data_dir).awaitTermination()
    return ingest_tally(store)
