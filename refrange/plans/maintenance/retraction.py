"""Retract imports fully contained in a later upload so that their records are not double-counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.functions.filters import is_supplied
from refrange.operators.containment import find_superseded_imports
from refrange.operators.joins import join_salted
from refrange.operators.rollup import is_unprocessed
from refrange.plans.publication.removal import remove_everywhere
from refrange.schemas import PUBLIC
from refrange.sources.arrivals import record_changes
from refrange.sources.store import Store
from refrange.sources.workspace import materialize


def retract_superseded(store: Store, public_store: Store) -> None:
    """Delete the nights, passes and published records of each import fully contained in a single later import.

    Imports with pending changes are never retracted and never supersede another import. Each retraction is logged
    in ``retracted_imports`` along with the superseding import.
    """
    with store.commit(public_store) as txn:
        supplied_nights = txn.read("nights").filter(is_supplied())
        stable_nights = join_salted(
            supplied_nights,
            materialize(find_busy_imports(store)),
            ["import_guid"],
            "left_anti",
        )
        superseded_imports = materialize(find_superseded_imports(stable_nights))
        if superseded_imports.isEmpty():
            return
        nights, passes = (
            join_salted(
                txn.read_near(table, superseded_imports),
                superseded_imports,
                ["import_guid"],
                "left_semi",
            )
            for table in ("nights", "passes")
        )
        txn.remove("passes", superseded_imports, "import_guid")
        txn.remove("nights", superseded_imports, "import_guid")
        record_changes(txn, superseded_imports)

        nights = materialize(
            nights.select("id", "import_guid", "occurrence_id", "sensitivity")
        )
        txn.append("privacy_marks", nights.filter(F.col("sensitivity") > PUBLIC))
        occurrence_links = nights.filter("occurrence_id IS NOT NULL").withColumnRenamed(
            "id", "night_id"
        )
        occurrences = (
            remove_everywhere(txn, occurrence_links)
            .select("import_guid", "occurrence_id")
            .distinct()
        )
        retractions = _with_counts(
            superseded_imports,
            nights_removed=nights,
            passes_removed=passes,
            occurrences_removed=occurrences,
        )
        txn.append("retracted_imports", retractions)


def find_busy_imports(store: Store) -> DataFrame:
    """Return the imports with queued edits, unprocessed passes or pending maintenance."""
    nights, queued_nights, passes, pending_imports = store.read_all(
        "nights", "new_nights", "passes", "pending_imports"
    )
    for df in (
        queued_nights,
        nights.join(queued_nights, "id", "left_semi"),
        passes.filter(is_unprocessed()),
    ):
        pending_imports = pending_imports.union(df.select("import_guid"))
    return pending_imports.distinct()


def retract_superseded_imports(
    spark: SparkSession,
    data_dir: str,
    store_folder: str | None = None,
    public_folder: str | None = None,
) -> DataFrame:
    """Retract superseded imports and return the removed and remaining row counts for every import."""
    store = Store.copy_of(spark, data_dir, store_folder)
    retract_superseded(store, Store.copy_of(spark, data_dir, public_folder))
    nights, passes, retractions = store.read_all(
        "nights", "passes", "retracted_imports"
    )
    remaining_imports = (
        nights.filter(is_supplied()).select("import_guid").dropna().distinct()
    )
    imports = retractions.join(remaining_imports, "import_guid", "full")
    imports = imports.join(
        find_busy_imports(store).withColumn("busy", F.lit(True)), "import_guid", "left"
    ).fillna(False)
    summary = _with_counts(imports, nights_left=nights, passes_left=passes)
    return summary.select(
        "import_guid", "busy", *retractions.columns[1:], "nights_left", "passes_left"
    )


def _with_counts(imports: DataFrame, **tables: DataFrame) -> DataFrame:
    for count_column, df in tables.items():
        imports = imports.join(
            df.groupBy("import_guid").agg(F.count("*").alias(count_column)),
            "import_guid",
            "left",
        )
    return imports.fillna(0)
