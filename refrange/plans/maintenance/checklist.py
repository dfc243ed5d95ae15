"""Re-key historical records when the species checklist changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.functions.filters import is_supplied
from refrange.operators import taxonomy
from refrange.operators.joins import join_by_id
from refrange.operators.numbering import get_max_id
from refrange.operators.withdrawals import lost_links
from refrange.plans import HIGHEST_NIGHT_ID, last_night_id, run_time
from refrange.sources.arrivals import record_changes
from refrange.sources.store import Store
from refrange.sources.workspace import materialize, materialize_all


def revise_checklist(store: Store, taxa: DataFrame, as_of: datetime) -> DataFrame:
    """Replace the checklist with ``taxa``, re-key passes and supplied nights, and regenerate parents and totals.

    Rows with unknown taxa keep their key. A regenerated parent keeps its id and publication link; the links of
    parents that are not regenerated are appended to ``withdrawals``. Returns each parent's ``id`` and the minimum
    ``source_id`` among the rows that require it.
    """
    with store.commit() as txn:
        nights, passes = txn.read_all("nights", "passes")
        rekeyed_passes = taxonomy.with_current_key(
            passes.withColumn("old_key", F.col("external_key")), taxa
        )
        stale_imports, supplied_nights = materialize_all(
            rekeyed_passes.filter("NOT old_key <=> external_key")
            .select("import_guid")
            .distinct(),
            taxonomy.with_context(
                taxonomy.with_current_key(nights.filter(is_supplied()), taxa)
            ),
        )
        txn.amend(
            "passes",
            stale_imports,
            lambda existing_passes, _: taxonomy.with_current_key(existing_passes, taxa),
        )

        old_parents = taxonomy.select_inherited_values(nights.filter(~is_supplied()))
        max_night_id = last_night_id(store)
        parents = materialize(
            taxonomy.regenerate_parents(
                supplied_nights, old_parents, taxa, max_night_id, as_of
            )
        )
        record_changes(txn, supplied_nights)
        txn.replace("taxa", taxa)
        txn.append("withdrawals", lost_links(old_parents, supplied_nights, parents))
        txn.rewrite(
            "nights",
            taxonomy.with_parents(supplied_nights, parents, taxa, as_of),
            new=stale_imports,
        )
        txn.notes[HIGHEST_NIGHT_ID] = get_max_id(
            parents.select("id"), at_least=max_night_id
        )
    return parents.select("id", "source_id")


def apply_checklist_revision(
    spark: SparkSession,
    data_dir: str,
    store_folder: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Re-key all nights and passes to the store's checklist, and return each row's old and new key and total."""
    store = Store.copy_of(spark, data_dir, store_folder)
    snapshot_exprs = (
        "source_table",
        "id",
        "id AS source_id",
        "external_key AS old_key",
        "passes_summed AS old_total",
    )
    snapshot = materialize(
        _union_nights_and_passes(store)
        .filter(is_supplied())
        .selectExpr(*snapshot_exprs)
    )
    parents = revise_checklist(store, store.read("taxa"), run_time(as_of)).withColumn(
        "source_table", F.lit("nights")
    )
    baseline = snapshot.unionByName(parents, allowMissingColumns=True)
    return join_by_id(
        _union_nights_and_passes(store), baseline, ["id", "source_table"]
    ).select(
        "source_table",
        "source_id",
        "taxa_taxon_list_id",
        "autogenerated",
        "import_guid",
        "old_key",
        "external_key",
        "passes",
        "old_total",
        "passes_summed",
    )


def _union_nights_and_passes(store: Store) -> DataFrame:
    nights, passes = store.read_all("nights", "passes")
    common_columns = ("id", "taxa_taxon_list_id", "import_guid", "external_key")
    nights = nights.selectExpr(
        "'nights' AS source_table",
        *common_columns,
        "autogenerated",
        "passes",
        "passes_summed",
    )
    return nights.union(
        passes.selectExpr(
            "'passes'", *common_columns, "false", "number_of_bats", "NULL"
        )
    )
