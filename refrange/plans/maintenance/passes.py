"""Maintenance steps for individual passes.

Steps that write nights mark their imports as pending, so that the next scheduled run completes the rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.functions.dates import timestamp_ntz_literal, pass_night
from refrange.functions.geodesy import is_near_grid
from refrange.operators import rollup
from refrange.operators.joins import join_null_safe, join_salted, filter_by_values
from refrange.operators.numbering import with_new_ids
from refrange.operators.positions import locate_passes, project_to_grid
from refrange.operators.taxonomy import fill_taxon_key
from refrange.plans import last_night_id, run_time
from refrange.plans.maintenance.links import related_parts, shared_by_arrivals
from refrange.schemas import NIGHTS, PASSES, conform_to_schema
from refrange.sources.arrivals import find_open_imports
from refrange.sources.store import Store, read_table
from refrange.sources.workspace import materialize


def settled_imports(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the imports with pending passes, and whether each has been idle long enough to be rolled up."""
    status = rollup.import_status(
        read_table(spark, data_dir, "passes"), run_time(as_of)
    ).filter("waiting > 0")
    return status.select(
        "import_guid", "last_created_on", "settled", "waiting", "out_of_range", "ready"
    )


def locate_pass_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spatial reference string for each position with pending passes.

    Point and grid coordinates are included only for positions near Britain.
    """
    pending_passes = read_table(spark, data_dir, "passes").filter(
        rollup.is_waiting() & rollup.has_valid_position()
    )
    positions = pending_passes.groupBy("lat", "lon").agg(
        F.count("*").alias("pass_rows")
    )
    lat, lon = F.col("lat"), F.col("lon")
    projected = project_to_grid(locate_passes(positions), lat, lon)
    return projected.withColumn(
        "geom", F.when(is_near_grid(lat, lon), F.col("geom"))
    ).selectExpr(
        "entered_sref",
        "pass_rows",
        "geom.x",
        "geom.y",
        "grid_easting AS easting",
        "grid_northing AS northing",
    )


def roll_up_ready(store: Store, as_of: datetime) -> DataFrame:
    """Insert a night for each group of ready passes, and link the passes to it. Returns the new nights.

    Passes from imports that are still loading stay pending. The rest are marked as processed in the same commit
    that inserts their nights, which prevents double counting. Processed passes are never reread or rewritten.
    """
    with store.commit() as txn:
        status = materialize(find_open_imports(store, as_of))
        ready_imports = status.filter("ready > 0")
        partitions = store.parts_of("passes", ready_imports)
        pending_passes = txn.read("passes", partitions).filter(rollup.is_waiting())
        passes = rollup.with_night(
            rollup.with_countable(pending_passes, ready_imports), txn.read("taxa")
        )
        max_night_id = last_night_id(store, status)
        groups = with_new_ids(
            rollup.roll_up(passes.filter("countable")), ["first_pass_id"], max_night_id
        )
        new_nights = materialize(
            rollup.to_night_rows(groups, timestamp_ntz_literal(as_of))
        )
        txn.replace(
            "import_status", rollup.update_status_after_rollup(status, ready_imports)
        )
        txn.append("pending_imports", ready_imports)
        linked_passes = rollup.link_passes(passes, new_nights, F.col("countable"))
        txn.rewrite(
            "passes",
            linked_passes,
            partitions,
            new=ready_imports,
            within="processed=false",
        )
        txn.append("nights", new_nights)
    return new_nights


def rollup_passes(
    spark: SparkSession,
    data_dir: str,
    store_folder: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Roll up the pending passes of settled imports into noon-to-noon counts. Returns the inserted nights."""
    return roll_up_ready(
        Store.copy_of(spark, data_dir, store_folder), run_time(as_of)
    ).select(
        "first_pass_id",
        "import_guid",
        "taxa_taxon_list_id",
        "external_key",
        "date_start",
        "day_of_year",
        "location_name",
        "entered_sref",
        "entered_sref_system",
        "sensitivity",
        "pass_definition_id",
        "wind_speed_mph",
        "passes",
    )


def link_passes_to_nights(
    spark: SparkSession,
    data_dir: str,
    store_folder: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the rollup and return the current state of every previously unprocessed pass."""
    store = Store.copy_of(spark, data_dir, store_folder)
    new_nights = roll_up_ready(store, run_time(as_of)).selectExpr(
        "id AS night_id", "first_pass_id"
    )
    return (
        join_salted(
            fill_taxon_key(*store.read_all("passes", "taxa")),
            new_nights,
            ["night_id"],
            "left",
        )
        .filter(F.isnotnull("first_pass_id") | rollup.is_unprocessed())
        .select(
            "id",
            "external_key",
            pass_night().alias("night"),
            "first_pass_id",
            "night_id",
            "processed",
        )
    )


def upsert_late_passes(store: Store, as_of: datetime) -> DataFrame:
    """Upsert nights from the late-arriving passes of already rolled-up imports, without creating duplicates.

    Returns one row per group that gained passes. An existing night keeps its id and publication link, and is
    recounted from all passes that now reference it. Nights are never deleted, and a processed pass is relinked
    only if its night does not exist.
    """
    with store.commit() as txn:
        status = materialize(find_open_imports(store, as_of))
        ready_imports = status.filter("ready > 0").select("import_guid", "settled")
        processed_imports = (
            txn.read_near("passes", ready_imports)
            .filter("processed")
            .select("import_guid")
            .distinct()
        )
        imports = materialize(
            join_null_safe(
                ready_imports, processed_imports, ["import_guid"], "left_semi"
            )
        )
        partitions = store.parts_of("passes", imports)
        related_partitions = related_parts(
            store,
            imports,
            txn.read("shared_nights").union(shared_by_arrivals(store, status)),
        )
        nights = txn.read(
            "nights", partitions and sorted({*partitions, *related_partitions})
        )
        passes = rollup.with_night(
            rollup.with_countable(txn.read("passes", partitions), imports),
            txn.read("taxa"),
        )
        subtotals = materialize(
            rollup.roll_up(passes.filter("countable"), "processed", "night_id")
        )
        referenced_nights = materialize(
            filter_by_values(nights, subtotals.selectExpr("night_id AS id"), "id")
        )
        existing_ids = referenced_nights.selectExpr(
            "id AS night_id", "true AS is_stored"
        )
        groups_with_ids = with_new_ids(
            rollup.find_late_groups(subtotals, existing_ids),
            ["first_pass_id"],
            last_night_id(store, status),
        )
        groups = materialize(
            groups_with_ids.withColumn("id", F.coalesce("night_id", "id"))
        )

        needs_link = F.col("countable") & (rollup.is_waiting() | F.isnull("is_stored"))
        linked_passes = rollup.link_passes(
            join_salted(passes, existing_ids, ["night_id"], "left"), groups, needs_link
        )
        passes_for_recount = conform_to_schema(linked_passes, PASSES)
        if partitions and store.has_written("passes"):
            passes_for_recount = passes_for_recount.union(
                txn.read("passes", sorted(set(related_partitions) - set(partitions)))
            )
        updated = rollup.recount_nights(
            referenced_nights.join(groups, "id", "left_semi"), passes_for_recount
        )
        inserted = conform_to_schema(
            rollup.to_night_rows(
                groups.filter("night_id IS NULL"), timestamp_ntz_literal(as_of)
            ),
            NIGHTS,
        )
        upserted = materialize(
            updated.withColumn("updated_on", timestamp_ntz_literal(as_of)).unionByName(
                inserted
            )
        )
        if not imports.isEmpty():
            txn.replace(
                "import_status", rollup.update_status_after_rollup(status, imports)
            )
            txn.rewrite("passes", linked_passes, partitions, new=imports)
            txn.upsert("nights", upserted)
            txn.append(
                "pending_imports",
                imports.select("import_guid").union(upserted.select("import_guid")),
            )
    action = F.when(F.isnull("night_id"), "insert").otherwise("update")
    stored_counts = upserted.selectExpr(
        "id", "occurrence_id", "passes AS stored_passes"
    )
    return groups.join(stored_counts, "id").withColumn("action", action)


def merge_late_passes(
    spark: SparkSession,
    data_dir: str,
    store_folder: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge late-arriving passes into their imports' nights, and return the count added to each night."""
    return upsert_late_passes(
        Store.copy_of(spark, data_dir, store_folder), run_time(as_of)
    ).select(
        "first_pass_id",
        "import_guid",
        "night",
        "taxa_taxon_list_id",
        "night_id",
        "action",
        "added",
        "passes",
        "occurrence_id",
        "stored_passes",
    )
