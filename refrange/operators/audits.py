"""Data quality checks for invalid, stale or privacy-violating rows. Each check returns only the violations."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.functions.filters import is_supplied
from refrange.functions.grid import has_position
from refrange.operators.joins import (
    repartition_for_aggregation,
    is_small,
    join_salted,
    with_lookup_values,
    shuffle_join_salted,
)
from refrange.operators.taxonomy import sum_hierarchy
from refrange.operators.withdrawals import must_withdraw
from refrange.schemas import (
    BLURRED,
    LONG,
    PRIVATE,
    PUBLIC,
    TERMLIST_BY_LABEL,
    conform_to_schema,
    layout,
)

# Maps each foreign key column to the lookup table whose id it references.
LOOKUP_TABLE_BY_COLUMN = {
    "taxa_taxon_list_id": "taxa",
    **{f"{label}_id": "terms" for label in TERMLIST_BY_LABEL},
    "created_by_id": "uploaders",
    "updated_by_id": "uploaders",
    "map_sq_10km_id": "map_squares",
}


def find_constraint_violations(
    tables: Mapping[str, DataFrame], lookups: Mapping[str, DataFrame], nights: DataFrame
) -> DataFrame:
    """Find duplicate ids, invalid sensitivities and orphaned foreign keys in ``tables``, by row and column.

    Foreign keys reference ``nights`` or the small ``lookups``. All lookup references are checked in a single scan.
    """
    audit_schema = layout(
        id=LONG,
        night_id=LONG,
        sensitivity=LONG,
        **dict.fromkeys(LOOKUP_TABLE_BY_COLUMN, LONG),
    )
    tagged_tables = [
        conform_to_schema(table, audit_schema).withColumn("source_table", F.lit(name))
        for name, table in tables.items()
    ]
    combined = reduce(DataFrame.union, tagged_tables)
    row_key = ["source_table", "id"]

    enriched = combined
    for lookup_name, lookup in lookups.items():
        foreign_keys = {
            f"known_{name}": F.col(name)
            for name in LOOKUP_TABLE_BY_COLUMN
            if LOOKUP_TABLE_BY_COLUMN[name] == lookup_name
        }
        enriched = with_lookup_values(
            enriched, lookup.selectExpr("id", "true"), foreign_keys
        )
    bad_values = {
        name: F.when(F.isnull(f"known_{name}"), F.col(name))
        for name in LOOKUP_TABLE_BY_COLUMN
    }
    bad_values["sensitivity"] = F.when(
        ~F.col("sensitivity").isin(PUBLIC, BLURRED, PRIVATE), F.col("sensitivity")
    )
    value_checks = enriched.withColumns(bad_values).unpivot(
        row_key, list(bad_values), "column_name", "bad_value"
    )

    id_counts = (
        repartition_for_aggregation(combined.select(*row_key), *row_key)
        .groupBy(*row_key)
        .count()
    )
    duplicate_ids = id_counts.filter("count > 1").selectExpr(*row_key, "'id'", "id")
    night_refs = combined.filter("night_id IS NOT NULL").select(*row_key, "night_id")
    if is_small(night_ids := nights.selectExpr("id AS night_id")):
        orphaned_refs = night_refs.join(night_ids, "night_id", "left_anti")
    else:
        orphaned_refs = shuffle_join_salted(
            night_refs, night_ids.hint("merge"), ["night_id"], "left_anti"
        )
    return (
        value_checks.union(duplicate_ids)
        .union(orphaned_refs.selectExpr(*row_key, "'night_id'", "night_id"))
        .filter("bad_value IS NOT NULL")
        .groupBy(*row_key, "column_name")
        .agg(F.min("bad_value").alias("bad_value"))
    )


def find_privacy_violations(nights: DataFrame) -> DataFrame:
    """Find rows to unpublish (``must_withdraw``) and sensitive rows whose location leaks (``position_exposed``).

    Blurring is ineffective if a public row shows a detector at the same coordinates on the same night.
    """
    sensitivity = F.col("sensitivity")
    join_keys = ["easting", "northing", "date_start"]
    to_withdraw = nights.filter(must_withdraw())
    geolocated = nights.filter(is_supplied() & has_position())
    public = (
        geolocated.filter(sensitivity == PUBLIC)
        .groupBy(*join_keys)
        .agg(F.min("id").alias("exposed_by_id"))
    )
    exposed = join_salted(
        geolocated.filter(sensitivity.isin(BLURRED, PRIVATE)), public, join_keys
    )
    return (
        to_withdraw.withColumn("finding", F.lit("must_withdraw"))
        .unionByName(
            exposed.withColumn("finding", F.lit("position_exposed")),
            allowMissingColumns=True,
        )
        .selectExpr(
            "id AS night_id", "finding", "sensitivity", "occurrence_id", "exposed_by_id"
        )
    )


def find_stale_totals(nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """Find nights whose ``stored`` total differs from the ``expected`` rollup of their descendant taxa."""
    recomputed = sum_hierarchy(
        nights.withColumnRenamed("passes_summed", "stored"), nights, taxa
    )
    return recomputed.filter("NOT stored <=> passes_summed").selectExpr(
        "id", "import_guid", "autogenerated", "stored", "passes_summed AS expected"
    )


def find_pass_link_errors(passes: DataFrame, nights: DataFrame) -> DataFrame:
    """Find referenced nights that are missing, or whose stored count differs from the sum of their passes."""
    passes_by_night = passes.filter("night_id IS NOT NULL").groupBy("night_id")
    passes_by_night = passes_by_night.agg(
        F.count("*").alias("pass_rows"), F.sum("number_of_bats").alias("bats")
    )
    stored_counts = nights.selectExpr("id", "import_guid", "passes AS stored_passes")
    problem = F.when(F.isnull("id"), "missing_night").when(
        F.expr("NOT stored_passes <=> bats"), "count_differs"
    )
    return (
        passes_by_night.join(stored_counts, F.col("night_id") == F.col("id"), "left")
        .select(
            "night_id",
            problem.alias("problem"),
            "import_guid",
            "pass_rows",
            "bats",
            "stored_passes",
        )
        .filter("problem IS NOT NULL")
    )
