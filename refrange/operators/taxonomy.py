"""Taxonomy hierarchy operators: ancestor lookup, parent row generation, and totals that include descendant taxa."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.functions.dates import timestamp_ntz_literal
from refrange.functions.keys import context_key, fingerprint, has_context
from refrange.operators.joins import (
    broadcast_if_small,
    join_by_id,
    join_null_safe,
    join_salted,
)
from refrange.operators.numbering import with_new_ids
from refrange.schemas import NIGHTS, SETUP, conform_to_schema
from refrange.sources.workspace import materialize

# A night's total includes its child and grandchild taxa.
SUMMED_LEVELS = 2
# The account that owns generated rows.
SYSTEM_USER_ID = 1
# Uniquely identifies a generated row within one run.
PARENT_KEY = ("source_id", "taxa_taxon_list_id")
# Columns that a generated parent row copies from its source row.
COPIED_TO_PARENT = (
    "entered_sref",
    "entered_sref_system",
    "easting",
    "northing",
    "geom",
    "sensitivity",
    "date_start",
    "day_of_year",
    *SETUP,
    "notes",
    "import_guid",
)
# Columns that a regenerated parent row inherits from its previous version.
_INHERITED_COLUMNS = ("id", "occurrence_id", "created_on", "updated_on")


def fill_taxon_key(df: DataFrame, taxa: DataFrame) -> DataFrame:
    """Fill null ``external_key`` values with the taxon's key, where available."""
    keys = taxa.selectExpr("id AS taxa_taxon_list_id", "external_key AS taxon_key")
    joined = df.join(keys, "taxa_taxon_list_id", "left")
    return joined.withColumn(
        "external_key", F.coalesce("external_key", "taxon_key")
    ).drop("taxon_key")


def with_current_key(df: DataFrame, taxa: DataFrame) -> DataFrame:
    """Overwrite ``external_key`` with the taxon's current key, even if null. Rows with unknown taxa are unchanged."""
    keys = taxa.selectExpr("id AS taxa_taxon_list_id", "struct(external_key) AS listed")
    joined = df.join(keys, "taxa_taxon_list_id", "left")
    return joined.withColumn(
        "external_key", F.nvl2("listed", "listed.external_key", "external_key")
    ).drop("listed")


def get_preferred_names(taxa: DataFrame) -> DataFrame:
    """Map each name (``taxon_id``) to the preferred names (``ancestor_id``) with the same meaning and checklist."""
    join_key = ["taxon_meaning_id", "taxon_list_id"]
    preferred = taxa.filter("preferred").selectExpr(
        *join_key, "id AS ancestor_id", "external_key AS ancestor_key"
    )
    return (
        taxa.selectExpr(*join_key, "id AS taxon_id")
        .join(preferred, join_key)
        .drop(*join_key)
    )


def get_parent_links(taxa: DataFrame) -> DataFrame:
    """Return the edges from child (``child_id``) to parent (``ancestor_id``) where both names are preferred."""
    preferred = taxa.filter("preferred")
    parents = preferred.selectExpr("id AS ancestor_id", "external_key AS ancestor_key")
    return preferred.selectExpr("id AS child_id", "parent_id AS ancestor_id").join(
        parents, "ancestor_id"
    )


def get_ancestors(taxa: DataFrame, levels: int = SUMMED_LEVELS) -> DataFrame:
    """Return each name's preferred names at ``depth`` 0, their preferred parents at 1, and so on up to ``levels``."""
    return _traverse_ancestors(
        get_preferred_names(taxa), get_parent_links(taxa), levels
    ).distinct()


def build_lineage(taxa: DataFrame, levels: int | None = SUMMED_LEVELS) -> DataFrame:
    """Map each name to the distinct taxa it rolls up to, with their ``depth`` above its preferred name.

    If ``levels`` is None, traverse the full hierarchy, stopping at cycles.
    """
    preferred = (
        get_preferred_names(taxa)
        .groupBy("taxon_id")
        .agg(F.min("ancestor_id").alias("ancestor_id"))
    )
    edges = get_parent_links(taxa).drop("ancestor_key")
    if levels is None:
        ancestors = preferred.withColumnRenamed("ancestor_id", "child_id").join(
            _transitive_closure(edges), "child_id"
        )
        lineage = preferred.withColumn("depth", F.lit(0)).unionByName(
            ancestors.drop("child_id")
        )
    else:
        lineage = _traverse_ancestors(preferred, edges, levels)
    return lineage.groupBy("taxon_id", "ancestor_id").agg(F.min("depth").alias("depth"))


def _traverse_ancestors(
    start_nodes: DataFrame, edges: DataFrame, levels: int
) -> DataFrame:
    frontiers = [start_nodes]
    for _ in range(levels):
        frontiers.append(
            frontiers[-1]
            .selectExpr("taxon_id", "ancestor_id AS child_id")
            .join(edges, "child_id")
        )
    level_dfs = [
        frontier.drop("child_id").withColumn("depth", F.lit(depth))
        for depth, frontier in enumerate(frontiers)
    ]
    return reduce(DataFrame.unionByName, level_dfs)


def _transitive_closure(edges: DataFrame) -> DataFrame:
    """Compute the shortest distance from each child to each ancestor. Every iteration doubles the maximum depth."""
    paths = edges.withColumn("depth", F.lit(1))
    max_depth = 1
    while True:
        first_leg = paths.selectExpr(
            "child_id", "ancestor_id AS via", "depth AS first_leg"
        )
        second_leg = paths.selectExpr(
            "child_id AS via", "ancestor_id", "depth AS second_leg"
        )
        extended = first_leg.join(second_leg, "via").selectExpr(
            "child_id", "ancestor_id", "first_leg + second_leg AS depth"
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy("child_id", "ancestor_id")
            .agg(F.min("depth").alias("depth"))
        )
        paths = materialize(shortest)
        max_depth = max_depth * 2
        if paths.filter(F.col("depth") == max_depth).isEmpty():
            return paths


def with_context(nights: DataFrame) -> DataFrame:
    """Add ``context``, the key of each row's detector and night, unless the column already exists."""
    return (
        nights
        if "context" in nights.columns
        else nights.withColumn("context", context_key())
    )


def copied_columns_key() -> Column:
    """Hash the columns copied to a parent. Point coordinates are listed separately to distinguish which is null."""
    return fingerprint(*COPIED_TO_PARENT, "geom.x", "geom.y")


def find_missing_ancestors(
    new_nights: DataFrame, stored_nights: DataFrame, taxa: DataFrame
) -> DataFrame:
    """Return stubs, without ids, for the parents and grandparents of ``new_nights`` missing from ``stored_nights``.

    This allows a genus to be ranked on nights when only its species were recorded. A parent is missing unless a
    stored row for the same detector and night has its key. It gets one stub per distinct set of copied values,
    and ``source_id`` is the minimum id of the rows that require that stub.
    """
    ancestors = materialize(
        get_ancestors(taxa)
        .filter("depth > 0")
        .withColumnRenamed("taxon_id", "taxa_taxon_list_id")
    )
    required = (
        with_context(new_nights)
        .select(
            "id", "taxa_taxon_list_id", "context", copied_columns_key().alias("copied")
        )
        .join(ancestors, "taxa_taxon_list_id")
        .groupBy("context", "copied", "ancestor_id", "ancestor_key")
        .agg(F.min("id").alias("source_id"))
        # Rows with a null context never match. Give them a non-matching join key to avoid skew on null.
        .withColumn("sought", F.coalesce("context", "copied"))
    )
    keyed = with_context(
        stored_nights.filter(has_context() & F.isnotnull("external_key"))
    )
    existing = keyed.selectExpr(
        "context AS sought", "external_key AS ancestor_key"
    ).distinct()
    return join_null_safe(required, existing, existing.columns, "left_anti").selectExpr(
        "source_id",
        "context",
        "copied",
        "ancestor_id AS taxa_taxon_list_id",
        "ancestor_key AS external_key",
        "0L AS passes",
        "true AS autogenerated",
    )


def select_inherited_values(nights: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the match key of each generated night and the columns it inherits when regenerated."""
    return nights.select(
        copied_columns_key().alias("copied"),
        "taxa_taxon_list_id",
        *_INHERITED_COLUMNS,
        *extra_cols,
    )


def regenerate_parents(
    supplied: DataFrame,
    previous_parents: DataFrame,
    taxa: DataFrame,
    id_offset: int,
    as_of: datetime,
) -> DataFrame:
    """Return stubs for all parents required by ``supplied`` nights, with new ids greater than ``id_offset``.

    A stub that matches ``previous_parents`` inherits its ids and timestamps from the match with the lowest id,
    preferring published rows.
    """
    join_key = ["copied", "taxa_taxon_list_id"]
    predecessors = previous_parents.groupBy(*join_key).agg(
        F.min(F.struct(F.isnull("occurrence_id"), *_INHERITED_COLUMNS)).alias("former")
    )
    stubs = with_new_ids(
        find_missing_ancestors(supplied, supplied, taxa), PARENT_KEY, id_offset
    )
    now = timestamp_ntz_literal(as_of)
    defaults = {
        "id": F.col("id"),
        "occurrence_id": F.lit(None),
        "created_on": now,
        "updated_on": now,
    }
    inherited = {
        name: F.coalesce(f"former.{name}", value) for name, value in defaults.items()
    }
    return (
        stubs.join(predecessors, join_key, "left")
        .withColumns(inherited)
        .drop("former", "copied")
    )


def with_parents(
    supplied: DataFrame, parent_stubs: DataFrame, taxa: DataFrame, as_of: datetime
) -> DataFrame:
    """Return full rows, including totals, for the ``supplied`` nights and their ``parent_stubs``."""
    stubs = (
        supplied.withColumn("source_id", F.col("id"))
        .select(*parent_stubs.columns)
        .union(parent_stubs)
    )
    return populate_stubs(
        sum_hierarchy(stubs, supplied, taxa), conform_to_schema(supplied, NIGHTS), as_of
    )


def populate_stubs(stubs: DataFrame, sources: DataFrame, as_of: datetime) -> DataFrame:
    """Expand ``stubs`` into full night rows, filling missing columns from the row referenced by ``source_id``.

    Generated rows copy only the detector and night columns, and are owned by the system user. Working with
    stubs until this final step means that the wide rows are shuffled at most once.
    """
    missing_cols = [name for name in sources.columns if name not in stubs.columns]
    now = timestamp_ntz_literal(as_of)
    system_user = F.lit(SYSTEM_USER_ID)
    audit_values = {
        "created_on": now,
        "updated_on": now,
        "created_by_id": system_user,
        "updated_by_id": system_user,
    }
    overrides = {
        name: F.when(F.col("autogenerated"), audit_values.get(name)).otherwise(
            F.col(name)
        )
        for name in missing_cols
        if name not in (*COPIED_TO_PARENT, "map_sq_10km_id")
    }
    return join_by_id(
        sources.selectExpr("id AS source_id", *missing_cols), stubs, ["source_id"]
    ).withColumns(overrides)


def sum_hierarchy(
    nights: DataFrame, stored_nights: DataFrame, taxa: DataFrame
) -> DataFrame:
    """Set ``passes_summed`` to each night's passes plus those of its child and grandchild taxa in ``stored_nights``.

    Children are looked up by the recorded name, so a synonym does not inherit its preferred name's children. The
    total is null if the taxon is unknown or has no preferred name. Descendants are aggregated per detector and
    night before the join, so duplicate rows cannot cause fan-out.
    """
    descendant_totals = (
        with_context(stored_nights.filter(has_context()))
        .select("context", "external_key", "passes")
        .join(
            broadcast_if_small(_descendant_keys(taxa), taxa, fan_out=SUMMED_LEVELS),
            "external_key",
        )
        .groupBy("context", "taxa_taxon_list_id")
        .agg(F.sum("passes").alias("passes_below"))
    )
    valid_taxa = taxa.join(
        taxa.filter("preferred"), ["taxon_meaning_id", "taxon_list_id"], "left_semi"
    )
    summable = valid_taxa.selectExpr("id AS taxa_taxon_list_id", "true AS summable")
    return (
        join_salted(
            with_context(nights),
            descendant_totals,
            ["context", "taxa_taxon_list_id"],
            "left",
        )
        .join(summable, "taxa_taxon_list_id", "left")
        .withColumn(
            "passes_summed",
            F.expr("CASE WHEN summable THEN passes + coalesce(passes_below, 0) END"),
        )
        .drop("context", "passes_below", "summable")
    )


def _descendant_keys(taxa: DataFrame) -> DataFrame:
    """Return the distinct keys of each name's preferred children and of their preferred children."""
    children = taxa.filter("preferred AND external_key IS NOT NULL").select(
        "external_key", "parent_id"
    )
    parents = taxa.filter("preferred").selectExpr(
        "id AS parent_id", "parent_id AS grandparent_id"
    )
    ancestor_id = F.explode(F.array("parent_id", "grandparent_id")).alias(
        "taxa_taxon_list_id"
    )
    return (
        children.join(parents, "parent_id", "left")
        .select("external_key", ancestor_id)
        .dropna()
        .distinct()
    )


def compute_yearly_totals(nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """Aggregate records and passes per taxon, pass definition and year, rolling each row up to all its ancestors."""
    totals_by_name = nights.groupBy(
        F.col("taxa_taxon_list_id").alias("taxon_id"),
        "pass_definition_id",
        F.year("date_start").alias("year"),
    ).agg(F.count("*").alias("records"), F.sum("passes").alias("passes"))
    return (
        totals_by_name.join(build_lineage(taxa, levels=None), "taxon_id")
        .groupBy(F.col("ancestor_id").alias("taxon_id"), "pass_definition_id", "year")
        .agg(
            F.sum("records").alias("records"),
            F.sum("passes").alias("passes"),
            F.sum(F.when(F.col("depth") == 0, F.col("passes")).otherwise(0)).alias(
                "own_passes"
            ),
            F.max("depth").alias("levels_below"),
        )
    )
