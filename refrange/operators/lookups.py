"""Name and id lookups: resolve uploaded labels, decode stored ids and build pick lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrange.functions.text import matching_condition_names, tidy
from refrange.operators.joins import broadcast_if_small, with_lookup_values
from refrange.schemas import TERMLIST_BY_LABEL


def resolve_lookups(lines: DataFrame, taxa: DataFrame, terms: DataFrame) -> DataFrame:
    """Resolve the species and the seven label columns of prepared lines to ids.

    A name must match exactly one entry, ignoring case. ``unresolved`` lists the columns with unmatched or
    ambiguous values. A missing pass definition defaults to the file-level one.
    """
    in_checklist = F.col("taxon_list_id").eqNullSafe(F.col("checklist"))
    resolved = lines.join(
        _build_species_index(taxa),
        (F.lower("species") == F.col("name")) & in_checklist,
        "left",
    )
    term_keys = {
        f"{label}_id": _term_key(F.lit(termlist), F.col(label))
        for label, termlist in TERMLIST_BY_LABEL.items()
    }
    resolved = with_lookup_values(
        resolved.drop("name", "checklist"), _build_term_index(terms), term_keys
    )

    id_cols = {
        "species": "taxa_taxon_list_id",
        **{label: f"{label}_id" for label in TERMLIST_BY_LABEL},
    }
    return resolved.withColumns(
        {
            "unresolved": matching_condition_names(
                {
                    label: F.isnotnull(label) & F.isnull(id_col)
                    for label, id_col in id_cols.items()
                }
            ),
            "pass_definition_id": F.nvl2(
                "pass_definition", "pass_definition_id", "file_definition_id"
            ),
        }
    )


def _build_species_index(taxa: DataFrame) -> DataFrame:
    """Build a lookup of names that are unique within a checklist, or across all where ``checklist`` is null."""
    index = (
        taxa.withColumn("checklist", F.explode(F.array("taxon_list_id", F.lit(None))))
        .groupBy(F.lower(tidy("taxon")).alias("name"), "checklist")
        .agg(
            F.min(F.struct("id", "external_key")).alias("taxon"),
            F.count("*").alias("entries"),
        )
        .filter("entries = 1")
        .selectExpr(
            "name", "checklist", "taxon.id AS taxa_taxon_list_id", "taxon.external_key"
        )
    )
    return broadcast_if_small(index, taxa, fan_out=2)


def _build_term_index(terms: DataFrame) -> DataFrame:
    """Build a lookup of terms that are unique within their vocabulary."""
    grouped_terms = terms.groupBy(_term_key(F.col("termlist"), tidy("term")))
    return (
        grouped_terms.agg(F.min("id"), F.count("*").alias("entries"))
        .filter("entries = 1")
        .drop("entries")
    )


def _term_key(termlist: Column, term: Column) -> Column:
    return F.concat(termlist, F.lit(":"), F.lower(term))


def decode_labels(
    df: DataFrame, terms: DataFrame, labels: Iterable[str] = TERMLIST_BY_LABEL
) -> DataFrame:
    """Look up the term for each ``<label>_id`` column and add it as ``<label>``; null for unknown ids."""
    return with_lookup_values(
        df,
        terms.select("id", "term"),
        {label: F.col(f"{label}_id") for label in labels},
    )


def with_species(df: DataFrame, taxa: DataFrame) -> DataFrame:
    """Add each row's ``species_key`` and preferred ``species`` name, dropping rows with unknown taxa."""
    species = taxa.selectExpr(
        "id AS taxa_taxon_list_id",
        "external_key AS species_key",
        "preferred_taxon AS species",
    )
    return df.join(species, "taxa_taxon_list_id")


def build_pick_lists(
    terms: DataFrame,
    taxa: DataFrame,
    termlist: str | None = None,
    taxon_list_id: int | None = None,
) -> DataFrame:
    """Return the preferred terms and taxa, numbered in form display order.

    ``termlist`` filters the terms to one vocabulary, and ``taxon_list_id`` filters the taxa to one checklist.
    """
    if termlist is not None:
        terms = terms.filter(F.col("termlist") == termlist)
    if taxon_list_id is not None:
        taxa = taxa.filter(F.col("taxon_list_id") == taxon_list_id)
    term_window = Window.partitionBy("termlist").orderBy(
        F.asc_nulls_last("sort_order"), "id"
    )
    taxon_window = Window.partitionBy("taxon_list_id").orderBy("taxon", "id")
    term_entries = terms.filter("preferred").withColumns(
        {
            "source": F.lit("terms"),
            "label": F.col("term"),
            "position": F.row_number().over(term_window),
        }
    )
    taxon_entries = taxa.filter("preferred").withColumns(
        {
            "source": F.lit("taxa"),
            "label": F.col("taxon"),
            "position": F.row_number().over(taxon_window),
        }
    )
    return term_entries.unionByName(taxon_entries, allowMissingColumns=True).select(
        "source", "id", "termlist", "taxon_list_id", "external_key", "label", "position"
    )
