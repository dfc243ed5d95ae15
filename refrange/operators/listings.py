"""Listings of imports, samples, nights and passes for browsing and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.functions.filters import is_supplied
from refrange.functions.grid import sample_grid_ref
from refrange.functions.keys import fingerprint, null_text_as_empty
from refrange.functions.text import format_lat_lon
from refrange.operators.joins import join_null_safe
from refrange.operators.lookups import decode_labels, with_species
from refrange.schemas import BLURRED, PRIVATE, PUBLIC, SETUP, SETUP_LABELS

# Export label for each sensitivity level.
SENSITIVITY_LABELS = {PUBLIC: "open", BLURRED: "10km blur", PRIVATE: "private"}


def summarise_night_imports(nights: DataFrame, uploaders: DataFrame) -> DataFrame:
    """Return the upload time, location names and supplied row count per import and uploader."""
    counts = _count_by_import(nights.filter(is_supplied()), uploaders, "location_name")
    return _aggregate_by_import(counts, F.col("location_name"), "location_names")


def summarise_pass_imports(passes: DataFrame, uploaders: DataFrame) -> DataFrame:
    """Return the upload time, map references and pass count per import and uploader."""
    counts = _count_by_import(passes, uploaders, "lat", "lon")
    return _aggregate_by_import(
        counts, format_lat_lon(F.col("lat"), F.col("lon")), "map_references"
    )


def summarise_scoped_imports(
    requests: DataFrame, nights: DataFrame, uploaders: DataFrame
) -> DataFrame:
    """Summarise the imports for each request, filtered by ``uploader_id``, ``map_sq_10km_id``, both or neither.

    Each count row is exploded into the four scopes that can include it, which makes the match an equi-join.
    """
    counts = _count_by_import(nights.filter(is_supplied()), uploaders, "map_sq_10km_id")
    for scope_col, source_col in {
        "uploader_id": "created_by_id",
        "map_sq_10km_id": "map_sq_10km_id",
    }.items():
        counts = counts.withColumn(
            scope_col, F.explode(F.array_distinct(F.array(source_col, F.lit(None))))
        )
    request_scopes = requests.selectExpr(
        "id AS request_id", "uploader_id", "map_sq_10km_id"
    )
    return (
        join_null_safe(counts, request_scopes, ["uploader_id", "map_sq_10km_id"])
        .groupBy("request_id", "import_guid", "imported_by")
        .agg(F.min("date_time").alias("date_time"), F.sum("records").alias("records"))
    )


def _count_by_import(
    df: DataFrame, uploaders: DataFrame, *group_cols: str
) -> DataFrame:
    """Count rows with a taxon key and find their earliest upload, per import, known uploader and ``group_cols``."""
    uploader_names = uploaders.selectExpr(
        "id AS created_by_id", "concat_ws(', ', surname, first_name) AS imported_by"
    )
    return (
        df.filter("import_guid IS NOT NULL AND external_key IS NOT NULL")
        .groupBy("import_guid", "created_by_id", *group_cols)
        .agg(F.min("created_on").alias("date_time"), F.count("*").alias("records"))
        .join(uploader_names, "created_by_id")
    )


def _aggregate_by_import(
    counts: DataFrame, location: Column, output_col: str
) -> DataFrame:
    locations = F.when(
        F.count("place") > 0, F.array_join(F.sort_array(F.collect_set("place")), "; ")
    )
    return (
        counts.withColumn("place", location)
        .groupBy("import_guid", "imported_by")
        .agg(
            F.min("date_time").alias("date_time"),
            locations.alias(output_col),
            F.sum("records").alias("records"),
        )
        .orderBy("date_time", "import_guid", "imported_by")
    )


def summarise_samples(nights: DataFrame) -> DataFrame:
    """Count distinct supplied records per location and night, deduplicating re-uploads and synonyms."""
    record_key = fingerprint(
        *null_text_as_empty(
            ["entered_sref", "entered_sref_system", "external_key", *SETUP]
        )
    )
    sample_cols = ["grid_ref", "date_start", "location_name"]
    return (
        nights.filter(is_supplied() & F.isnotnull("external_key"))
        .withColumn("grid_ref", sample_grid_ref())
        .groupBy(*sample_cols)
        .agg(F.count_distinct(record_key).alias("records"))
        .select(
            *sample_cols,
            F.col("date_start").cast("string").alias("date_start_text"),
            "records",
        )
        .orderBy(*map(F.asc_nulls_last, sample_cols))
    )


def label_nights(
    nights: DataFrame, taxa: DataFrame, terms: DataFrame, uploaders: DataFrame
) -> DataFrame:
    """Return nights with a known taxon, pass definition and uploader, replacing ids with names.

    Private and generated rows are included, so the result is for data administrators only.
    """
    taxon_names = taxa.selectExpr(
        "id AS taxa_taxon_list_id",
        "default_common_name AS common_name",
        "preferred_taxon AS latin_name",
    )
    creators = uploaders.selectExpr(
        "id AS created_by_id", "concat(surname, ', ', first_name) AS creator"
    )
    sensitivity_map = F.create_map(
        *[F.lit(item) for pair in SENSITIVITY_LABELS.items() for item in pair]
    )
    joined = nights.join(taxon_names, "taxa_taxon_list_id").join(
        creators, "created_by_id"
    )
    return (
        decode_labels(joined, terms)
        .filter("pass_definition IS NOT NULL")
        .select(
            "id",
            "common_name",
            "latin_name",
            "location_name",
            F.col("entered_sref").alias("sref"),
            F.try_element_at(sensitivity_map, "sensitivity").alias("sensitivity"),
            "date_start",
            "passes",
            *SETUP_LABELS,
            "notes",
            "occurrence_id",
            "created_on",
            "creator",
            "import_guid",
        )
    )


def label_passes(passes: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return passes that have an import and a known taxon, with the taxon's preferred name."""
    return with_species(passes.filter("import_guid IS NOT NULL"), taxa).select(
        "id",
        "import_guid",
        "species",
        "number_of_bats",
        "detector_identity",
        "date_start",
        "pass_time",
        "lat",
        "lon",
    )
