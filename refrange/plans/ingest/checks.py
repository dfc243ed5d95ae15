"""Import validation steps, each exposed as a report over all pending upload lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.operators.lookups import build_pick_lists, resolve_lookups
from refrange.operators.positions import georeference
from refrange.operators.validation import (
    prepare_lines,
    validate_nights,
    validate_passes,
)
from refrange.plans.ingest.imports import Lookups, check_night_lines, check_pass_lines
from refrange.schemas import LINE_KEY, TERMLIST_BY_LABEL
from refrange.sources.store import read_tables


def validate_night_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploaded nightly counts, returning each line's invalid field names and main parsed values."""
    validated = validate_nights(_read_prepared_lines(spark, data_dir, "night_uploads"))
    return validated.select(
        *LINE_KEY, "errors", "sensitivity", "date_start", "day_of_year", "passes"
    )


def validate_pass_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploaded individual passes, returning each line's invalid field names and main parsed values."""
    validated = validate_passes(_read_prepared_lines(spark, data_dir, "pass_uploads"))
    return validated.select(
        *LINE_KEY,
        "errors",
        "lat",
        "lon",
        "sensitivity",
        "date_start",
        "pass_time",
        "number_of_bats",
    )


def resolve_upload_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each uploaded line's species and labels to ids, and list the fields with no unique match."""
    lookup_columns = ("species", *TERMLIST_BY_LABEL)
    nights = _read_prepared_lines(
        spark, data_dir, "night_uploads", *lookup_columns
    ).withColumn("kind", F.lit("nights"))
    passes = _read_prepared_lines(
        spark, data_dir, "pass_uploads", *lookup_columns
    ).withColumn("kind", F.lit("passes"))
    term_id_columns = [f"{label}_id" for label in TERMLIST_BY_LABEL]
    return resolve_lookups(
        nights.union(passes), *read_tables(spark, data_dir, "taxa", "terms")
    ).select(
        "kind",
        *LINE_KEY,
        "taxa_taxon_list_id",
        "external_key",
        *term_id_columns,
        "unresolved",
    )


def georeference_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national grid and Web Mercator coordinates of each uploaded nightly count."""
    georeferenced = georeference(
        _read_prepared_lines(
            spark, data_dir, "night_uploads", "entered_sref", "entered_sref_system"
        )
    )
    point = F.when(F.col("status") == "located", F.col("geom"))
    return georeferenced.select(
        *LINE_KEY,
        "status",
        "easting",
        "northing",
        point["x"].alias("x"),
        point["y"].alias("y"),
    )


def summarise_upload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid line count and first line number for each file and rejection reason."""
    night_lines, pass_lines = read_tables(
        spark, data_dir, "night_uploads", "pass_uploads"
    )
    lookups = Lookups.read(spark, data_dir)
    select_exprs = [*LINE_KEY, "explode_outer(reasons) AS reason"]
    night_reasons = check_night_lines(night_lines, lookups).selectExpr(
        "'nights' AS kind", *select_exprs
    )
    pass_reasons = check_pass_lines(pass_lines, lookups).selectExpr(
        "'passes' AS kind", *select_exprs
    )
    by_reason = (
        night_reasons.union(pass_reasons)
        .filter("reason IS NOT NULL")
        .groupBy("kind", "import_guid", "reason")
    )
    return by_reason.agg(
        F.count("*").alias("lines"), F.min("line_no").alias("first_line")
    )


def load_pick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred entries of every vocabulary and checklist in display order."""
    return build_pick_lists(*read_tables(spark, data_dir, "terms", "taxa"))


def _read_prepared_lines(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    lines, uploads = read_tables(spark, data_dir, table, "uploads")
    return prepare_lines(
        lines.select(*LINE_KEY, *columns) if columns else lines, uploads
    )
