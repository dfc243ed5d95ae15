"""Analyses of a single target, specified by function arguments instead of a queued request."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from refrange.functions.grid import GRID_SYSTEM
from refrange.operators import reports
from refrange.operators.candidates import explain_scores, score_candidates
from refrange.operators.cohorts import Filters
from refrange.operators.positions import georeference
from refrange.plans.analysis.reports import (
    IMPORT_REPORT_COLUMNS,
    PASS_REPORT_COLUMNS,
    SAMPLE_REPORT_COLUMNS,
    read_report_nights,
    read_report_passes,
)
from refrange.schemas import ANALYSIS_REQUESTS, CANDIDATES, conform_to_schema
from refrange.sources.literals import create_single_row_df
from refrange.sources.store import Store


class MixedPassDefinitions(ValueError):
    """Raised when a target uses more than one pass definition, so no single reference range applies."""


@dataclass(frozen=True)
class Visit:
    """The night, location and weather of a recording. The location is a grid reference or EPSG:4326 coordinates."""

    date_start: date
    entered_sref: str
    entered_sref_system: str = GRID_SYSTEM
    temperature_c: float | None = None
    wind_speed_mph: int | None = None


def analyse_import(
    store: Store,
    import_guid: str,
    filters: Filters = Filters(),
    within_species: bool = False,
) -> DataFrame:
    """Return the report for one import's nights, ordered by species and date."""
    request = _build_request(store.spark, filters, import_guid=import_guid)
    nights, (taxa, terms) = read_report_nights(store, request), store.read_all(
        "taxa", "terms"
    )
    targets = _require_single_pass_definition(
        reports.build_import_targets(request, nights.own)
    )
    return _format_sorted_report(
        reports.score_imports(targets, nights, taxa, within_species),
        request,
        terms,
        IMPORT_REPORT_COLUMNS,
    )


def analyse_sample(
    store: Store,
    grid_ref: str,
    night: date,
    location_name: str | None = None,
    filters: Filters = Filters(),
    within_species: bool = False,
) -> DataFrame:
    """Return the report for one location and night, ordered by species."""
    nights, (taxa, terms) = read_report_nights(store), store.read_all("taxa", "terms")
    request = _build_request(
        store.spark,
        filters,
        grid_ref=grid_ref,
        date_start=night,
        location_name=location_name,
    )
    targets = _require_single_pass_definition(
        reports.build_sample_targets(request, nights.own)
    )
    return _format_sorted_report(
        reports.score_samples(targets, nights, taxa, within_species),
        request,
        terms,
        SAMPLE_REPORT_COLUMNS,
    )


def analyse_pass_import(
    store: Store, import_guid: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the report for one import's individual passes, ordered by species and date."""
    request = _build_request(store.spark, filters, import_guid=import_guid)
    nights, (taxa, terms) = read_report_nights(store, request), store.read_all(
        "taxa", "terms"
    )
    scored = reports.score_passes(
        reports.build_import_targets(request, nights.own),
        nights,
        read_report_passes(store, request),
        taxa,
    )
    return _format_sorted_report(scored, request, terms, PASS_REPORT_COLUMNS)


def analyse_ids(
    store: Store, night_ids: Sequence[int], visit: Visit, filters: Filters = Filters()
) -> DataFrame:
    """Score the given stored nights against the visit's cohort and return them ordered by date."""
    night_requests = _build_request(
        store.spark, filters, **_georeference_visit(store.spark, visit)
    ).withColumn(
        "night_id", F.explode(F.lit(sorted(set(night_ids))).cast("array<bigint>"))
    )
    scored = reports.score_listed_nights(
        night_requests.withColumn("id", F.col("night_id")),
        *store.read_all("nights", "taxa"),
    )
    return scored.drop("request_id").orderBy("night", "night_id")


def analyse_record(
    store: Store,
    external_key: str,
    passes: int,
    pass_definition_id: int,
    visit: Visit,
    filters: Filters = Filters(),
) -> Row:
    """Score one manually entered count without storing it."""
    nights, taxa, terms = store.read_all("nights", "taxa", "terms")
    species = (
        taxa.filter(F.col("external_key") == external_key)
        .agg(F.min("preferred_taxon"))
        .first()[0]
    )
    count_fields = {
        "external_key": external_key,
        "passes": passes,
        "pass_definition_id": pass_definition_id,
    }
    candidate = build_candidate(
        store.spark, visit, filters, species=species, **count_fields
    )
    return explain_scores(score_candidates(candidate, nights), terms).first()


def build_candidate(
    spark: SparkSession, visit: Visit, filters: Filters, **columns: object
) -> DataFrame:
    """Build a single-row DataFrame with the schema of the candidates table."""
    return conform_to_schema(
        create_single_row_df(
            spark,
            **columns,
            **_georeference_visit(spark, visit),
            **filters.as_switches(),
        ),
        CANDIDATES,
    )


def _build_request(
    spark: SparkSession, filters: Filters, **target: object
) -> DataFrame:
    return conform_to_schema(
        create_single_row_df(spark, **target, **filters.as_switches()),
        ANALYSIS_REQUESTS,
    )


def _georeference_visit(spark: SparkSession, visit: Visit) -> dict[str, object]:
    spatial_ref = {
        "entered_sref": visit.entered_sref.strip(),
        "entered_sref_system": visit.entered_sref_system.upper(),
    }
    position = georeference(create_single_row_df(spark, **spatial_ref)).first()
    if position.status not in ("located", "off_grid"):
        raise ValueError(
            f"Cannot read {visit.entered_sref!r} as a place in system {visit.entered_sref_system}."
        )
    return {**asdict(visit), "easting": position.easting, "northing": position.northing}


def _require_single_pass_definition(targets: DataFrame) -> DataFrame:
    if rejected_target := reports.refused(targets).first():
        raise MixedPassDefinitions(
            f"The target mixes pass definitions {rejected_target.pass_definition_ids}."
        )
    return targets


def _format_sorted_report(
    scored: DataFrame, request: DataFrame, terms: DataFrame, columns: Sequence[str]
) -> DataFrame:
    report = reports.format_report(scored, request, terms).select(*columns)
    return report.orderBy(F.asc_nulls_last("species"), "date_start", columns[-1])
