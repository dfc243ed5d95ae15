"""Reports that score stored nights, for every request in the queue or in a requests DataFrame.

Each request's report is written as CSV to ``reports/request_id=<id>`` in the output folder, ordered by species
and date. Requests rejected for mixing pass definitions are listed under ``refused``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.operators import reports
from refrange.plans.maintenance.links import related_parts
from refrange.plans.maintenance.merged import current_merged_records
from refrange.schemas import META, SETUP_LABELS
from refrange.sources.arrivals import read_import_status
from refrange.sources.csv_files import write_csv
from refrange.sources.store import Store
from refrange.sources.workspace import materialize, make_folder_path, side_by_side

_SCORE_COLUMNS = ("species_key", "species", "passes", "percentile", "activity_level")
_RANGE_COLUMNS = (
    "reference_range_size",
    "location_filter",
    "date_filter",
    "detector_make_filter",
    "temperature_filter",
    "wind_filter",
)
_NIGHT_COLUMNS = ("location_name", "entered_sref", "entered_sref_system", "date_start")
_PASS_COLUMNS = ("detector_identity", "lat", "lon", "date_start", "pass_time")
# Output columns for each report type. The last column is the row identifier.
IMPORT_REPORT_COLUMNS = (
    *_NIGHT_COLUMNS,
    *_SCORE_COLUMNS,
    *SETUP_LABELS,
    *META,
    *_RANGE_COLUMNS,
    "night_id",
)
SAMPLE_REPORT_COLUMNS = (
    *_NIGHT_COLUMNS,
    *_SCORE_COLUMNS,
    *SETUP_LABELS,
    *_RANGE_COLUMNS,
    "night_id",
)
PASS_REPORT_COLUMNS = (
    *_PASS_COLUMNS,
    *_SCORE_COLUMNS,
    *SETUP_LABELS,
    *META,
    *_RANGE_COLUMNS,
    "pass_id",
)
_NIGHT_RESULT_COLUMNS = (
    "night_id",
    "location_name",
    "entered_sref",
    "date_start",
    *_SCORE_COLUMNS,
    "reference_range_size",
)
_PASS_RESULT_COLUMNS = (
    "pass_id",
    "detector_identity",
    "date_start",
    "pass_time",
    *_SCORE_COLUMNS,
    "reference_range_size",
)


def read_report_nights(
    store: Store, imports: DataFrame | None = None
) -> reports.NightSources:
    """Read the nights needed for a report. If ``imports`` is given, prune the target lookup to their partitions."""
    nights = store.read("nights")
    target_nights = store.read_near("nights", imports) if imports else nights
    return reports.NightSources(target_nights, nights, current_merged_records(store))


def read_report_passes(store: Store, imports: DataFrame) -> DataFrame:
    """Read a superset of the passes that reference a night in ``imports``."""
    if (
        not store.has_written("passes")
        or not read_import_status(store).filter("last_night_id IS NOT NULL").isEmpty()
    ):
        return store.read("passes")
    partitions = store.parts_of("passes", imports)
    return store.read(
        "passes",
        partitions
        and [*partitions, *related_parts(store, imports, store.read("shared_nights"))],
    )


def report_on_imports(
    store: Store, requests: DataFrame, output_folder: str, within_species: bool = False
) -> DataFrame:
    """Write a report for each import request and return the main columns of all reports."""
    nights, (taxa, terms) = read_report_nights(store, requests), store.read_all(
        "taxa", "terms"
    )
    targets = reports.build_import_targets(requests, nights.own)
    with side_by_side(store.spark) as submit:
        submit(_write_rejected_requests, targets, output_folder)
        report = reports.format_report(
            reports.score_imports(targets, nights, taxa, within_species),
            requests,
            terms,
        )
    return _write_report(report, IMPORT_REPORT_COLUMNS, output_folder).select(
        "request_id", *_NIGHT_RESULT_COLUMNS
    )


def report_on_samples(
    store: Store, requests: DataFrame, output_folder: str, within_species: bool = False
) -> DataFrame:
    """Write a report for each sample request and return the main columns of all reports."""
    nights, (taxa, terms) = read_report_nights(store), store.read_all("taxa", "terms")
    targets = reports.build_sample_targets(requests, nights.own)
    with side_by_side(store.spark) as submit:
        submit(_write_rejected_requests, targets, output_folder)
        report = reports.format_report(
            reports.score_samples(targets, nights, taxa, within_species),
            requests,
            terms,
        )
    return _write_report(report, SAMPLE_REPORT_COLUMNS, output_folder).select(
        "request_id", *_NIGHT_RESULT_COLUMNS
    )


def report_on_pass_imports(
    store: Store, requests: DataFrame, output_folder: str
) -> DataFrame:
    """Write a report for each pass import request and return the main columns of all reports."""
    nights, (taxa, terms) = read_report_nights(store, requests), store.read_all(
        "taxa", "terms"
    )
    targets = reports.build_import_targets(requests, nights.own)
    scored = reports.score_passes(
        targets, nights, read_report_passes(store, requests), taxa
    )
    report = reports.format_report(scored, requests, terms)
    return _write_report(report, PASS_REPORT_COLUMNS, output_folder).select(
        "request_id", *_PASS_RESULT_COLUMNS
    )


def _write_rejected_requests(targets: DataFrame, folder: str) -> None:
    reason = F.concat(
        F.lit("mixes pass definitions "), F.col("pass_definition_ids").cast("string")
    )
    write_csv(
        reports.refused(targets).select("request_id", reason.alias("reason")),
        f"{folder}/refused",
    )


def _write_report(report: DataFrame, columns: Sequence[str], folder: str) -> DataFrame:
    report = materialize(report.select("request_id", *columns))
    write_csv(
        report,
        f"{folder}/reports",
        order_by=["species", "date_start", columns[-1]],
        folder_per="request_id",
    )
    return report


def read_queued_requests(store: Store, kind: str) -> DataFrame:
    """Read the queued analysis requests of the given kind."""
    return store.read("analysis_requests").filter(F.col("kind") == kind)


def analyse_imports(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run the main report: each night of every requested import, with its percentile and band within its cohort."""
    store = Store.open(spark, data_dir)
    return report_on_imports(
        store,
        read_queued_requests(store, "import"),
        output_folder or make_folder_path(spark, "import-reports"),
    )


def analyse_imports_within_species(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run the main report, ranking each night only within its own taxon so that scarce species can score highly."""
    store = Store.open(spark, data_dir)
    folder = output_folder or make_folder_path(spark, "species-reports")
    return report_on_imports(
        store, read_queued_requests(store, "import"), folder, within_species=True
    )


def analyse_samples(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Score the records of each requested location and night, merging duplicates across imports."""
    store = Store.open(spark, data_dir)
    return report_on_samples(
        store,
        read_queued_requests(store, "sample"),
        output_folder or make_folder_path(spark, "sample-reports"),
    )


def analyse_pass_imports(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Report the individual passes of every requested import, each with its night's total, percentile and band."""
    store = Store.open(spark, data_dir)
    folder = output_folder or make_folder_path(spark, "pass-reports")
    return report_on_pass_imports(
        store, read_queued_requests(store, "pass_import"), folder
    )


def analyse_listed_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each night requested by id against the cohort for the request's location, date and weather."""
    store = Store.open(spark, data_dir)
    return reports.score_listed_nights(
        read_queued_requests(store, "night"), *store.read_all("nights", "taxa")
    )


def check_pass_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each requested import and sample can be analysed, with the reason for any rejection."""
    store = Store.open(spark, data_dir)
    nights = store.read("nights")
    imports = read_queued_requests(store, "import")
    samples = read_queued_requests(store, "sample")
    import_statuses = reports.request_status(
        imports, reports.build_import_targets(imports, nights)
    )
    return import_statuses.union(
        reports.request_status(samples, reports.build_sample_targets(samples, nights))
    )


def cohort_counts_by_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comparable nights for each taxon in every requested import."""
    store = Store.open(spark, data_dir)
    nights, taxa = store.read_all("nights", "taxa")
    return reports.count_by_taxon(
        reports.build_import_targets(read_queued_requests(store, "import"), nights),
        nights,
        taxa,
    )
