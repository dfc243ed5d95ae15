"""The command line: one subcommand for each thing that is done to a store."""

from __future__ import annotations

import inspect
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from refrange.catalogue import discover_jobs
from refrange.functions.filters import DEFAULT_RADIUS_KM
from refrange.functions.grid import DEGREES_SYSTEM, GRID_SYSTEM
from refrange.operators.cohorts import Filters
from refrange.operators.publication import (
    OCCURRENCE_ATTRIBUTES,
    SAMPLE_ATTRIBUTES,
    PublicationSettings,
)
from refrange.operators.receiving import PUBLIC_TABLES
from refrange.plans import run_time, service
from refrange.plans.analysis import single, species
from refrange.plans.ingest import imports
from refrange.plans.ingest.migration import migrate_archive
from refrange.plans.listings import exports, fetches
from refrange.plans.maintenance.checklist import revise_checklist
from refrange.plans.maintenance.layout import lay_out, merge_files
from refrange.plans.maintenance.merged import merge_records
from refrange.plans.maintenance.nights import save_nights
from refrange.plans.maintenance.retraction import retract_superseded
from refrange.plans.maintenance.scheduled import maintain
from refrange.plans.maintenance.summaries import summarise_ranges
from refrange.plans.publication.publish import (
    correct_published,
    export_published,
    publish,
)
from refrange.plans.publication.scheduled import run_publication
from refrange.plans.publication.upkeep import synchronise, withdraw
from refrange.schemas import BLURRED, PRIVATE, PUBLIC, TABLE_SCHEMAS
from refrange.session import build_session
from refrange.sources.csv_files import write_csv
from refrange.sources.literals import create_single_row_df, create_standard_terms
from refrange.sources.store import Store
from refrange.streaming import (
    distribution,
    ingest,
    publication,
    reference_set,
    scores,
    sessions,
    totals,
)
from refrange.streaming.runner import Source

STREAMS = {
    "pass-ingest": ingest.start_pass_ingest,
    "reference-set": reference_set.start_reference_set,
    "nights": totals.start_nights,
    "taxon-totals": totals.start_taxon_totals,
    "upload-sessions": sessions.start_upload_sessions,
    "candidate-scores": scores.start_candidate_scores,
    "publication": publication.start_publication,
    "distribution": distribution.start_distribution,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        store = (
            Store(spark, options.store)
            if options.creates
            else Store.open(spark, options.store)
        )
        options.run(store, options)
    except (ValueError, FileNotFoundError) as problem:
        parser.exit(1, f"refrange: {problem}\n")


def _init(store: Store, options: Namespace) -> None:
    """Start a store with the standard vocabularies and a Parquet table of taxa."""
    if not store.read("terms").isEmpty():
        raise ValueError(f"{store.folder} is a store already.")
    with store.commit() as change:
        change.replace("terms", create_standard_terms(store.spark))
        for table in ("taxa", "uploaders"):
            if path := getattr(options, table):
                change.replace(table, store.spark.read.parquet(path))


def _migrate(store: Store, options: Namespace) -> None:
    """Start a store from an archive in older layouts."""
    migrate_archive(store.spark, options.archive, store.folder).groupBy(
        "source_table", "layout"
    ).count().show()


def _import_file(store: Store, options: Namespace) -> None:
    """Import one CSV file of nightly counts or single passes."""
    chosen = (
        options.checklist,
        options.system,
        options.pass_definition,
        options.sensitivity,
    )
    upload = imports.Upload(
        options.import_guid, options.kind, options.as_of, options.uploader, *chosen
    )
    imports.import_file(store, options.file, upload)
    counts = service.line_counts(store)
    counts.filter(counts.import_guid == upload.import_guid).show(truncate=False)


def _import_folder(store: Store, options: Namespace) -> None:
    """Import a landing folder, whose lines name their import and line number."""
    run = (
        imports.import_night_folder
        if options.kind == "nights"
        else imports.import_pass_folder
    )
    run(
        store.spark,
        options.folder,
        store.folder,
        imports.Lookups.read(store.spark, store.folder),
    )


def _save_nights(store: Store, options: Namespace) -> None:
    """Check, place and store a Parquet table of new and edited nights."""
    save_nights(store, store.spark.read.parquet(options.table)).groupBy(
        "reasons"
    ).count().show(truncate=False)


def _revise_checklist(store: Store, options: Namespace) -> None:
    """Re-key all nights and passes to a new Parquet table of taxa, and renew their parents and totals."""
    revise_checklist(store, store.spark.read.parquet(options.taxa), options.as_of)


def _maintain(store: Store, options: Namespace) -> None:
    """Rebuild the imports that have new nights or settled passes."""
    print(
        "The store was brought up to date."
        if maintain(store, options.as_of)
        else "There was nothing to do."
    )


def _retract(store: Store, options: Namespace) -> None:
    """Remove the imports that a later one repeats in full, and withdraw their published records."""
    retract_superseded(store, _get_receiver_store(store, options))
    store.read("retracted_imports").show(truncate=False)


def _fetch_import(store: Store, options: Namespace) -> None:
    """Show the stored nights or passes of one import, or write them as Parquet."""
    _show_or_write_parquet(
        fetches.fetch_import(store, options.import_guid, options.kind), options
    )


def _fetch_cohort(store: Store, options: Namespace) -> None:
    """Show the nights that are comparable with one record, or write them as Parquet."""
    record = (options.taxon_key, options.pass_definition, _build_visit(options))
    _show_or_write_parquet(
        fetches.fetch_cohort(store, *record, _filters(options)), options
    )


def _analyse_import(store: Store, options: Namespace) -> None:
    """Score the nights of one import."""
    _show_or_write_csv(
        single.analyse_import(
            store, options.import_guid, _filters(options), options.within_species
        ),
        options,
    )


def _analyse_passes(store: Store, options: Namespace) -> None:
    """Give each pass of one import the score of its night."""
    _show_or_write_csv(
        single.analyse_pass_import(store, options.import_guid, _filters(options)),
        options,
    )


def _analyse_sample(store: Store, options: Namespace) -> None:
    """Score the records of one place and night."""
    sample = (options.grid_ref, options.date, options.location)
    _show_or_write_csv(
        single.analyse_sample(
            store, *sample, _filters(options), options.within_species
        ),
        options,
    )


def _analyse_nights(store: Store, options: Namespace) -> None:
    """Score nights, given by id, among those around a place and date."""
    _show_or_write_csv(
        single.analyse_ids(
            store, options.ids, _build_visit(options), _filters(options)
        ),
        options,
    )


def _score(store: Store, options: Namespace) -> None:
    """Score one count that is not in the store."""
    count = (options.taxon_key, options.passes, options.pass_definition)
    scored = single.analyse_record(
        store, *count, _build_visit(options), _filters(options)
    )
    if scored.status == "invalid":
        raise ValueError(
            "A weather filter needs the temperature or wind speed to compare with."
        )
    print(scored.summary or "No stored night is comparable. Try wider filters.")


def _score_import(store: Store, options: Namespace) -> None:
    """Score one import under the default filters, each night within its own taxon."""
    nights = species.nights_of(
        store, create_single_row_df(store.spark, import_guid=options.import_guid)
    )
    _show_or_write_parquet(species.species_scores(store, nights), options)


def _export_nights(store: Store, options: Namespace) -> None:
    """Write all nights, private ones included, as CSV."""
    exports.export_nights(store.spark, store.folder, options.output)


def _export_passes(store: Store, options: Namespace) -> None:
    """Write the single passes of one import, or of all, as CSV."""
    exports.export_within_night_passes(
        store.spark, store.folder, options.output, options.import_guid
    )


def _publish(store: Store, options: Namespace) -> None:
    """Publish the nights that are due."""
    publish(store, _build_publication_settings(options), options.limit)


def _correct_published(store: Store, options: Namespace) -> None:
    """Bring the published records of edited nights up to date, blurring those that have become sensitive."""
    correct_published(store, _build_publication_settings(options))


def _update_receiver(store: Store, options: Namespace) -> None:
    """One scheduled run for the receiving database: withdraw and correct, and once a day add new records."""
    run_publication(
        store,
        _get_receiver_store(store, options),
        _build_publication_settings(options),
        options.as_of,
    )


def _export_published(store: Store, options: Namespace) -> None:
    """Write the published samples, occurrences and attributes as plain Parquet."""
    export_published(store, options.output)


def _sync(store: Store, options: Namespace) -> None:
    """Add to the receiving database what it lacks, and correct records that no longer match their night."""
    synchronise(
        store, _get_receiver_store(store, options), _build_publication_settings(options)
    ).groupBy("action").count().show()


def _withdraw(store: Store, options: Namespace) -> None:
    """Take private and generated nights out of the published tables and the receiving database."""
    withdraw(store, _get_receiver_store(store, options), options.also_listed)


def _export_receiver(store: Store, options: Namespace) -> None:
    """Write the receiving database's samples, occurrences and values as plain Parquet."""
    export_published(store, options.output, PUBLIC_TABLES)


def _run(store: Store, options: Namespace) -> None:
    """Import the waiting uploads, maintain, report, and publish to the store's own tables or to a receiver."""
    service.run_service(
        store,
        options.as_of,
        _build_publication_settings(options),
        options.receiver and _get_receiver_store(store, options),
    )


def _stream(store: Store, options: Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    source = Source(
        options.source,
        options.files_per_batch,
        options.poll_every,
        options.partitions,
        options.format,
    )
    STREAMS[options.stream](source, store).awaitTermination()


def _lay_out(store: Store, options: Namespace) -> None:
    """Partition the nights and passes that the store was supplied with, so that jobs can read single imports."""
    lay_out(store)


def _merge_records(store: Store, options: Namespace) -> None:
    """Merge the copies among the nights once for all reports. From then on, maintenance keeps them merged."""
    merge_records(store)


def _summarise_ranges(store: Store, options: Namespace) -> None:
    """Count the nights by taxon, place, day and total for scoring. From then on, maintenance keeps the counts."""
    summarise_ranges(store)


def _compact(store: Store, options: Namespace) -> None:
    """Rewrite a table that has gathered many small files."""
    merge_files(store, options.table)


def _job(store: Store, options: Namespace) -> None:
    """Run any job by name without changing the store, and show its result or write it as Parquet."""
    job = discover_jobs()[options.job]
    timing = (
        {"as_of": options.as_of} if "as_of" in inspect.signature(job).parameters else {}
    )
    _show_or_write_parquet(job(store.spark, store.folder, **timing), options)


def _show_or_write_parquet(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show()


def _show_or_write_csv(report: DataFrame, options: Namespace) -> None:
    if options.output:
        write_csv(report, options.output)
    else:
        report.show()


def _filters(options: Namespace) -> Filters:
    radius_km = None if options.anywhere else options.radius_km
    return Filters(
        radius_km,
        not options.any_season,
        options.make,
        options.same_temperature,
        options.same_wind,
    )


def _build_visit(options: Namespace) -> single.Visit:
    return single.Visit(
        options.date, options.place, options.system, options.temperature, options.wind
    )


def _build_publication_settings(options: Namespace) -> PublicationSettings:
    attributes = (options.sample_attributes, options.occurrence_attributes)
    return PublicationSettings(
        options.website_id, options.survey_id, *attributes, dict(options.definition_id)
    )


def _get_receiver_store(store: Store, options: Namespace) -> Store:
    return Store.open(store.spark, options.receiver) if options.receiver else store


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="refrange", description="Reference ranges for acoustic bat records."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_groups: Callable, creates: bool = False
    ) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run, creates=creates)
        subparser.add_argument("--store", required=True, help="the folder of the store")
        for add_options in option_groups:
            add_options(subparser.add_argument)
        return subparser.add_argument

    add = command(_init, creates=True)
    add("--taxa", required=True, help="Parquet table of names")
    add("--uploaders", help="Parquet table of accounts")
    command(_migrate, creates=True)(
        "archive", help="folder with <table>/layout_<number> subfolders"
    )
    command(_import_file, _time_option, _kind_option, _upload_options)("file")
    command(_import_folder, _kind_option)("folder")
    command(_save_nights)("table")
    command(_revise_checklist, _time_option)("taxa")
    command(_maintain, _time_option)
    command(_retract, _receiver_option)
    command(_fetch_import, _kind_option, _parquet_option)("import_guid")
    add = command(_fetch_cohort, _filter_options, _visit_options, _parquet_option)
    add("taxon_key")
    add("--pass-definition", type=int, required=True, help="term id")
    command(_analyse_import, _filter_options, _report_option, _species_option)(
        "import_guid"
    )
    command(_analyse_passes, _filter_options, _report_option)("import_guid")
    add = command(_analyse_sample, _filter_options, _report_option, _species_option)
    add("grid_ref")
    add("date", type=date.fromisoformat)
    add("--location", help="the location name, if the sample has one")
    command(_analyse_nights, _filter_options, _visit_options, _report_option)(
        "ids", type=int, nargs="+"
    )
    add = command(_score, _filter_options, _visit_options)
    add("taxon_key")
    add("passes", type=int)
    add("--pass-definition", type=int, required=True, help="term id")
    command(_score_import, _parquet_option)("import_guid")
    command(_export_nights)("output", help="new folder")
    add = command(_export_passes)
    add("output", help="new folder")
    add("--import-guid")
    command(_publish, _publication_options)(
        "--limit", type=int, help="publish at most this many nights"
    )
    command(_correct_published, _publication_options)
    command(_update_receiver, _time_option, _publication_options, _receiver_option)
    command(_export_published)("output", help="new folder")
    command(_sync, _publication_options, _receiver_option)
    add = command(_withdraw, _receiver_option)
    add(
        "--also-listed",
        action="store_true",
        help="also take out the occurrences listed in the withdrawals table",
    )
    command(_export_receiver)("output", help="new folder")
    add = command(_run, _time_option, _publication_options)
    add("--receiver", help="the folder of a receiving database's public_* tables")
    add = command(_stream)
    add("stream", choices=STREAMS)
    add("--source", required=True, help="the folder in which files arrive")
    add("--format", choices=("parquet", "csv"), default=Source.file_format)
    add("--files-per-batch", type=int, default=Source.files_per_batch)
    add("--poll-every", help="keep running, at an interval such as '1 minute'")
    add("--partitions", type=int, help="shuffle partitions for each batch")
    command(_lay_out)
    command(_merge_records)
    command(_summarise_ranges)
    command(_compact)("table", choices=TABLE_SCHEMAS, metavar="table")
    add = command(_job, _time_option, _parquet_option)
    add(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    return parser


def _parquet_option(add: Callable) -> None:
    add(
        "--output",
        help="new folder for the rows as Parquet; default: show the first ones",
    )


def _time_option(add: Callable) -> None:
    add(
        "--as-of",
        type=datetime.fromisoformat,
        default=run_time(),
        help="the run time; default: now, in UTC",
    )


def _receiver_option(add: Callable) -> None:
    add(
        "--receiver",
        help="the store with the public_* tables, attribute ids included; default: this one",
    )


def _kind_option(add: Callable) -> None:
    add("--kind", choices=("nights", "passes"), required=True)


def _report_option(add: Callable) -> None:
    add(
        "--output",
        help="new folder for the report as CSV; default: show the first rows",
    )


def _species_option(add: Callable) -> None:
    add("--within-species", action="store_true", help="rank each taxon on its own")


def _upload_options(add: Callable) -> None:
    add("--uploader", type=int, required=True, help="account id")
    add(
        "--import-guid",
        default=str(uuid.uuid4()),
        help="give the same one to repeat an import safely",
    )
    add("--checklist", type=int, help="look species up in this taxon list only")
    add(
        "--system",
        choices=(GRID_SYSTEM, DEGREES_SYSTEM),
        help="for lines that name none",
    )
    add("--pass-definition", type=int, help="term id, for lines that name none")
    add(
        "--sensitivity",
        type=int,
        choices=(PUBLIC, BLURRED, PRIVATE),
        help="for lines that name none",
    )


def _filter_options(add: Callable) -> None:
    add("--radius-km", type=int, default=DEFAULT_RADIUS_KM, help="default: %(default)s")
    add("--anywhere", action="store_true", help="compare with nights at any distance")
    add(
        "--any-season",
        action="store_true",
        help="compare with nights at any time of year",
    )
    add("--make", type=int, help="compare with this make of detector only (term id)")
    add(
        "--same-temperature",
        action="store_true",
        help="compare with nights within 2 degrees only",
    )
    add(
        "--same-wind", action="store_true", help="compare with nights within 2 mph only"
    )


def _visit_options(add: Callable) -> None:
    add("--date", type=date.fromisoformat, required=True)
    add(
        "--place", required=True, help="a grid reference, or degrees like '51.5N 2.25W'"
    )
    add("--system", choices=(GRID_SYSTEM, DEGREES_SYSTEM), default=GRID_SYSTEM)
    add("--temperature", type=float, help="degrees Celsius at sunset")
    add("--wind", type=int, help="mph at sunset")


def _publication_options(add: Callable) -> None:
    add("--website-id", type=int, required=True)
    add("--survey-id", type=int, required=True)
    add("--sample-attributes", nargs="*", default=SAMPLE_ATTRIBUTES, metavar="COLUMN")
    add(
        "--occurrence-attributes",
        nargs="*",
        default=OCCURRENCE_ATTRIBUTES,
        metavar="COLUMN",
    )
    add(
        "--definition-id",
        nargs=2,
        type=int,
        action="append",
        default=[],
        metavar=("OURS", "THEIRS"),
    )
