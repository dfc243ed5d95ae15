"""Scoring stored nights against their reference ranges, for a whole table of requests at once.

A request names its target and carries the filter switches. Its cohort is the nights that pass the filters
around the target's envelope. Target rows must pass them too, so some can be absent from their own report.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.functions.filters import SEASON_DAYS, optional_filter, is_supplied
from refrange.functions.grid import has_position
from refrange.functions.scores import ranks_below, report_scores, whole_percentile
from refrange.functions.text import format_yes_no
from refrange.operators.cohorts import Cohorts, matches_filters
from refrange.operators.duplicates import merge_copies, merged_records
from refrange.operators.envelopes import (
    SAMPLE_KEY,
    compute_envelopes,
    point_envelope,
    sample_location,
    with_sample_key,
)
from refrange.operators.joins import join_null_safe, join_salted, filter_by_values
from refrange.operators.lookups import decode_labels, with_species
from refrange.operators.ranking import fraction_below, build_histogram, percent_rank
from refrange.schemas import COHORT_COLUMNS, FILTER_COLUMNS, META, RECORD, SETUP
from refrange.sources.workspace import materialize, side_by_side

FILTERS_EXCEPT_MAKE = ("season", "radius", "temperature", "wind")
# What a report shows of a record, apart from its taxon.
_OBSERVATION_KEY = tuple(
    name for name in RECORD if name not in ("taxa_taxon_list_id", "autogenerated")
)
# Passes alike in all of these share one line of a report.
_PASS_LINE_KEY = (
    "detector_identity",
    "lat",
    "lon",
    "date_start",
    "pass_time",
    "species_key",
    "species",
    *SETUP,
    *META,
)


class NightSources(NamedTuple):
    """Where a report finds its rows: ``own`` has at least the targets', and ``all`` the cohorts'.

    ``merged`` is the result of ``merged_records`` for all the nights, if that is at hand.
    """

    own: DataFrame
    all: DataFrame
    merged: DataFrame | None = None


def build_import_targets(requests: DataFrame, nights: DataFrame) -> DataFrame:
    """Requests that name an import, each with its envelope, once for each of its pass definitions."""
    return _targets(requests, _of_imports(nights, requests), ["import_guid"])


def build_sample_targets(requests: DataFrame, nights: DataFrame) -> DataFrame:
    """Requests that name a sample, each with its envelope, once for each of its pass definitions."""
    named = requests.withColumn("sample_location", sample_location())
    return _targets(named, _samples_on_dates(nights, requests), SAMPLE_KEY)


def _targets(requests: DataFrame, nights: DataFrame, key: Sequence[str]) -> DataFrame:
    asked = requests.selectExpr("id AS request_id", *key, *FILTER_COLUMNS)
    # The season is taken from the same column that the filter tests, so no target row can fall outside it.
    found = compute_envelopes(
        nights.join(asked, list(key), "left_semi"), *key, day=F.col("day_of_year")
    )
    return materialize(
        asked.join(found, list(key)).withColumn(
            "pass_definition_id", F.explode("pass_definition_ids")
        )
    )


def _of_imports(nights: DataFrame, wanted: DataFrame) -> DataFrame:
    return filter_by_values(nights, wanted, "import_guid")


def _samples_on_dates(nights: DataFrame, wanted: DataFrame) -> DataFrame:
    """Name the samples of just those nights whose date is wanted, which spares most of the text work."""
    return with_sample_key(filter_by_values(nights, wanted, "date_start"))


def refused(targets: DataFrame) -> DataFrame:
    """The requests that get no report because their target mixes pass definitions."""
    first_definition = F.col("pass_definition_id") == F.array_min("pass_definition_ids")
    return targets.filter(~F.col("analysable") & first_definition).select(
        "request_id", "pass_definition_ids"
    )


def request_status(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Whether each request is ``analysable``, has ``mixed_definitions`` or has ``no_target``."""
    found = targets.select("request_id", "analysable", "pass_definition_ids").distinct()
    status = F.when(F.col("analysable"), "analysable").when(
        ~F.col("analysable"), "mixed_definitions"
    )
    return (
        requests.selectExpr("id AS request_id", "kind")
        .join(found, "request_id", "left")
        .select(
            "request_id",
            "kind",
            status.otherwise("no_target").alias("status"),
            "pass_definition_ids",
        )
    )


def score_imports(
    targets: DataFrame,
    nights: NightSources,
    taxa: DataFrame,
    within_species: bool = False,
) -> DataFrame:
    """Score the supplied nights of requested imports.

    Copies within an import merge, while a re-upload stays a night of its own. All taxa rank together unless
    ``within_species`` is set. Synonyms recorded side by side share a line.
    """
    targets = targets.filter("analysable")
    key = [*RECORD, *META, "import_guid"]
    with side_by_side(targets.sparkSession) as start:
        counts = start(
            _build_merged_histogram, targets, nights, "import", within_species
        )
        own = _get_target_records(
            _of_imports(nights.own, targets), targets, ["import_guid"], key, taxa
        )
    ranked, sizes = _rank_records(own, counts.result(), taxa, within_species)
    lines = ranked.groupBy("request_id", *_OBSERVATION_KEY, *META, "species_key").agg(
        F.min("night_id").alias("night_id"),
        F.max("species").alias("species"),
        *_max_score_aggregates(),
    )
    return _with_range_sizes_and_scores(lines, sizes)


def score_samples(
    targets: DataFrame,
    nights: NightSources,
    taxa: DataFrame,
    within_species: bool = False,
) -> DataFrame:
    """Score the supplied nights of requested samples. Copies merge even across imports."""
    targets = targets.filter("analysable")
    with side_by_side(targets.sparkSession) as start:
        counts = start(
            _build_merged_histogram, targets, nights, "sample", within_species
        )
        own = _get_target_records(
            _samples_on_dates(nights.own, targets), targets, SAMPLE_KEY, RECORD, taxa
        )
    ranked, sizes = _rank_records(own, counts.result(), taxa, within_species)
    lines = ranked.groupBy(
        "request_id", *_OBSERVATION_KEY, "species_key", "species"
    ).agg(F.min("night_id").alias("night_id"), *_max_score_aggregates())
    return _with_range_sizes_and_scores(lines, sizes, "left").fillna(
        0, "reference_range_size"
    )


def score_passes(
    targets: DataFrame, nights: NightSources, passes: DataFrame, taxa: DataFrame
) -> DataFrame:
    """Give the single passes of requested imports the total and rank of their night. Nothing is merged first.

    ``passes`` repeats the night's total on each of its lines, so that column must not be summed.
    """
    matches = _build_cohorts(targets).match(
        nights.all.select("id", *COHORT_COLUMNS, "external_key", "passes_summed")
    )
    own = _get_target_nights(_of_imports(nights.own, targets), targets, ["import_guid"])
    own = own.selectExpr("request_id", "id AS night_id", "passes_summed")
    counts = materialize(build_histogram(matches, ["request_id", "external_key"]))
    ranks = counts.select(
        "request_id", "passes_summed", percent_rank(["request_id"]).alias("fraction")
    ).distinct()
    ranked = join_salted(
        own, ranks, ["request_id", "passes_summed"], spread_by="night_id"
    )
    # With their size measured, ranked nights that prove few are broadcast, and the passes are not shuffled.
    linked = join_salted(
        with_species(passes.dropna(subset=["night_id"]), taxa),
        materialize(ranked),
        ["night_id"],
    )
    lines = linked.groupBy("request_id", *_PASS_LINE_KEY).agg(
        F.min("id").alias("pass_id"), *_max_score_aggregates()
    )
    return _with_range_sizes_and_scores(lines, _range_sizes(counts, "nights"))


def score_listed_nights(
    requests: DataFrame, nights: DataFrame, taxa: DataFrame
) -> DataFrame:
    """Rank each request's night, generated or not, among all nights around the request's place, date and weather."""
    listed = with_species(nights, taxa).selectExpr(
        "id AS night_id",
        "date_start AS night",
        "species",
        "passes_summed AS listed_total",
        "autogenerated",
    )
    asked = requests.select(
        F.col("id").alias("request_id"), "night_id", *FILTER_COLUMNS, *point_envelope()
    )
    targets = materialize(
        filter_by_values(listed, asked, "night_id").join(asked, "night_id")
    )
    counts = (
        Cohorts(targets, same=[], wrap_season=True, only=FILTERS_EXCEPT_MAKE)
        .match(nights.select("id", *COHORT_COLUMNS, "passes_summed"))
        .groupBy("request_id")
        .agg(
            F.count("*").alias("size"),
            F.count_if(
                ranks_below(F.col("passes_summed"), F.col("listed_total"))
            ).alias("below"),
            F.bool_or(F.col("id") == F.col("night_id")).alias("in_own_cohort"),
        )
    )
    percentile = whole_percentile(fraction_below(F.col("below"), F.col("size")))
    return targets.join(counts.filter("in_own_cohort"), "request_id").select(
        "request_id",
        "night_id",
        "night",
        "species",
        F.col("listed_total").alias("passes_summed"),
        percentile.alias("percentile"),
        "autogenerated",
    )


def count_by_taxon(targets: DataFrame, nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """For each requested import, the cohort rows of the taxa that it recorded, under their current keys."""
    named = with_species(nights, taxa).select(
        "id", *COHORT_COLUMNS, "external_key", "species_key"
    )
    return (
        _build_cohorts(targets, only=FILTERS_EXCEPT_MAKE)
        .match(named)
        .filter(F.array_contains("taxon_keys", F.col("external_key")))
        .groupBy("request_id", F.col("species_key").alias("external_key"))
        .agg(F.count("*").alias("filtercount"))
    )


def format_report(
    scored: DataFrame, requests: DataFrame, terms: DataFrame
) -> DataFrame:
    """Add what a written report shows beside the scores: labels, Yes or No for flags, and the filters used."""
    used = requests.select(
        F.col("id").alias("request_id"),
        F.col("filter_spatial_km").alias("location_filter"),
        format_yes_no(F.col("filter_date")).alias("date_filter"),
        format_yes_no(F.isnotnull("filter_detector_make_id")).alias(
            "detector_make_filter"
        ),
        format_yes_no(F.col("filter_temp")).alias("temperature_filter"),
        format_yes_no(F.col("filter_wind")).alias("wind_filter"),
    )
    flags = {
        name: format_yes_no(F.col(name))
        for name in ("roost_within_25m", "activity_elevated_by_roost")
    }
    return decode_labels(scored, terms).withColumns(flags).join(used, "request_id")


def _build_cohorts(targets: DataFrame, only: Sequence[str] | None = None) -> Cohorts:
    return Cohorts(
        targets.drop("import_guid", *SAMPLE_KEY), same=["pass_definition_id"], only=only
    )


def _get_target_nights(
    nights: DataFrame, targets: DataFrame, named_by: Sequence[str]
) -> DataFrame:
    """Each request's target rows that are in its cohort."""
    return nights.join(targets, [*named_by, "pass_definition_id"]).filter(
        matches_filters()
    )


def _get_target_records(
    nights: DataFrame,
    targets: DataFrame,
    named_by: Sequence[str],
    key: Sequence[str],
    taxa: DataFrame,
) -> DataFrame:
    """The same for the supplied rows merged by ``key``. They are merged once, however often they are asked for."""
    named = nights.filter(is_supplied()).join(targets, list(named_by), "left_semi")
    records = merge_copies(
        named, sorted({*key, *named_by}), F.min("day_of_year").alias("day_of_year")
    )
    return materialize(
        with_species(_get_target_nights(records, targets, named_by), taxa)
    )


def _build_merged_histogram(
    targets: DataFrame, nights: NightSources, report: str, by_taxon: bool
) -> DataFrame:
    """Each request's merged cohort, summed up by total and by key. Any merging is done once for all the requests."""
    cohorts = _build_cohorts(targets)
    merged = nights.merged or merged_records(cohorts.narrow(nights.all), [report])
    season = (F.col("doy_from") - SEASON_DAYS, F.col("doy_to") + SEASON_DAYS)
    earlier, later = (
        F.isnotnull(day)
        & optional_filter(F.col("filter_date"), F.col(day).between(*season))
        for day in ("outdone_before", "outdone_after")
    )
    units = merged.filter(F.col("report") == report).withColumn(
        "id", F.xxhash64("record", "import_guid")
    )
    by = ["request_id", "external_key", *["taxa_taxon_list_id"] * by_taxon]
    matches = cohorts.match(units).filter(~earlier & ~later)
    return materialize(
        build_histogram(matches, by, F.count_if(has_position()).alias("located"))
    )


def _rank_records(
    records: DataFrame, counts: DataFrame, taxa: DataFrame, within_species: bool
) -> tuple[DataFrame, DataFrame]:
    """The ``records`` with the ``fraction`` that a merged histogram gives them, and its range sizes by taxon."""
    ranked = counts.filter("external_key IS NULL")
    by = ["request_id"]
    if within_species:
        ranked = with_species(ranked, taxa)
        by = [*by, "species_key"]
    ranks = ranked.select(
        *by, "passes_summed", percent_rank(by).alias("fraction")
    ).distinct()
    return join_null_safe(records, ranks, [*by, "passes_summed"]), _range_sizes(
        counts, "located"
    )


def _range_sizes(counts: DataFrame, counted: str) -> DataFrame:
    by_taxon = counts.groupBy("request_id", F.col("external_key").alias("species_key"))
    return by_taxon.agg(F.sum(counted).alias("reference_range_size")).filter(
        "species_key IS NOT NULL"
    )


def _with_range_sizes_and_scores(
    lines: DataFrame, sizes: DataFrame, how: str = "inner"
) -> DataFrame:
    sized = join_null_safe(lines, sizes, ["request_id", "species_key"], how)
    return sized.withColumns(report_scores(F.col("fraction")))


def _max_score_aggregates() -> list[Column]:
    return [F.max("passes_summed").alias("passes"), F.max("fraction").alias("fraction")]
