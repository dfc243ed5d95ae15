"""Score candidates: manually entered counts that are compared with the stored nights but never added to them.

A candidate's cohort is the nights that match its taxon, pass definition and filters, including autogenerated and
duplicate rows. Its season window wraps around the year boundary.
"""

from __future__ import annotations

from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.functions import filters
from refrange.functions.scores import (
    MIN_RELIABLE_RANGE_SIZE,
    manual_band,
    whole_percentile,
)
from refrange.functions.text import ordinal
from refrange.operators.cohorts import Cohorts, build_filter_conditions
from refrange.operators.envelopes import point_envelope
from refrange.operators.joins import filter_by_values
from refrange.operators.lookups import decode_labels
from refrange.operators.ranking import TAXON_RANGE_KEY, build_histogram, nights_below
from refrange.schemas import COHORT_COLUMNS, FILTER_COLUMNS

# Search radii, tried in this order before the distance filter is dropped.
NEAR_KM, FAR_KM = 100, 200


def score_candidates(candidates: DataFrame, nights: DataFrame) -> DataFrame:
    """Add each candidate's cohort size (``filtercount``) and its ``percentile`` and activity band in that cohort.

    The percentile is the rank that the candidate would have if it were added to the cohort.
    """
    counts = _matches(_targets(candidates), nights).groupBy("candidate_id")
    counts = counts.agg(
        F.count("*").alias("filtercount"),
        F.count_if(_is_below_candidate()).alias("below"),
    )
    percentile = whole_percentile(F.col("below") / F.col("filtercount"))
    return (
        candidates.withColumnRenamed("id", "candidate_id")
        .join(counts, "candidate_id", "left")
        .withColumns(
            {"percentile": percentile, "activity_level": manual_band(percentile)}
        )
        .fillna(0, "filtercount")
        .drop("below")
    )


def get_cohort_nights(candidates: DataFrame, nights: DataFrame) -> DataFrame:
    """Return the nights in each candidate's cohort, as ``candidate_id`` followed by all night columns."""
    taxon_nights = filter_by_values(
        nights, candidates.select("external_key").distinct(), "external_key"
    )
    cohorts = Cohorts(_targets(candidates), same=TAXON_RANGE_KEY, wrap_season=True)
    return cohorts.match(taxon_nights).select("candidate_id", *nights.columns)


def explain_scores(scored: DataFrame, terms: DataFrame) -> DataFrame:
    """Build text summaries of scored candidates, with a ``status`` of ``scored``, ``empty`` or ``invalid``.

    A candidate is invalid if it enables a weather filter but the corresponding value is null.
    """
    is_invalid = F.expr(
        "(filter_temp AND temperature_c IS NULL) OR (filter_wind AND wind_speed_mph IS NULL)"
    )
    cohort_size = F.col("filtercount")
    annotated = decode_labels(scored, terms, ["filter_detector_make"]).withColumns(
        {
            "status": F.when(is_invalid, "invalid")
            .when(cohort_size == 0, "empty")
            .otherwise("scored"),
            "filtercount": F.when(is_invalid, None).otherwise(cohort_size),
            "ordinal": ordinal(F.col("percentile")),
            "small_range": F.when(
                cohort_size > 0, cohort_size < MIN_RELIABLE_RANGE_SIZE
            ),
        }
    )
    return annotated.withColumn(
        "summary", F.when(F.col("status") == "scored", _summary_text())
    ).select(
        "candidate_id",
        "status",
        "filtercount",
        "percentile",
        "ordinal",
        "activity_level",
        "small_range",
        "summary",
    )


def _summary_text() -> Column:
    def format_range(template: str, name: str, margin: int) -> Column:
        return F.format_string(
            template,
            F.try_subtract(name, F.lit(margin)),
            F.try_add(name, F.lit(margin)),
        )

    detector_make = F.coalesce(
        "filter_detector_make", F.col("filter_detector_make_id").cast("string")
    )
    active_filters = F.concat_ws(
        "; ",
        F.lit("same taxon and pass definition"),
        F.when(
            F.col("filter_date"),
            f"within {filters.SEASON_DAYS} days of the date, in any year",
        ),
        F.when(
            F.isnotnull("filter_spatial_km"),
            F.format_string("within %s km", "filter_spatial_km"),
        ),
        F.when(
            detector_make.isNotNull(),
            F.format_string("detector make %s", detector_make),
        ),
        F.when(
            F.col("filter_temp"),
            format_range(
                "temperature %s to %s °C", "temperature_c", filters.TEMPERATURE_MARGIN_C
            ),
        ),
        F.when(
            F.col("filter_wind"),
            format_range(
                "wind %s to %s mph", "wind_speed_mph", filters.WIND_MARGIN_MPH
            ),
        ),
    )
    return F.format_string(
        "%s, %s at %s: %s %s. That is %s activity, at the %s percentile of %s comparable %s (%s).%s",
        F.coalesce("species", "external_key"),
        F.col("date_start").cast("string"),
        "entered_sref",
        "passes",
        F.when(F.col("passes") == 1, "pass").otherwise("passes"),
        "activity_level",
        "ordinal",
        "filtercount",
        F.when(F.col("filtercount") == 1, "night").otherwise("nights"),
        active_filters,
        F.when(
            F.col("small_range"),
            " So few nights give only a rough score; wider filters may help.",
        ).otherwise(""),
    )


def build_reference_ranges(candidates: DataFrame, nights: DataFrame) -> DataFrame:
    """Build a histogram of each candidate's cohort: the number of nights at each total and the number below it."""
    counts = build_histogram(
        _matches(_targets(candidates), nights),
        ["candidate_id"],
        F.min("id").alias("first_night_id"),
    )
    return counts.withColumn("nights_below", nights_below(["candidate_id"]))


def build_filter_funnel(candidates: DataFrame, nights: DataFrame) -> DataFrame:
    """Count the nights remaining for each candidate as its filters are applied cumulatively.

    The first three steps ignore location, so they use counts pre-aggregated by taxon and day. Only the
    nights within the radius are joined at row level.
    """
    targets = _targets(candidates)
    conditions = build_filter_conditions(wrap_season=True)
    nights_by_day = nights.groupBy(
        "external_key", F.col("pass_definition_id").alias("definition"), "day_of_year"
    )
    same_definition = F.col("definition") == F.col("pass_definition_id")
    national_counts = (
        nights_by_day.agg(F.count("*").alias("nights"))
        .join(targets, "external_key")
        .groupBy("candidate_id")
        .agg(
            F.sum("nights").alias("same_taxon"),
            _count_nights_where(same_definition).alias("after_definition"),
            _count_nights_where(same_definition & conditions["season"]).alias(
                "after_season"
            ),
        )
    )
    remaining_filters = ("make", "temperature", "wind")
    cumulative_conditions = accumulate(
        (conditions[name] for name in remaining_filters), and_
    )
    local_counts = _matches(targets, nights, only=("season", "radius")).groupBy(
        "candidate_id"
    )
    local_counts = local_counts.agg(
        F.count("*").alias("after_radius"),
        *[
            F.count_if(condition).alias(f"after_{name}")
            for name, condition in zip(remaining_filters, cumulative_conditions)
        ],
    )
    return _join_counts(targets, national_counts, local_counts)


def widen_until_reliable(
    candidates: DataFrame, nights: DataFrame, min_nights: int = MIN_RELIABLE_RANGE_SIZE
) -> DataFrame:
    """Score each candidate in the narrowest of four ranges with at least ``min_nights``, falling back to the widest.

    The stages are: in season within 100 km, in season within 200 km, in season anywhere, and any night.
    """
    targets = _targets(candidates).withColumns(
        {"filter_spatial_km": F.lit(FAR_KM), "filter_date": F.lit(True)}
    )

    def build_stage_aggs(stage: int, condition: Column) -> list[Column]:
        cohort_size = _count_nights_where(condition)
        below_count = _count_nights_where(condition & _is_below_candidate())
        return [cohort_size.alias(f"size_{stage}"), below_count.alias(f"below_{stage}")]

    is_near = filters.within_radius(F.col("x_avg"), F.col("y_avg"), NEAR_KM)
    local_counts = _matches(targets, nights, only=("season", "radius")).withColumn(
        "nights", F.lit(1)
    )
    local_counts = local_counts.groupBy("candidate_id").agg(
        *build_stage_aggs(1, is_near), *build_stage_aggs(2, F.lit(True))
    )
    in_season = filters.within_season_circular(F.col("doy_from"))
    national_counts = build_histogram(nights, [*TAXON_RANGE_KEY, "day_of_year"]).join(
        targets, list(TAXON_RANGE_KEY)
    )
    national_counts = national_counts.groupBy("candidate_id").agg(
        *build_stage_aggs(3, in_season), *build_stage_aggs(4, F.lit(True))
    )

    stage = F.coalesce(
        *[
            F.when(F.col(f"size_{number}") >= min_nights, number)
            for number in (1, 2, 3)
        ],
        F.lit(4),
    )
    cohort_size, below_count = (
        F.element_at(F.array(*[f"{name}_{n}" for n in (1, 2, 3, 4)]), stage)
        for name in ("size", "below")
    )
    return _join_counts(targets, local_counts, national_counts).select(
        "candidate_id",
        stage.alias("stage"),
        cohort_size.alias("filtercount"),
        whole_percentile(F.try_divide(below_count, cohort_size)).alias("percentile"),
    )


def _targets(candidates: DataFrame) -> DataFrame:
    candidate_cols = [
        F.col("id").alias("candidate_id"),
        F.col("passes").alias("candidate_passes"),
    ]
    return candidates.select(
        *candidate_cols, *TAXON_RANGE_KEY, *FILTER_COLUMNS, *point_envelope()
    )


def _matches(
    targets: DataFrame, nights: DataFrame, only: tuple[str, ...] | None = None
) -> DataFrame:
    cohorts = Cohorts(targets, same=TAXON_RANGE_KEY, wrap_season=True, only=only)
    return cohorts.match(
        nights.select("id", "external_key", "passes_summed", *COHORT_COLUMNS)
    )


def _is_below_candidate() -> Column:
    return F.col("passes_summed") < F.col("candidate_passes")


def _count_nights_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("nights")))


def _join_counts(targets: DataFrame, *counts: DataFrame) -> DataFrame:
    """Left join the count tables on ``candidate_id``, filling missing counts with zero."""
    joined = targets.select("candidate_id")
    for table in counts:
        joined = joined.join(table, "candidate_id", "left")
    return joined.fillna(0)
