"""Ranks and quantiles of nightly totals.

A window over the raw nights would sort each reference range in a single task. Totals are counts, so even
billions of nights have only a few thousand distinct values. These operators therefore reduce the nights to a
histogram with a map-side aggregate, run window functions over the histogram, and join the results back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrange.functions.filters import is_supplied
from refrange.functions.scores import (
    BAND_PERCENTILES,
    REPORT_BANDS,
    manual_band,
    report_band,
    report_scores,
    whole_percentile,
)
from refrange.operators.joins import join_null_safe
from refrange.sources.workspace import materialize

# Totals are comparable within the same taxon and pass definition.
TAXON_RANGE_KEY = ("external_key", "pass_definition_id")


def build_histogram(
    nights: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``nights`` per group and ``passes_summed`` value."""
    return nights.groupBy(*group_cols, "passes_summed").agg(
        F.count("*").alias("nights"), *extra_aggs
    )


def nights_below(group_cols: Sequence[str], value_col: str = "passes_summed") -> Column:
    """Count the nights in a histogram group with a strictly lower value. Nulls sort last."""
    cumulative_window = Window.partitionBy(*group_cols).orderBy(
        F.asc_nulls_last(value_col)
    )
    ties_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    return F.sum("nights").over(cumulative_window) - F.sum("nights").over(ties_window)


def group_size(group_cols: Sequence[str]) -> Column:
    """Return the total number of nights in a histogram group."""
    return F.sum("nights").over(Window.partitionBy(*group_cols))


def fraction_below(count_below: Column, range_size: Column) -> Column:
    """Return the fraction of the other nights in a range that rank lower, or 0 for a single-night range."""
    return count_below / F.greatest(range_size - 1, F.lit(1))


def percent_rank(group_cols: Sequence[str]) -> Column:
    """Compute the ``percent_rank`` of the underlying nights from their histogram."""
    return fraction_below(nights_below(group_cols), group_size(group_cols))


def build_rank_table(nights: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the percent rank (``fraction``) of each distinct total within each group."""
    return build_histogram(nights, group_cols).select(
        *group_cols, "passes_summed", percent_rank(group_cols).alias("fraction")
    )


def rank_nationally(nights: DataFrame) -> DataFrame:
    """Add each night's rank within its pass definition, both across all taxa and within its own taxon."""
    ranks = build_histogram(nights, TAXON_RANGE_KEY).withColumns(
        {
            "fraction": percent_rank(["pass_definition_id"]),
            "species_percentile": F.when(
                F.isnotnull("external_key"),
                whole_percentile(percent_rank(TAXON_RANGE_KEY)),
            ),
        }
    )
    ranked = join_null_safe(
        nights, materialize(ranks.drop("nights")), [*TAXON_RANGE_KEY, "passes_summed"]
    )
    return ranked.withColumns(
        {
            **report_scores(F.col("fraction")),
            "species_level": manual_band(F.col("species_percentile")),
        }
    )


def compute_band_thresholds(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's 20th, 40th, 60th and 80th percentile totals (nearest-rank method) from a histogram."""
    cumulative_nights = F.sum("nights").over(
        Window.partitionBy(*group_cols).orderBy("passes_summed")
    )
    cumulative_histogram = histogram.withColumns(
        {"reached": cumulative_nights, "size": group_size(group_cols)}
    )
    thresholds = [
        F.expr(
            f"min(passes_summed) FILTER (WHERE reached * 100 >= size * {percent}) AS p{percent}"
        )
        for percent in BAND_PERCENTILES
    ]
    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum("nights").alias("nights"),
        *thresholds,
        F.max("passes_summed").alias("highest"),
    )


def summarise_sites(nights: DataFrame) -> DataFrame:
    """Count supplied nights in each national band, with their median percentile, per import, location and taxon."""
    valid_nights = nights.dropna(subset=["external_key", "passes_summed"])
    site_key = ["import_guid", "location_name", *TAXON_RANGE_KEY]
    ranks = materialize(
        build_rank_table(valid_nights, TAXON_RANGE_KEY).withColumn(
            "band", report_band(F.col("fraction"))
        )
    )
    band_counts = [
        F.sum(F.when(F.col("band") == band, F.col("nights")).otherwise(0)).alias(
            band.replace("/", "_")
        )
        for band in REPORT_BANDS
    ]
    return (
        build_histogram(valid_nights.filter(is_supplied()), site_key)
        .join(ranks, [*TAXON_RANGE_KEY, "passes_summed"])
        .groupBy(*site_key)
        .agg(
            F.sum("nights").alias("nights"),
            *band_counts,
            (F.percentile("fraction", 0.5, F.col("nights")) * 100).alias(
                "median_percentile"
            ),
            F.max("passes_summed").alias("max_passes"),
        )
    )
