"""Analyses of manually entered counts (candidates). These jobs never add a candidate to the nights table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refrange.operators.candidates import (
    explain_scores,
    build_filter_funnel,
    build_reference_ranges,
    score_candidates,
    widen_until_reliable,
)
from refrange.sources.store import read_tables


def analyse_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's percentile and band, with a text summary and a warning if its range is small."""
    candidates, nights, terms = read_tables(
        spark, data_dir, "candidates", "nights", "terms"
    )
    return explain_scores(score_candidates(candidates, nights), terms)


def candidate_reference_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's reference range as a distribution of nightly totals, for charts and verification."""
    return build_reference_ranges(*read_tables(spark, data_dir, "candidates", "nights"))


def candidate_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nights remaining after each of a candidate's filters, to show which one shrinks its range."""
    return build_filter_funnel(*read_tables(spark, data_dir, "candidates", "nights"))


def widen_small_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate after widening its filters until its cohort has at least 1,000 nights."""
    return widen_until_reliable(*read_tables(spark, data_dir, "candidates", "nights"))
