"""Aggregate individual passes into nightly counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.functions.dates import timestamp_ntz_literal, pass_night
from refrange.functions.geodesy import is_valid_position
from refrange.functions.keys import FINGERPRINT_BYTES, fingerprint
from refrange.operators.joins import (
    id_block,
    join_by_id,
    join_null_safe,
    join_salted,
    join_salted_blocks,
)
from refrange.operators.positions import locate_passes
from refrange.operators.taxonomy import fill_taxon_key
from refrange.schemas import PUBLIC, SERIES

# An import is considered fully loaded once it has received no new rows for this long.
QUIET_PERIOD = timedelta(minutes=5)
_TAXON_COLUMNS = ("taxa_taxon_list_id", "external_key")


def is_waiting() -> Column:
    """Check whether ``processed`` is explicitly false. A null flag means neither waiting nor processed."""
    return F.col("processed").eqNullSafe(False)


def is_unprocessed() -> Column:
    return is_waiting() | F.isnull("processed")


def has_valid_position() -> Column:
    return is_valid_position(F.col("lat"), F.col("lon"))


def night_key() -> Column:
    """Return a hash key of the night and series shared by a night row's passes. The first half excludes the taxon."""
    return F.concat(
        fingerprint("night", *(name for name in SERIES if name not in _TAXON_COLUMNS)),
        fingerprint(*_TAXON_COLUMNS),
    )


def compute_pass_stats(passes: DataFrame) -> DataFrame:
    """Compute each import's latest creation time, maximum night id and count of ``waiting`` passes.

    ``out_of_range`` counts the waiting passes without a valid position.
    """
    return passes.groupBy("import_guid").agg(
        F.max("created_on").alias("last_created_on"),
        F.max("night_id").alias("last_night_id"),
        F.count_if(is_waiting()).alias("waiting"),
        F.count_if(is_waiting() & ~has_valid_position().eqNullSafe(True)).alias(
            "out_of_range"
        ),
    )


def merge_pass_stats(batch_stats: DataFrame) -> DataFrame:
    """Combine pass statistics from multiple batches into one row per import."""
    max_aggs = (
        F.max(name).alias(name) for name in ("last_created_on", "last_night_id")
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("waiting", "out_of_range"))
    return batch_stats.groupBy("import_guid").agg(*max_aggs, *sum_aggs)


def import_status(
    passes: DataFrame, as_of: datetime, quiet_period: timedelta = QUIET_PERIOD
) -> DataFrame:
    return with_readiness(compute_pass_stats(passes), as_of, quiet_period)


def update_status_after_rollup(status: DataFrame, imports: DataFrame) -> DataFrame:
    """Update the waiting counts in ``status`` after the ready passes of ``imports`` have been rolled up."""
    joined = join_null_safe(
        status,
        imports.selectExpr("import_guid", "true AS rolled_up"),
        ["import_guid"],
        "left",
    )
    return joined.withColumn("waiting", F.expr("if(rolled_up, out_of_range, waiting)"))


def with_readiness(
    pass_stats: DataFrame, as_of: datetime, quiet_period: timedelta = QUIET_PERIOD
) -> DataFrame:
    """Add a ``settled`` flag and a count of ``ready`` passes to each import's statistics.

    A partially loaded file would undercount a night, so no pass is ready until its import's quiet period has
    elapsed. Passes with a null ``import_guid`` are treated as one import and do not block the others.
    """
    is_settled = F.isnull("last_created_on") | (
        F.col("last_created_on") <= timestamp_ntz_literal(as_of - quiet_period)
    )
    ready_count = F.when(
        is_settled, F.col("waiting") - F.col("out_of_range")
    ).otherwise(0)
    return pass_stats.withColumns({"settled": is_settled, "ready": ready_count})


def with_night(passes: DataFrame, taxa: DataFrame) -> DataFrame:
    """Prepare passes for grouping by adding ``night`` and filling missing taxon keys."""
    return fill_taxon_key(passes, taxa).withColumn("night", pass_night())


def with_countable(passes: DataFrame, imports: DataFrame) -> DataFrame:
    """Add a ``countable`` flag for the passes of ``imports``.

    A countable pass has a valid position and is either processed or waiting in a ``settled`` import.
    """
    joined = join_salted(
        passes, imports.select("import_guid", "settled"), ["import_guid"], "left"
    )
    is_countable = (
        F.isnotnull("settled")
        & has_valid_position()
        & (F.col("processed") | (is_waiting() & F.col("settled")))
    )
    return joined.withColumn("countable", is_countable.eqNullSafe(True)).drop("settled")


def night_aggregates() -> list[Column]:
    """Return the per-night aggregates. ``passes`` sums the bats across all ``pass_rows``, so totals are preserved."""
    return [
        F.min("id").alias("first_pass_id"),
        F.count("*").alias("pass_rows"),
        F.sum("number_of_bats").alias("passes"),
    ]


def roll_up(passes: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate passes by night, series and any extra grouping columns."""
    return passes.groupBy("night", *SERIES, *extra_group_cols).agg(*night_aggregates())


def to_night_rows(groups: DataFrame, created_on: Column) -> DataFrame:
    """Add the columns required by the nights table to rolled-up groups."""
    return locate_passes(groups).withColumns(
        {
            "night_key": night_key(),
            "date_start": F.col("night"),
            "day_of_year": F.dayofyear("night"),
            "location_name": F.col("detector_identity"),
            "autogenerated": F.lit(False),
            "created_on": created_on,
            "updated_on": created_on,
        }
    )


def link_passes(passes: DataFrame, nights: DataFrame, condition: Column) -> DataFrame:
    """Return all ``passes``, linking those that match ``condition`` by ``night_key`` and marking them processed."""
    night_ids = nights.filter("night_key IS NOT NULL").selectExpr(
        "night_key", "id AS new_night_id"
    )
    should_update = condition & F.isnotnull("new_night_id")
    updates = {"night_id": F.col("new_night_id"), "processed": F.lit(True)}
    # Other passes only need a short placeholder key that matches no night and keeps adjacent ids co-located.
    keyed = passes.withColumn(
        "night_key",
        F.when(condition, night_key()).otherwise(F.unhex(F.hex(id_block("id")))),
    )
    return (
        join_salted_blocks(
            keyed,
            night_ids,
            "night_key",
            F.substring("night_key", 1, FINGERPRINT_BYTES),
            "left",
        )
        .withColumns(
            {
                name: F.when(should_update, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .select(*passes.columns)
    )


def rebuild_groups(
    partial_rollups: DataFrame, replaced_nights: DataFrame, referenced_nights: DataFrame
) -> DataFrame:
    """Merge ``partial_rollups`` (passes additionally grouped by ``night_id``) into one row per ``night_key``.

    ``former`` holds the id, occurrence id and creation time of the group's predecessor in ``replaced_nights``, if
    any. When a night splits into several groups, the group with its first pass inherits it. When several nights
    merge into one group, a published one is preferred. ``named_sensitivity`` is the maximum sensitivity among the
    sensitive rows of ``referenced_nights`` that the group's passes link to.
    """
    first_pass_ids = partial_rollups.groupBy(F.col("night_id").alias("id")).agg(
        F.min("first_pass_id").alias("first_pass_id")
    )
    predecessor_struct = F.struct(
        F.isnull("occurrence_id").alias("unpublished"),
        "id",
        "occurrence_id",
        "created_on",
    )
    predecessors = first_pass_ids.join(replaced_nights, "id").select(
        "first_pass_id", predecessor_struct.alias("former")
    )
    sensitive_by_night = referenced_nights.filter(
        F.col("sensitivity") > PUBLIC
    ).groupBy(F.col("id").alias("night_id"))
    sensitivities = partial_rollups.join(
        sensitive_by_night.agg(F.max("sensitivity").alias("mark")), "night_id"
    ).select("first_pass_id", "mark")
    return (
        partial_rollups.select(
            night_key().alias("night_key"), "first_pass_id", "passes"
        )
        .join(predecessors, "first_pass_id", "left")
        .join(sensitivities, "first_pass_id", "left")
        .groupBy("night_key")
        .agg(
            F.min("first_pass_id").alias("first_pass_id"),
            F.sum("passes").alias("passes"),
            F.min("former").alias("former"),
            F.max("mark").alias("named_sensitivity"),
        )
    )


def with_series(groups: DataFrame, partial_rollups: DataFrame) -> DataFrame:
    """Add the night and series of each group's first partial rollup. Joining last keeps earlier shuffles narrow."""
    series = partial_rollups.select(
        "first_pass_id", night_key().alias("night_key"), "night", *SERIES
    )
    return join_by_id(series, groups, ["first_pass_id", "night_key"])


def find_late_groups(partial_rollups: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Find the nights that have late-arriving passes.

    ``partial_rollups`` holds passes additionally grouped by ``processed`` and ``night_id``. In the result,
    ``night_id`` is the minimum of the ``stored_ids`` that the group's processed passes link to, or null for a new
    night. ``added`` is the bat count of the late passes and ``passes`` is the total bat count.
    """
    groups = (
        partial_rollups.groupBy("night", *SERIES)
        .agg(
            F.min("first_pass_id").alias("first_pass_id"),
            F.sum(F.when(is_waiting(), F.col("passes"))).alias("added"),
            F.sum("passes").alias("passes"),
        )
        .filter("added IS NOT NULL")
    )
    links = partial_rollups.filter("processed").select(
        night_key().alias("night_key"), "night_id"
    )
    valid_links = links.join(stored_ids, "night_id", "left_semi")
    min_night_ids = valid_links.groupBy("night_key").agg(
        F.min("night_id").alias("night_id")
    )
    return join_null_safe(
        groups.withColumn("night_key", night_key()),
        min_night_ids,
        ["night_key"],
        "left",
    )


def recount_nights(nights: DataFrame, passes: DataFrame) -> DataFrame:
    """Return the ``nights`` linked from ``passes``, with counts recomputed and ``passes_summed`` adjusted to match."""
    counts = passes.groupBy(F.col("night_id").alias("id")).agg(
        F.sum("number_of_bats").alias("recount")
    )
    updates = {
        "passes": F.col("recount"),
        "passes_summed": F.expr("passes_summed + recount - passes"),
    }
    return nights.join(counts, "id").withColumns(updates).select(*nights.columns)
