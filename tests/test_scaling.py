"""Query plan tests: predicate pushdown, broadcast joins, shuffles and data skew."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from refrange.catalogue import discover_jobs
from refrange.functions import filters
from refrange.operators.candidates import score_candidates
from refrange.operators.cohorts import Cohorts
from refrange.operators.envelopes import point_envelope
from refrange.operators.joins import (
    MAX_IN_LIST_VALUES,
    MAX_MAP_ENTRIES,
    join_null_safe,
    join_salted,
    with_lookup_values,
    prefilter_by_batch,
    filter_by_values,
)
from refrange.operators.numbering import with_new_ids, with_row_number
from refrange.operators.rollup import (
    import_status,
    link_passes,
    night_key,
    roll_up,
    with_countable,
    with_night,
)
from refrange.operators.taxonomy import sum_hierarchy
from refrange.plain_sql import load_job_queries
from refrange.schemas import FILTER_COLUMNS
from refrange.sources.store import read_table, read_tables
from refrange.sources.workspace import materialize
from tests.builders import SURVEY_DATE, RUN_TIME, candidate, night, single_pass
from tests.support import QueryRecording, get_executed_plan, settings, values

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Thresholds scaled down so that a few thousand rows count as a hot key.
AGGRESSIVE_SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
NO_AQE_CONF = {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}


def get_largest_task_share(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def add_skewed_rows(df, condition):
    """Skew the DataFrame by appending 200,000 copies of one matching row, each with a new ID."""
    copies = (
        df.filter(condition)
        .limit(1)
        .withColumn("id", F.explode(F.sequence(F.lit(-200_000), F.lit(-1))))
    )
    return materialize(df.union(copies).repartition(8))


def test_cohort_filters_are_pushed_down(spark, typical_dir):
    nights = read_table(spark, typical_dir, "nights")
    cohort = nights.filter(
        filters.within_radius(400_000, 200_000) & filters.within_season_range(150, 160)
    ).select("id")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = re.search(
            r"PushedFilters: \[(.*?)\]", get_executed_plan(cohort)
        )[1]
    for bound in (
        "LessThanOrEqual(easting,500000)",
        "GreaterThanOrEqual(day_of_year,120)",
    ):
        assert bound in pushed_filters


def test_combined_request_bounds_are_pushed_down_to_cohort_scan(spark, make_store):
    base_request = {"kind": "import", "filter_spatial_km": 100}
    requests = [
        base_request | {"id": id, "import_guid": guid} for id, guid in enumerate("ab")
    ]
    store = make_store(
        nights=[night(1), night(2, import_guid="b", easting=500_000)],
        analysis_requests=requests,
    )
    with QueryRecording(spark) as recording:
        discover_jobs()["analyse_imports"](spark, store.folder)
    scans = re.findall(
        r"nights\.parquet.*?PushedFilters: \[(.*)\], ReadSchema",
        "\n".join(recording.plans),
    )
    bounds = (
        "GreaterThanOrEqual(easting,312500)",
        "LessThanOrEqual(easting,600000)",
        "(pass_definition_id,101)",
    )
    assert sorted("In(import_guid" in pushed_filters for pushed_filters in scans) == [
        False,
        True,
        True,
    ]
    assert any(
        all(bound in pushed_filters for bound in bounds) for pushed_filters in scans
    )


@pytest.mark.parametrize("name", ["analyse_imports", "analyse_samples"])
def test_report_scans_nights_three_times_even_with_misdated_rows(
    spark, misdated_dir, name
):
    with QueryRecording(spark) as recording:
        discover_jobs()[name](spark, misdated_dir)
    assert len(recording.scans("nights")) == 3


def test_misdated_night_does_not_affect_estimates_for_other_taxa(spark, make_store):
    nights = [
        night(id, easting=id, date_start=SURVEY_DATE + timedelta(id % 3))
        for id in range(20_000)
    ]
    misdated = [night(-1, 10, day_of_year=1)]
    stores = [
        make_store(nights=nights + extra_nights) for extra_nights in ([], misdated)
    ]
    sizes = [
        discover_jobs()["approx_range_sizes"](spark, store.folder).filter(
            "external_key = 'K15'"
        )
        for store in stores
    ]
    assert values(sizes[0]) == values(sizes[1])


def test_with_countable_spreads_skewed_import_across_tasks(spark, awkward_dir):
    passes = add_skewed_rows(read_table(spark, awkward_dir, "passes"), "NOT processed")
    with settings(spark, NO_AQE_CONF):
        assert (
            get_largest_task_share(
                with_countable(passes, import_status(passes, RUN_TIME))
            )
            < 0.3
        )


def test_cohort_match_spreads_skewed_cell_across_tasks(spark, make_store):
    store = make_store(
        nights=[night(1)], candidates=[candidate(1, 5, filter_spatial_km=100)]
    )
    nights, candidates = store.read_all("nights", "candidates")
    targets = candidates.select(
        "pass_definition_id", *FILTER_COLUMNS, *point_envelope()
    )
    with settings(spark, NO_AQE_CONF):
        matches = Cohorts(targets, ["pass_definition_id"]).match(
            add_skewed_rows(nights, "true")
        )
        assert get_largest_task_share(matches) < 0.3
        assert matches.count() == 200_001


def test_candidate_join_strategy_follows_broadcast_threshold(spark, typical_dir):
    candidates, nights = read_tables(spark, typical_dir, "candidates", "nights")
    cell_join_pattern = r"Join \[(coalesce\()?external_key.*cell"
    assert re.search(
        f"BroadcastHash{cell_join_pattern}",
        get_executed_plan(score_candidates(candidates, nights)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert re.search(
            f"SortMerge{cell_join_pattern}",
            get_executed_plan(score_candidates(candidates, nights)),
        )


def test_aqe_splits_skewed_partition_when_joining_back_aggregate(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, NULL, id) AS key"
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" in get_executed_plan(
            join_null_safe(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_balances_tasks_and_matches_unsalted_join(spark, how):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "array(NULL, 7, id)[id % 3] AS key"
    )
    key_counts = df.groupBy("key").count().filter("NOT key <=> 7 AND NOT key % 2 <=> 0")
    with settings(spark, NO_AQE_CONF):
        salted = join_salted(df, key_counts, ["key"], how)
        assert get_largest_task_share(salted) < 0.25
        assert values(salted) == values(join_null_safe(df, key_counts, ["key"], how))


def test_link_passes_spreads_skewed_night_across_tasks(spark, awkward_dir):
    passes, taxa = read_tables(spark, awkward_dir, "passes", "taxa")
    passes_with_night = materialize(
        with_night(add_skewed_rows(passes, "NOT processed"), taxa)
    )
    night_ids = roll_up(passes_with_night).select(
        night_key().alias("night_key"), F.col("first_pass_id").alias("id")
    )
    with settings(spark, NO_AQE_CONF):
        assert (
            get_largest_task_share(
                link_passes(passes_with_night, night_ids, F.lit(True))
            )
            < 0.3
        )


def test_sum_hierarchy_spreads_skewed_detector_night_across_tasks(spark, awkward_dir):
    nights, taxa = read_tables(spark, awkward_dir, "nights", "taxa")
    nights = add_skewed_rows(
        nights, "easting + northing IS NOT NULL AND import_guid IS NOT NULL"
    )
    with settings(
        spark, {**NO_AQE_CONF, "spark.sql.autoBroadcastJoinThreshold": "20k"}
    ):
        assert (
            get_largest_task_share(
                sum_hierarchy(nights, nights, taxa).filter("passes_summed IS NOT NULL")
            )
            < 0.3
        )


@pytest.mark.parametrize(
    ("entries", "joins"), [(0, 0), (MAX_MAP_ENTRIES, 0), (MAX_MAP_ENTRIES + 1, 2)]
)
def test_lookup_is_inlined_only_up_to_max_map_entries(spark, entries, joins):
    lookup = spark.range(entries).selectExpr("id", "string(id * 2)")
    enriched = with_lookup_values(
        spark.range(99, 100), lookup, {"own": F.col("id"), "absent": -F.col("id")}
    )
    assert get_executed_plan(enriched).count("Join") == joins
    assert values(enriched) == [(99, "198" if entries else None, None)]


@pytest.mark.parametrize("wanted", [0, MAX_IN_LIST_VALUES, MAX_IN_LIST_VALUES + 1])
def test_filter_by_values_uses_join_only_above_in_list_limit(spark, wanted):
    filtered = filter_by_values(spark.range(-5, 1000), spark.range(wanted), "id")
    assert ("Join" in get_executed_plan(filtered)) == (wanted > MAX_IN_LIST_VALUES)
    assert values(filtered) == list(range(wanted))


def test_prefilter_applies_only_to_broadcastable_batch(spark):
    table, batch = spark.range(1000), spark.range(3)
    assert values(prefilter_by_batch(table, batch, "id")) == [0, 1, 2]
    with settings(spark, NO_BROADCAST_CONF):
        assert prefilter_by_batch(table, batch, "id") is table


def test_new_ids_are_unique_and_do_not_depend_on_partitioning(spark):
    def assign_ids(num_partitions):
        keys = spark.range(50_000).toDF("key").repartition(num_partitions)
        return dict(with_new_ids(keys, ["key"], above=2**40).collect())

    ids_by_key = assign_ids(3)
    assert ids_by_key == assign_ids(11)
    assert len(set(ids_by_key.values())) == 50_000
    assert min(ids_by_key.values()) > 2**40


def test_row_numbering_avoids_single_partition_with_unevenly_spaced_keys(spark):
    keys = [-(2**63), *range(5000), *range(2**62, 2**62 + 100), 2**63 - 1]
    numbered = with_row_number(
        spark.createDataFrame([(key,) for key in reversed(keys)], "key long"), "key"
    )
    assert "SinglePartition" not in get_executed_plan(numbered)
    assert values(numbered, "position", "key") == list(enumerate(keys, 1))
    assert with_row_number(spark.range(0), "id").isEmpty()
