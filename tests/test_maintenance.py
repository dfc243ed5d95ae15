"""Test pass rollups, taxonomy aggregation and store maintenance."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from refrange import Store
from refrange.operators.audits import find_pass_link_errors, find_stale_totals
from refrange.plain_sql import expand_placeholders
from refrange.plans import run_time
from refrange.plans.maintenance.checklist import revise_checklist
from refrange.plans.maintenance.passes import (
    upsert_late_passes,
    link_passes_to_nights,
    roll_up_ready,
)
from refrange.plans.studies.patterns import sum_full_taxonomy
from tests.builders import RUN_TIME, TAXA, night, single_pass, taxon
from tests.support import assert_same_rows, contents, create_duckdb_connection, values

MAINTAINED_TABLES = ("nights", "new_nights", "passes", "map_squares")
NEXT_MORNING = {"date_start": date(2023, 6, 2), "pass_time": "02:00:00"}


def totals(store):
    return values(store.read("nights"), "taxa_taxon_list_id", "passes", "passes_summed")


def test_reclassifying_species_moves_pass_totals_to_new_genus(make_store):
    old_parent = night(2, 4, 0, autogenerated=True, occurrence_id=800)
    store = make_store(
        nights=[
            night(1, 13, 6, occurrence_id=900),
            old_parent,
            night(3, 777, external_key="KEPT"),
        ]
    )
    revised_taxa = [
        taxon(13, 15, external_key="NEW") if row["id"] == 13 else row for row in TAXA
    ]
    checklist_df = make_store(taxa=revised_taxa).read("taxa")
    revise_checklist(store, checklist_df, RUN_TIME)
    actual = values(
        store.read("nights"), "external_key", "passes_summed", "occurrence_id"
    )
    assert actual == [("K15", 6, None), ("KEPT", None, None), ("NEW", 6, 900)]
    assert values(store.read("withdrawals"), "occurrence_id") == [800]
    first_run = contents(store, "nights", "withdrawals")
    revise_checklist(store, checklist_df, RUN_TIME + timedelta(days=1))
    assert contents(store, "nights", "withdrawals") == first_run


def test_run_time_defaults_to_now_unless_overridden(monkeypatch):
    assert run_time() == RUN_TIME
    monkeypatch.delenv("REFRANGE_AS_OF")
    assert abs(
        run_time().replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=1)
    assert run_time(RUN_TIME) == RUN_TIME


def test_passes_with_null_created_on_are_rolled_up(make_store):
    assert values(
        roll_up_ready(make_store(passes=[single_pass(1, created_on=None)]), RUN_TIME),
        "passes",
    ) == [1]


def test_pass_links_match_reference_window_query(spark, data_dir, tmp_path):
    reference_sql = expand_placeholders("""
        SELECT id, external_key, night,
               if(taken, min(id) OVER (PARTITION BY taken, night, {{SERIES}}), NULL) AS first_pass_id,
               if(taken, NULL, night_id) AS night_id, taken OR processed AS processed
        FROM ({{_nightly_passes}}) p WHERE p.processed IS NOT TRUE""")
    linked_df = link_passes_to_nights(spark, data_dir, tmp_path)
    without_new_ids_df = linked_df.withColumn(
        "night_id", F.when(F.isnull("first_pass_id"), F.col("night_id"))
    )
    assert_same_rows(
        without_new_ids_df, create_duckdb_connection(data_dir).execute(reference_sql)
    )

    group_ids, new_ids = zip(
        *values(linked_df.select("first_pass_id", "night_id").dropna().distinct())
    )
    before = Store(spark, data_dir)
    after = Store(spark, tmp_path)
    assert (
        len(group_ids)
        == len(set(group_ids))
        == len(set(new_ids) - set(values(before.read("nights"), "id")))
    )
    existing_links_df = (
        before.read("passes").filter("processed").select("id", "night_id")
    )
    assert existing_links_df.exceptAll(
        after.read("passes").select("id", "night_id")
    ).isEmpty()


def test_late_passes_are_upserted_idempotently(make_store):
    processed = [
        single_pass(1, bats=2, processed=True, night_id=7),
        single_pass(2, processed=True, night_id=8),
    ]
    late = [single_pass(3, bats=4), single_pass(4, wind_speed_mph=0)]
    store = make_store(
        passes=processed + late,
        nights=[night(7, passes=2, occurrence_id=900), night(8), night(9)],
    )

    merged_df = upsert_late_passes(store, RUN_TIME)
    actual = values(
        merged_df, "action", "added", "passes", "stored_passes", "occurrence_id"
    )
    assert actual == [("insert", 1, 1, 1, None), ("update", 4, 7, 6, 900)]
    stored_nights = values(store.read("nights"), "id", "passes", "occurrence_id")
    assert stored_nights[:3] == [(7, 6, 900), (8, 1, None), (9, 1, None)]
    assert values(store.read("passes"), "night_id") == [7, 7, 8, stored_nights[3][0]]

    first_run = contents(store, "nights", "passes")
    assert upsert_late_passes(store, RUN_TIME).isEmpty()
    assert contents(store, "nights", "passes") == first_run


def test_yearly_totals_roll_up_deep_hierarchy_with_cycle(spark, make_store):
    cyclic_taxa = [taxon(id, id + 1) for id in range(1, 20)] + [taxon(20, 5)]
    totals_df = sum_full_taxonomy(
        spark, make_store(taxa=cyclic_taxa, nights=[night(1, 1, 3)]).folder
    )
    assert values(totals_df, "taxon_id", "passes", "levels_below") == [
        (id, 3, id - 1) for id in range(1, 21)
    ]
