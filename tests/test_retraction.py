"""Tests for retracting imports that are fully contained in a later import."""

import random
from datetime import timedelta

from refrange import Store
from refrange.operators.containment import find_superseded_imports
from refrange.plans.maintenance.retraction import (
    retract_superseded,
    retract_superseded_imports,
)
from tests.builders import (
    ARRIVAL_TIME,
    PUBLIC_ATTRIBUTES,
    night,
    public_occurrence,
    public_sample,
    single_pass,
    write_tables,
)
from tests.support import QueryRecording, read_parquet_rows, stopping_at_commit, values


def uploads(record_sets):
    """Build night rows with one import per record set, giving each pair of imports the same timestamp."""
    return [
        night(
            0,
            easting=record,
            import_guid=f"{index:04d}",
            created_on=ARRIVAL_TIME + timedelta(hours=index // 2),
        )
        for index, records in enumerate(record_sets)
        for record in records
    ]


def find_pairs_naive(sets):
    superset_indices = (
        [j for j in range(i + 1, len(sets)) if records <= sets[j]]
        for i, records in enumerate(sets)
    )
    return [
        (f"{i:04d}", f"{matches[-1]:04d}")
        for i, matches in enumerate(superset_indices)
        if matches
    ]


def test_latest_superset_matches_naive_pairwise_comparison(make_store):
    rng = random.Random(5)
    sets = [set(rng.sample(range(9), rng.randint(1, 6))) for _ in range(400)]
    nights = make_store(nights=uploads(sets) * 2 + [night(0, import_guid=None)]).read(
        "nights"
    )
    assert values(find_superseded_imports(nights)) == find_pairs_naive(sets)


def test_duplicate_and_cumulative_uploads_avoid_join_explosion(spark, make_store):
    duplicate_sets = [{-1, -2}] * 1500
    cumulative_sets = [set(range(size)) for size in range(1, 60)]
    sets = [*duplicate_sets, {-1, -2, -3}, *cumulative_sets, {-1}, {-2}]
    rows = uploads(sets)
    with QueryRecording(spark) as recording:
        assert values(
            find_superseded_imports(make_store(nights=rows).read("nights"))
        ) == find_pairs_naive(sets)
    assert 0 < max(recording.joined()) <= len(rows)


def test_retraction_cascades_to_passes_and_public_records_but_skips_pending_imports(
    spark, make_store, tmp_path
):
    import_guids = ["a", "edited", "left", "waiting", "z"]
    nights = [
        night(id, import_guid=guid, occurrence_id=id)
        for id, guid in enumerate(import_guids, 1)
    ]
    store = make_store(
        nights=[
            *nights,
            night(6, 4, autogenerated=True),
            night(7, 10, import_guid="z"),
        ],
        new_nights=[night(3, import_guid="edited")],
        passes=[
            single_pass(1, processed=True, night_id=1),
            single_pass(2, processed=None, import_guid="waiting"),
        ],
    )
    public_tables = {
        "public_attributes": PUBLIC_ATTRIBUTES,
        "public_samples": [public_sample(id) for id in (1, 5)],
        "public_occurrences": [public_occurrence(id, id) for id in (1, 5)],
        "public_values": [
            {"id": id, "attribute_id": 3, "owner_id": id} for id in (1, 5)
        ],
    }
    public_store = Store(spark, write_tables(tmp_path, **public_tables))
    with stopping_at_commit(after=True):
        retract_superseded(store, public_store)
    notes_before_retry = store.journal.notes()
    retract_superseded(store, public_store)
    assert store.journal.notes() == notes_before_retry
    assert [
        row["id"] for row in read_parquet_rows(tmp_path) if "owner_type" not in row
    ] == [5, 5, 5]
    assert values(retract_superseded_imports(spark, store.folder)) == [
        ("a", False, "z", 2, 1, 1, 0, 0),
        ("edited", True, None, 0, 0, 0, 1, 0),
        ("left", True, None, 0, 0, 0, 1, 0),
        ("waiting", True, None, 0, 0, 0, 1, 1),
        ("z", False, None, 0, 0, 0, 2, 0),
    ]
