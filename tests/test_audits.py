"""Test audits against data quality issues that valid tables never contain."""

from refrange.plans.audits.findings import (
    audit_privacy,
    check_integrity,
    group_overlapping_imports,
)
from tests.builders import night, single_pass
from tests.support import values


def test_each_integrity_violation_is_reported_once(spark, make_store):
    store = make_store(
        nights=[
            night(1),
            night(2, rainfall_id=999),
            night(2, rainfall_id=999),
            night(3, sensitivity=100),
        ],
        new_nights=[night(1, rainfall_id=101), night(4, 777)],
        passes=[
            single_pass(1, night_id=1),
            single_pass(2, night_id=4),
            single_pass(3, updated_by_id=404),
        ],
    )
    assert values(check_integrity(spark, store.folder)) == [
        ("new_nights", 4, "taxa_taxon_list_id", 777),
        ("nights", 2, "id", 2),
        ("nights", 2, "rainfall_id", 999),
        ("nights", 3, "sensitivity", 100),
        ("passes", 2, "night_id", 4),
        ("passes", 3, "updated_by_id", 404),
    ]


def test_private_row_can_be_flagged_as_both_published_and_exposed(spark, make_store):
    nights = [
        night(1, autogenerated=True),
        night(2, import_guid="b"),
        night(3, sensitivity=3, occurrence_id=900),
        night(4, sensitivity=2, easting=412_501),
    ]
    assert values(audit_privacy(spark, make_store(nights=nights).folder)) == [
        (3, "must_withdraw", 3, 900, None),
        (3, "position_exposed", 3, 900, 2),
    ]


def test_overlapping_imports_are_grouped_transitively(spark, make_store):
    chain = [
        night(2 * i + offset, import_guid=f"{i + offset:03d}", location_name=str(i))
        for i in range(150)
        for offset in (0, 1)
    ]
    groups_df = group_overlapping_imports(
        spark, make_store(nights=[*chain, night(999, import_guid="alone")]).folder
    )
    assert values(groups_df.select("family", "family_size").distinct()) == [
        ("000", 151),
        ("alone", 1),
    ]
