"""Publication tests: published records, privacy exclusions and idempotency."""

import pyarrow.parquet as pq
import pytest
from refrange.plans.publication.previews import (
    public_distribution_atlas,
    publish_attributes,
    publish_samples,
)
from tests.builders import night, single_pass
from tests.support import values

BARN_LOCATION = {
    "entered_sref": "SU 12345 34567",
    "easting": 412_345,
    "northing": 134_567,
    "location_name": "Old barn",
}
NIGHTS = [
    night(1, location_name="Pond"),
    night(2, 10, location_name="Pond"),
    night(
        3, sensitivity=2, notes="Old barn loft", site_name="Old barn", **BARN_LOCATION
    ),
    night(4, sensitivity=2, easting=None),
    night(5, autogenerated=True),
    night(6, occurrence_id=5_000_000_000),
]
PRIVATE_NIGHT = night(7, 14, sensitivity=3, detector_model="Hidden")


def test_atlas_excludes_private_rows(spark, make_store):
    high_activity_night = night(8, passes=500, sensitivity=3)
    stores = [
        make_store(nights=NIGHTS + extra_nights)
        for extra_nights in ([], [PRIVATE_NIGHT, high_activity_night])
    ]
    atlases = [public_distribution_atlas(spark, store.folder) for store in stores]
    assert values(atlases[0]) == values(atlases[1]) != []
