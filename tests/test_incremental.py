"""Test that incremental processing matches batch results and that its cost scales with the change, not the history."""

from collections import Counter
from datetime import timedelta

import pytest
from refrange.plain_sql import load_job_queries
from refrange.plans.analysis.single import Visit
from refrange.plans.listings.fetches import fetch_cohort, fetch_import
from refrange.streaming import distribution, totals
from refrange.streaming.runner import Source
from tests.builders import RUN_TIME, night, single_pass, write_rows
from tests.support import QueryRecording, values

ROWS_PER_PART = 200


@pytest.mark.parametrize(
    ("start", "table", "row", "most"),
    [
        (totals.start_nights, "passes", single_pass, 3),
        (totals.start_taxon_totals, "new_nights", night, 1),
        (distribution.start_distribution, "new_nights", night, 2),
    ],
)
def test_rows_written_by_single_row_batch_are_independent_of_history_size(
    spark, make_store, tmp_path, start, table, row, most
):
    store, rows_written = make_store(), []
    for first_id, size in ((0, 100), (100, 1), (1000, 1000), (2000, 1)):
        rows = [
            row(id, import_guid=str(id % 50), detector_model=str(id))
            for id in range(first_id, first_id + size)
        ]
        write_rows(tmp_path / f"{first_id}.parquet", table, rows)
        with QueryRecording(spark) as recording:
            start(Source(str(tmp_path)), store).awaitTermination()
        rows_written.append(recording.written())
    assert rows_written[1] == rows_written[3] == most and rows_written[2] >= 1000


def test_partial_sums_are_compacted_when_import_is_idle_and_again_after_late_rows(
    make_store, tmp_path
):
    store = make_store()

    def ingest_batch(minute, *import_guids):
        rows = [
            single_pass(10 * minute + i, import_guid=guid)
            for i, guid in enumerate(import_guids)
        ]
        write_rows(tmp_path / f"{minute}.parquet", "passes", rows)
        now = RUN_TIME + timedelta(minutes=minute)
        totals.start_nights(
            Source(str(tmp_path)), store, lambda: now
        ).awaitTermination()
        partial_counts = Counter(
            values(store.read("partial_live_nights"), "import_guid")
        )
        return (
            values(store.read("live_nights"), "import_guid", "passes"),
            partial_counts,
        )

    assert ingest_batch(0, None, "b") == ([], {None: 1, "b": 1})
    assert ingest_batch(5, "b") == ([(None, 1)], {"b": 2})
    assert ingest_batch(6, None) == ([(None, 1)], {"b": 2, None: 1})
    assert values(totals.current_nights(store), "import_guid", "passes") == [
        (None, 2),
        ("b", 2),
    ]
    assert ingest_batch(20, "c") == ([(None, 2), ("b", 2)], {"c": 1})
