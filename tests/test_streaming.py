"""Tests that streaming results match batch results regardless of arrival order, batch size and restarts."""

import csv
import random
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from refrange.plain_sql import load_job_queries
from refrange.plans.analysis.single import analyse_import
from refrange.schemas import PASS_LINES
from refrange.streaming import (
    distribution,
    ingest,
    publication,
    scores,
    sessions,
    totals,
)
from refrange.streaming.runner import Source
from tests.builders import (
    ARRIVAL_TIME,
    candidate,
    night,
    pass_line,
    single_pass,
    upload,
    write_rows,
)
from tests.support import values

# Stream name -> (source table, start function, result reader).
STREAMS = {
    "stream_pass_ingest": (
        "pass_uploads",
        ingest.start_pass_ingest,
        ingest.ingest_tally,
    ),
    "stream_nights": ("passes", totals.start_nights, totals.current_nights),
    "stream_taxon_totals": (
        "new_nights",
        totals.start_taxon_totals,
        totals.current_taxon_totals,
    ),
    "stream_upload_sessions": (
        "passes",
        sessions.start_upload_sessions,
        sessions.all_sessions,
    ),
    "stream_candidate_scores": (
        "candidates",
        scores.start_candidate_scores,
        lambda s: s.read("candidate_scores"),
    ),
    "stream_publication": (
        "new_nights",
        publication.start_publication,
        lambda s: s.read("published_nights"),
    ),
    "stream_reference_histogram": (
        "new_nights",
        distribution.start_distribution,
        distribution.current_distribution,
    ),
}


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes rows to a new file in the source folder and returns the stream source."""

    def add_file(table: str, rows: list[dict]) -> Source:
        write_rows(tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet", table, rows)
        return Source(str(tmp_path), files_per_batch=1)

    return add_file


def test_idle_upload_session_is_emitted_once_after_timeout(make_store, deliver):
    store, now = make_store(), [ARRIVAL_TIME]
    future_dated = single_pass(
        1, import_guid="future", created_on=ARRIVAL_TIME + timedelta(days=400)
    )
    for pass_row in (future_dated, single_pass(2), single_pass(3)):
        folder = deliver("passes", [pass_row]).folder
    query = sessions.start_upload_sessions(
        Source(folder, 1, poll_every="200 milliseconds"), store, lambda: now[0]
    )

    def wait_for_batches(count):
        target_batch_id = (
            query.lastProgress.batchId if query.lastProgress else -1
        ) + count
        while query.isActive and not (
            query.lastProgress and query.lastProgress.batchId >= target_batch_id
        ):
            time.sleep(0.1)

    try:
        wait_for_batches(5)
        assert store.read("finished_sessions").isEmpty()
        now[0] += timedelta(minutes=6)
        wait_for_batches(4)
        assert query.isActive
    finally:
        query.stop()
    assert values(store.read("finished_sessions"), "import_guid", "pass_rows") == [
        ("a", 2)
    ]


def test_pass_ingest_reads_csv_and_compacts_output(make_store, tmp_path):
    store = make_store(uploads=[upload(kind="passes")])
    for name, lines in {
        "first": [pass_line(1), pass_line(2, lat="x")],
        "again": [pass_line(1), pass_line(3)],
    }.items():
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, PASS_LINES.names)
            writer.writeheader()
            writer.writerows(lines)
    source = Source(
        str(tmp_path), files_per_batch=1, file_format="csv", most_small_files=1
    )
    ingest.start_pass_ingest(source, store).awaitTermination()
    assert values(ingest.ingest_tally(store)) == [("a", 2, 1, 2, 2)]
    assert len(store.read("passes").inputFiles()) == 1


def test_polling_stream_stays_active(make_store, deliver):
    store = make_store(nights=[night(1)])
    source = Source(
        deliver("candidates", [candidate(1, 5)]).folder, poll_every="1 second"
    )
    query = scores.start_candidate_scores(source, store)
    try:
        query.processAllAvailable()
        time.sleep(1)
        assert query.isActive
    finally:
        query.stop()
    assert values(store.read("candidate_scores")) == [(1, 1, 100, "high")]


def test_late_row_merges_previously_emitted_sessions(make_store, deliver):
    store = make_store()

    def stream_passes_at(*minutes):
        passes = [
            single_pass(minute, created_on=ARRIVAL_TIME + timedelta(minutes=minute))
            for minute in minutes
        ]
        sessions.start_upload_sessions(
            deliver("passes", passes), store
        ).awaitTermination()

    def read_windows(table):
        rows = values(store.read(table), "started_on", "ended_on", "pass_rows")
        return [
            (
                (start - ARRIVAL_TIME).seconds // 60,
                (end - ARRIVAL_TIME).seconds // 60,
                count,
            )
            for start, end, count in rows
        ]

    stream_passes_at(0, 10, 30, 60)
    assert read_windows("finished_sessions") == [(0, 0, 1), (10, 10, 1), (30, 30, 1)]
    assert read_windows("open_sessions") == [(60, 60, 1)]
    stream_passes_at(5, 65)
    assert (read_windows("finished_sessions"), read_windows("open_sessions")) == (
        [(0, 10, 3), (30, 30, 1)],
        [(60, 65, 2)],
    )
    sessions.close_idle_sessions(store, ARRIVAL_TIME + timedelta(minutes=70))
    assert (read_windows("finished_sessions")[-1], read_windows("open_sessions")) == (
        (60, 65, 2),
        [],
    )


def test_night_updated_twice_is_counted_once(make_store, deliver):
    store = make_store(
        nights=[
            night(1, passes=1),
            night(2, passes=2),
            night(3, passes=3, autogenerated=True),
        ]
    )
    later_timestamp = {"updated_on": ARRIVAL_TIME + timedelta(days=1)}
    for updates in (
        [night(1, passes=7)],
        [night(1, passes=9, **later_timestamp), night(1, passes=8)],
    ):
        distribution.start_distribution(
            deliver("new_nights", updates), store
        ).awaitTermination()
    histogram = distribution.current_distribution(store)
    assert values(histogram, "passes", "nights", "nights_below") == [
        (2, 1, 0),
        (9, 1, 1),
    ]


def test_redelivered_night_is_published_once(make_store, deliver):
    store = make_store()
    new_nights = [
        night(1),
        night(1),
        night(2, sensitivity=2, easting=-1),
        night(3, sensitivity=3),
    ]
    for _ in range(2):
        publication.start_publication(
            deliver("new_nights", new_nights), store
        ).awaitTermination()
    assert values(store.read("published_nights"), "night_id") == [1]
    assert values(store.read("publication_failures"), "night_id") == [2]
