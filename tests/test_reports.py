"""Tests for reports on stored nights and scoring of manually entered records."""

from datetime import timedelta

import pytest

from refrange.operators.cohorts import Filters
from refrange.plain_sql import load_job_queries
from refrange.plans.analysis import reports, single
from refrange.plans.analysis.candidates import analyse_candidates, widen_small_ranges
from refrange.plans.analysis.ranges import reference_coverage_map
from refrange.plans.analysis.single import MixedPassDefinitions, Visit
from refrange.plans.listings.lists import list_imports, list_pass_imports, list_samples
from tests.builders import SURVEY_DATE, candidate, night, single_pass
from tests.support import read_csv_rows, settings, values

VISIT = Visit(SURVEY_DATE, "SU 12 34")


def test_ties_share_rank_and_null_sum_ranks_highest(make_store):
    counts = [0, 1, 5, 5, 8, 10, 20, 40, None]
    store = make_store(
        nights=[
            night(id, passes_summed=n, location_name=f"D{id}")
            for id, n in enumerate(counts)
        ]
    )
    report = single.analyse_import(store, "a").collect()
    assert [row.percentile for row in report] == [0, 12, 25, 25, 50, 62, 75, 88, 100]
    assert {
        (row.reference_range_size, row.pass_definition, row.roost_within_25m)
        for row in report
    } == {(9, "Short gap", "No")}
    assert {
        (row.location_filter, row.date_filter, row.detector_make_filter)
        for row in report
    } == {(100, "Yes", "No")}


def test_reupload_handling_differs_by_report_type(make_store):
    store = make_store(
        nights=[night(1, passes=9), night(2, passes=4, import_guid="b")],
        passes=[single_pass(id, night_id=1) for id in (1, 2)],
    )
    columns = ("passes", "percentile", "reference_range_size")
    assert values(single.analyse_import(store, "a"), *columns) == [(9, 100, 1)]
    assert values(single.analyse_sample(store, "SU1234", SURVEY_DATE), *columns) == [
        (9, 0, 1)
    ]
    assert values(single.analyse_pass_import(store, "a"), *columns) == [(9, 100, 2)]


def test_rare_species_scores_high_only_within_species(make_store):
    other_nights = [night(2, 10, 1, import_guid="b"), night(3, 11, 50, import_guid="b")]
    store = make_store(nights=[night(1, 10, 2), *other_nights])
    assert values(single.analyse_import(store, "a"), "percentile") == [50]
    assert values(
        single.analyse_import(store, "a", within_species=True), "percentile"
    ) == [100]


def test_weather_filter_returns_no_rows_without_weather_data(make_store):
    assert single.analyse_import(
        make_store(nights=[night(1)]), "a", Filters(temperature=True)
    ).isEmpty()


def test_rejects_mixed_pass_definitions(spark, make_store, tmp_path):
    store = make_store(
        nights=[night(1), night(2, pass_definition_id=102)],
        analysis_requests=[
            {"id": 5, "kind": "import", "import_guid": "a"},
            {"id": 6, "kind": "import"},
        ],
    )
    with pytest.raises(MixedPassDefinitions):
        single.analyse_import(store, "a")
    with pytest.raises(MixedPassDefinitions):
        single.analyse_sample(store, "SU1234", SURVEY_DATE)
    assert reports.analyse_imports(spark, store.folder, str(tmp_path)).isEmpty()
    assert read_csv_rows(tmp_path / "refused") == [
        {"request_id": "5", "reason": "mixes pass definitions [101, 102]"}
    ]


@pytest.mark.parametrize(
    ("job", "header"),
    [
        (reports.analyse_imports, reports.IMPORT_REPORT_COLUMNS),
        (reports.analyse_samples, reports.SAMPLE_REPORT_COLUMNS),
        (reports.analyse_pass_imports, reports.PASS_REPORT_COLUMNS),
    ],
)
def test_writes_sorted_csv_per_request(spark, typical_dir, tmp_path, job, header):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = values(
            job(spark, typical_dir, str(tmp_path)),
            "request_id",
            "species",
            "date_start",
            header[-1],
        )
    for request_id in {row[0] for row in result}:
        csv_rows = read_csv_rows(tmp_path / "reports" / f"request_id={request_id}")
        assert tuple(csv_rows[0]) == header
        assert [int(line[header[-1]]) for line in csv_rows] == [
            row[-1] for row in result if row[0] == request_id
        ]


def test_analyse_ids_scores_nights_against_visit_cohort(make_store):
    distant_night = night(4, passes=0, northing=900_000)
    store = make_store(
        nights=[
            night(1),
            night(2, passes=2, autogenerated=True),
            night(3, passes=3),
            distant_night,
        ]
    )
    assert values(
        single.analyse_ids(store, [2, 3, 3, 4, 99], VISIT), "night_id", "percentile"
    ) == [(2, 50), (3, 100)]


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (list_imports, ["date_time"]),
        (list_pass_imports, ["date_time"]),
        (list_samples, ["grid_ref", "date_start", "location_name"]),
    ],
)
def test_listings_are_sorted_with_nulls_last(spark, data_dir, job, order):
    sort_keys = [
        [(row[name] is None, row[name]) for name in order]
        for row in job(spark, data_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_listings_filter_by_uploader_and_map_square(spark, make_store):
    overrides = {"import_guid": "b", "created_by_id": 1, "external_key": "K15"}
    nights = [
        night(1, map_sq_10km_id=5),
        night(2, map_sq_10km_id=6),
        night(3, location_name="Pond", **overrides),
    ]
    folder = make_store(
        nights=nights,
        passes=[single_pass(1, external_key="K15"), single_pass(2, **overrides)],
    ).folder
    assert values(
        list_imports(spark, folder, uploader_id=7, square_ids=[6, 9]),
        "import_guid",
        "records",
    ) == [("a", 1)]
    assert values(list_pass_imports(spark, folder, uploader_id=1), "import_guid") == [
        "b"
    ]
    assert values(list_samples(spark, folder, uploader_id=1), "location_name") == [
        "Pond"
    ]


def test_candidate_is_ranked_as_additional_cohort_night(spark, make_store):
    nights = [
        night(id, passes_summed=total)
        for id, total in enumerate([0, 5, 5, 10, 20, None])
    ]
    unscorable = [
        candidate(100, 1, filter_wind=True),
        candidate(101, 1, external_key="K10"),
    ]
    store = make_store(
        nights=nights, candidates=[candidate(n, n) for n in (0, 5, 6, 99)] + unscorable
    )
    assert values(analyse_candidates(spark, store.folder).drop("summary")) == [
        (0, "scored", 6, 0, "0th", "low", True),
        (5, "scored", 6, 17, "17th", "low", True),
        (6, "scored", 6, 50, "50th", "moderate", True),
        (99, "scored", 6, 83, "83rd", "high", True),
        (100, "invalid", None, None, None, None, None),
        (101, "empty", 0, None, None, None, None),
    ]


def test_summary_includes_record_score_and_filters(make_store):
    store = make_store(nights=[night(1, passes=0, temperature_c=10, wind_speed_mph=3)])
    visit = Visit(SURVEY_DATE, "SU 12 34", temperature_c=11.5, wind_speed_mph=4)
    summary = single.analyse_record(
        store, "K15", 1, 101, visit, Filters(200, True, 201, True, True)
    ).summary
    record_parts = [
        "Taxon 15",
        "2023-06-01",
        "SU 12 34",
        "1 pass.",
        "high",
        "100th",
        "1 comparable night ",
    ]
    filter_parts = [
        "30 days",
        "200 km",
        "Écho",
        "9.50 to 13.50 °C",
        "2 to 6 mph",
        "wider filters",
    ]
    assert [part for part in record_parts + filter_parts if part not in summary] == []
    assert store.read("nights").count() == 1
    with pytest.raises(ValueError, match="by the pond"):
        single.analyse_record(store, "K15", 1, 101, Visit(SURVEY_DATE, "by the pond"))


def test_small_range_threshold_is_1000_nights(spark, make_store):
    nights = [night(id, passes=id) for id in range(1000)] + [
        night(id, 10) for id in range(1000, 1999)
    ]
    candidates = [
        candidate(1, 500),
        candidate(2, 500, northing=234_500),
        candidate(3, 500, northing=None),
        candidate(4, 500, date_start=SURVEY_DATE + timedelta(31)),
        candidate(5, 500, external_key="K10"),
    ]
    squares = [{"id": 1, "x": 415_000, "y": 135_000, "size": 10_000}]
    folder = make_store(
        nights=nights, candidates=candidates, map_squares=squares
    ).folder
    expected = [(stage, stage, 1000, 50) for stage in (1, 2, 3, 4)] + [(5, 4, 999, 100)]
    assert values(widen_small_ranges(spark, folder)) == expected
    assert values(
        analyse_candidates(spark, folder).filter("small_range"), "candidate_id"
    ) == [5]
    assert values(reference_coverage_map(spark, folder)) == [(1, 101, 1999, 2, 1)]
