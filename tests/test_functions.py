"""Test column expressions on boundary values and edge cases."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refrange.functions import dates, filters, keys, scores, text
from tests.builders import night
from tests.support import evaluate, values


def assert_function_outputs(spark, dtype, function, expected: dict):
    assert (
        dict(
            zip(
                expected,
                evaluate(
                    spark, f"value {dtype}", list(expected), function(F.col("value"))
                ),
            )
        )
        == expected
    )


def test_tidy_strips_only_spaces_tabs_and_newlines(spark):
    assert_function_outputs(
        spark,
        "string",
        text.tidy,
        {" a\t b\r\n": "a\t b", " a": " a", " \n": None, "": None, None: None},
    )


def test_ordinals(spark):
    expected = [
        "0th",
        "1st",
        "2nd",
        "3rd",
        "11th",
        "12th",
        "13th",
        "21st",
        "92nd",
        "100th",
    ]
    assert_function_outputs(
        spark,
        "int",
        text.ordinal,
        {None: None, **{int(word[:-2]): word for word in expected}},
    )


def test_format_lat_lon(spark):
    positions = [
        (51.5, -2.25),
        (52.0, -0.0005),
        (0.0, -0.0),
        (-100.0, 1e7),
        (None, 1.0),
    ]
    formatted = evaluate(
        spark,
        "lat double, lon double",
        positions,
        text.format_lat_lon(F.col("lat"), F.col("lon")),
    )
    assert formatted == ["51.5N 2.25W", "52N 0.0005W", "0N 0E", "100S 10000000E", None]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.decimals(-999, 999, places=9), min_size=1, max_size=200))
def test_format_magnitude_preserves_decimal_digits(spark, decimals):
    formatted = evaluate(
        spark,
        "value double",
        list(map(float, decimals)),
        text.format_magnitude(F.col("value")),
    )
    assert formatted == [format(abs(number).normalize(), "f") for number in decimals]


def test_night_runs_from_noon_to_noon(spark):
    # On this date, 02:30 falls in the daylight saving gap of the session time zone.
    day = date(2023, 9, 24)
    times = ["00:00:00", "02:30:00", "11:59:59", "12:00:00", "23:59:59"]
    ts_col = dates.timestamp_in_night(dates.pass_night(), dates.seconds_since_noon())
    actual = evaluate(
        spark,
        "date_start date, pass_time string",
        [(day, t) for t in times],
        dates.pass_night(),
        ts_col,
    )
    assert [night_date.day for night_date, _ in actual] == [23, 23, 23, 24, 24]
    assert [timestamp for _, timestamp in actual] == [
        datetime.fromisoformat(f"{day} {time}") for time in times
    ]


def test_percentiles_round_half_to_even(spark):
    assert_function_outputs(
        spark,
        "double",
        scores.whole_percentile,
        {0.125: 12, 0.375: 38, 1.0: 100, None: None},
    )


def test_report_and_manual_bands_differ_just_below_threshold(spark):
    assert_function_outputs(
        spark,
        "double",
        scores.report_band,
        {0.196: "low", 0.2: "low/medium", 0.6: "medium/high", 0.8: "high"},
    )
    manual_bands = {0.196: "low/moderate", 0.59: "moderate", 1.0: "high", None: None}
    assert_function_outputs(
        spark,
        "double",
        lambda fraction: scores.manual_band(scores.whole_percentile(fraction)),
        manual_bands,
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    rows = [
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("x", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    fingerprints = evaluate(
        spark, "a string, b string", rows * 2, F.hex(keys.fingerprint("a", "b"))
    )
    assert len(set(fingerprints)) == len(rows)
    assert fingerprints[: len(rows)] == fingerprints[len(rows) :]


def test_context_key_treats_missing_values_as_defaults(make_store):
    equivalent_rows = [
        night(1),
        night(2, 10, detector_height_m=0, notes="", wind_speed_mph=-1, sensitivity=3),
    ]
    other_rows = [
        night(3, wind_speed_mph=0),
        night(4, easting=None),
        night(5, import_guid=None),
    ]
    nights_df = make_store(nights=equivalent_rows + other_rows).read("nights")
    context_keys = dict(nights_df.select("id", F.hex(keys.context_key())).collect())
    assert context_keys[1] == context_keys[2] != context_keys[3]
    assert context_keys[4] is context_keys[5] is None


def test_within_radius_excludes_boundary(spark):
    offsets = [(60_000, 80_000), (60_000, 79_999), (None, 0), (2**31 - 1, 2**31 - 1)]
    actual = evaluate(
        spark, "easting int, northing int", offsets, filters.within_radius(0, 0, 100)
    )
    assert actual == [False, True, None, False]


@pytest.mark.parametrize(
    ("day", "spans"),
    [
        (10, [(1, 40), (345, 366)]),
        (30, [(1, 60)]),
        (335, [(305, 365)]),
        (350, [(1, 15), (320, 366)]),
    ],
)
def test_within_season_circular_wraps_at_year_boundary(spark, day, spans):
    filtered_df = (
        spark.range(1, 367)
        .toDF("day_of_year")
        .filter(filters.within_season_circular(day))
    )
    assert values(filtered_df) == [
        day_of_year for first, last in spans for day_of_year in range(first, last + 1)
    ]


def test_within_season_range_does_not_wrap(spark):
    filtered_df = (
        spark.range(1, 367)
        .toDF("day_of_year")
        .filter(filters.within_season_range(5, 10))
    )
    assert values(filtered_df) == list(range(1, 41))


def test_weather_filters(make_store):
    rows = [
        night(1, 10, temperature_c=12, wind_speed_mph=0),
        night(2, 20, temperature_c=12.01, wind_speed_mph=7, detector_make_id=202),
        night(3, 11),
    ]
    nights_df = make_store(nights=rows).read("nights")
    assert values(nights_df.filter(filters.within_temperature(5, 10)), "id") == [1]
    assert values(nights_df.filter(filters.within_wind(3, 5)), "id") == [2]
