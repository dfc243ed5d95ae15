"""Test file ingestion and archive migration."""

from datetime import date

import pytest

from refrange import Store
from refrange.operators.lookups import build_pick_lists
from refrange.plans.ingest.checks import validate_night_uploads, validate_pass_uploads
from refrange.plans.ingest.migration import migrate_archive
from refrange.schemas import NIGHTS, conform_to_schema
from refrange.sources.old_layouts import ARCHIVE_SCHEMAS, archive_path
from refrange.sources.store import read_table
from refrange.sources.upload_files import (
    NIGHT_HEADERS,
    PASS_HEADERS,
    write_landing_lines,
    read_landing_lines,
)
from tests.builders import night, night_line, pass_line, single_pass, upload
from tests.support import read_csv_rows, values


def test_validation_reports_invalid_columns(spark, make_store):
    store = make_store(
        night_uploads=[
            night_line(1, temperature_c="45", sensitivity=" ", pass_definition=None),
            night_line(2, temperature_c="45.01", passes="1.5", detector_model="\t"),
            night_line(
                3, import_guid="no such file", sensitivity=None, pass_definition=""
            ),
        ],
        pass_uploads=[pass_line(1, lat="90"), pass_line(2, lat="90.1", pass_time=None)],
        uploads=[upload(sensitivity=2, pass_definition_id=101)],
    )
    assert values(
        validate_night_uploads(spark, store.folder), "line_no", "errors", "sensitivity"
    ) == [
        (1, [], 2),
        (2, ["detector_model", "passes", "temperature_c"], 1),
        (3, ["pass_definition", "sensitivity"], None),
    ]
    assert values(validate_pass_uploads(spark, store.folder), "errors") == [
        [],
        ["lat", "pass_time"],
    ]


def test_landing_files_use_display_headers_and_mismatched_headers_are_rejected(
    spark, make_store, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_landing_lines(
        make_store(night_uploads=[night_line(1)]).read("night_uploads"),
        str(landing_dir),
        NIGHT_HEADERS,
    )
    assert read_csv_rows(landing_dir)[0]["Passes per night"] == "5"
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_landing_lines(spark, str(landing_dir), PASS_HEADERS).collect()


def test_pick_lists_can_be_filtered(make_store):
    filtered_df = build_pick_lists(
        *make_store().read_all("terms", "taxa"), termlist="rainfall", taxon_list_id=2
    )
    assert values(filtered_df, "position", "label") == [
        (1, "Dry"),
        (2, "Mist"),
        (3, "MIST"),
    ]


def test_migrates_archive_to_store(spark, make_store, tmp_path):
    attributes = {
        "location_name": "Pond",
        "site_name": "Farm",
        "method_of_classification": "By ear",
    }
    source = make_store(
        nights=[night(1, **attributes)],
        passes=[single_pass(1, **attributes), single_pass(2, lat=None)],
    )
    for table, version in (("nights", 3), ("passes", 1)):
        conform_to_schema(
            source.read(table), ARCHIVE_SCHEMAS[table][version]
        ).write.parquet(archive_path(tmp_path, table, version))

    assert values(
        migrate_archive(spark, str(tmp_path), str(tmp_path / "new")).drop("date_start")
    ) == [
        ("nights", 1, 3, "Pond", "By ear", None, None),
        ("passes", 1, 1, None, None, None, None),
    ]
    migrated = Store(spark, tmp_path / "new")
    assert (
        migrated.read("nights").collect()
        == conform_to_schema(source.read("nights").drop("site_name"), NIGHTS).collect()
    )
    assert values(
        spark.read.parquet(str(tmp_path / "new/rejected_passes.parquet")), "id"
    ) == [2]
