"""End-to-end tests of the service through its entry point and the CLI."""

import re
from pathlib import Path

import pytest

from refrange import Store, cli
from refrange.sources.upload_files import PASS_HEADERS, write_landing_lines
from refrange.streaming.totals import current_nights
from tests.builders import (
    TAXA,
    TERMS,
    UPLOADERS,
    night,
    night_line,
    pass_line,
    single_pass,
    upload,
    write_rows,
    write_tables,
)
from tests.support import read_csv_rows, read_parquet_rows, values


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command with the test's store and Spark session and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(command: str) -> str:
        cli.main(
            [*command.format(tmp=tmp_path).split(), "--store", str(tmp_path / "store")]
        )
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_init_to_publication(spark, run, tmp_path):
    write_rows(tmp_path / "taxa.parquet", "taxa", TAXA)
    write_rows(tmp_path / "uploaders.parquet", "uploaders", UPLOADERS)
    write_rows(tmp_path / "arrivals" / "1.parquet", "passes", [single_pass(1)])
    lines = [
        f"Taxon 10,SU1234,{day}/6/2023,{day * 10},Pulses,Batbox,M1" for day in (1, 2, 3)
    ]
    header = "Species,Location,Date,Passes per night,Definition of pass,Detector make,Detector model"
    Path(tmp_path, "june.csv").write_text("\n".join([header, *lines]))

    run("init --taxa {tmp}/taxa.parquet --uploaders {tmp}/uploaders.parquet")
    run(
        "import-file {tmp}/june.csv --kind nights --uploader 7 --system OSGB --sensitivity 2 --import-guid june"
    )
    assert "up to date" in run("maintain")
    run("compact nights")
    run("analyse-import june --within-species --output {tmp}/report")
    assert [row["activity_level"] for row in read_csv_rows(tmp_path / "report")] == [
        "low",
        "medium",
        "high",
    ]
    run("summarise-ranges")
    run("score-import june --output {tmp}/scores")
    assert sorted(
        row["percentile"] for row in read_parquet_rows(tmp_path / "scores")
    ) == [0, 50, 100]
    assert "Pulses" in run("analyse-sample SU1234 2023-06-02")
    assert "67th" in run(
        "score K10 25 --pass-definition 104 --date 2020-06-10 --place SU23"
    )
    assert "No stored night" in run(
        "score K10 25 --pass-definition 104 --date 2020-06-10 --place NN23"
    )
    assert "Quill, Ash" in run("job list_imports")
    run("publish --website-id 1 --survey-id 2 --limit 2")
    run("export-published {tmp}/public")
    assert values(
        spark.read.parquet(str(tmp_path / "public/occurrences.parquet")), "sref"
    ) == ["SU13", "SU13"]
    run("export-nights {tmp}/export")
    assert (
        len([row for row in read_csv_rows(tmp_path / "export") if row["occurrence_id"]])
        == 2
    )
    run("stream nights --source {tmp}/arrivals")
    assert values(current_nights(Store(spark, tmp_path / "store")), "passes") == [1]
    run("maintain")
    assert "51.5N 2.25W" in run("analyse-import a")


def test_passes_end_to_end_from_landing_folder_to_report(
    spark, make_store, run, tmp_path
):
    write_tables(
        tmp_path / "store", taxa=TAXA, terms=TERMS, uploads=[upload(kind="passes")]
    )
    lines = make_store(
        pass_uploads=[pass_line(1), pass_line(2, pass_time="23:00")]
    ).read("pass_uploads")
    write_landing_lines(lines, str(tmp_path / "landing"), PASS_HEADERS)

    run("import-folder {tmp}/landing --kind passes")
    run("run --website-id 1 --survey-id 2")
    run("analyse-passes a --output {tmp}/report")
    assert [
        (row["pass_time"], row["passes"]) for row in read_csv_rows(tmp_path / "report")
    ] == [
        ("22:00:00", "2"),
        ("23:00:00", "2"),
    ]
    run("fetch-import a --kind passes --output {tmp}/fetched")
    assert len(read_parquet_rows(tmp_path / "fetched")) == 2
    assert "51.5N" in run(
        "fetch-cohort K10 --pass-definition 101 --date 2023-06-10 --place ST88"
    )
    run("export-passes {tmp}/export --import-guid a")
    assert len(read_csv_rows(tmp_path / "export")) == 2
    (night_id,) = set(
        values(Store(spark, tmp_path / "store").read("passes"), "night_id")
    )
    assert "Taxon 10" in run(
        f"analyse-nights {night_id} --date 2023-06-10 --place 51.5,-2.2 --system 4326"
    )


def test_missing_store_is_reported_without_traceback(run, capsys):
    with pytest.raises(SystemExit):
        run("maintain")
    assert "There is no store" in capsys.readouterr().err
