"""Tests for the store, the shared working directory and CSV I/O."""

import itertools
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from refrange import Store
from refrange.plans.listings.exports import export_nights, export_within_night_passes
from refrange.sources.csv_files import read_csv
from refrange.sources.workspace import (
    materialize,
    get_shared_folder,
    short_lived_interims,
    side_by_side,
)
from tests.builders import night, single_pass
from tests.support import read_csv_rows, settings, stopping_at_commit, values


@pytest.fixture
def store(make_store):
    return make_store(nights=[night(id, passes=id) for id in (1, 2, 3)])


def rows(spark, import_guid="a", **passes_by_id):
    records = [
        (int(id[1:]), passes, import_guid) for id, passes in passes_by_id.items()
    ]
    return spark.createDataFrame(
        records, "id long, passes long, import_guid string"
    ).coalesce(1)


def counts(store):
    return dict(values(store.read("nights"), "id", "passes"))


def test_commit_upserts_appends_and_removes_rows(spark, store):
    with store.commit() as txn:
        txn.upsert("nights", rows(spark, n1=10, n4=40))
        txn.append("nights", rows(spark, "b", n5=50))
    assert counts(store) == {1: 10, 2: 2, 3: 3, 4: 40, 5: 50}
    with store.commit() as txn:
        txn.remove("nights", rows(spark, n1=0), "import_guid")
    assert counts(store) == {5: 50}


def get_night_files(store):
    return set(store.read("nights").inputFiles())


def test_reader_sees_commits_from_another_writer(spark, store):
    reader = Store(spark, store.folder)
    assert reader.note("turn") is None
    for commit_number in (1, 2, 3):
        with store.commit() as txn:
            txn.notes["turn"] = commit_number
    assert reader.note("turn") == Store(spark, store.folder).note("turn") == 3


def test_failed_commit_leaves_store_unchanged(spark, store):
    with stopping_at_commit(), store.commit() as txn:
        txn.replace("nights", rows(spark, n9=9))
    with pytest.raises(Exception, match="disk full"), store.commit() as txn:
        txn.replace("nights", None)
        txn.append(
            "passes",
            spark.range(1).selectExpr("CAST(raise_error('disk full') AS bigint) AS id"),
        )
    assert counts(store) == {1: 1, 2: 2, 3: 3}


def test_copy_leaves_source_unchanged_and_can_be_reopened(spark, store, tmp_path):
    files_before = sorted(Path(store.folder).rglob("*"))
    with Store.copy_of(spark, store.folder, tmp_path).commit() as txn:
        txn.upsert("nights", rows(spark, n1=10))
    assert sorted(Path(store.folder).rglob("*")) == files_before
    assert counts(Store.open(spark, tmp_path)) == {1: 10, 2: 2, 3: 3}


def test_copy_cannot_overwrite_another_store(spark, store, make_store):
    with pytest.raises(ValueError, match="another store"):
        Store.copy_of(spark, make_store().folder, store.folder)
    assert counts(Store.copy_of(spark, store.folder, store.folder)) == {
        1: 1,
        2: 2,
        3: 3,
    }


def test_missing_table_reads_as_empty_but_missing_store_raises(spark, store, tmp_path):
    assert store.read("passes").isEmpty()
    with pytest.raises(FileNotFoundError):
        Store.open(spark, tmp_path / "mistyped")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_removes_only_intermediate_tables_created_in_scope(spark):
    retained = materialize(spark.range(3))
    with short_lived_interims(), side_by_side(spark) as submit:
        files = submit(materialize, spark.range(3)).result().inputFiles()
    assert files and not any(
        Path(path.removeprefix("file:")).exists() for path in files
    )
    assert retained.count() == 3


def test_cluster_session_requires_configured_shared_folder():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_local_session_prefers_work_dir_env_var_over_warehouse_dir(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "warehouse"}, sparkContext=context
    )
    monkeypatch.setenv("REFRANGE_WORK_DIR", "chosen")
    assert get_shared_folder(session) == "chosen"
    monkeypatch.delenv("REFRANGE_WORK_DIR")
    assert get_shared_folder(session) == "warehouse/refrange-work"


def test_exported_nights_round_trip_through_csv(spark, make_store, tmp_path):
    # Edge cases for CSV quoting, escaping and encoding.
    notes = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a,"b"\\',
        "\\",
        "a\r\nb",
        "a\rb",
        "\n",
        "#x",
        "null",
        "é😀",
        "\x00",
    ]
    created_on = datetime(2023, 9, 24, 2, 30, 0, 123456)
    nights = [
        night(-id, notes=text, location_name=text, created_on=created_on)
        for id, text in enumerate(notes)
    ]
    exported = export_nights(
        spark, make_store(nights=nights).folder, str(tmp_path / "out")
    )
    assert values(read_csv(spark, str(tmp_path / "out"), exported.schema)) == values(
        exported
    )
    assert [row["notes"] for row in read_csv_rows(tmp_path / "out")] == [
        text or "" for text in reversed(notes)
    ]


def test_exports_are_sorted_across_files(spark, typical_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        nights = export_nights(spark, typical_dir, str(tmp_path / "nights"))
        passes = export_within_night_passes(
            spark, typical_dir, str(tmp_path / "passes")
        )
    assert len(list((tmp_path / "nights").glob("*.csv"))) > 1
    assert [int(row["id"]) for row in read_csv_rows(tmp_path / "nights")] == values(
        nights, "id"
    )
    exported_keys = [
        (row["import_guid"], int(row["id"]))
        for row in read_csv_rows(tmp_path / "passes")
    ]
    assert exported_keys == values(passes, "import_guid", "id")


def test_export_filters_by_import_guid(spark, make_store, tmp_path):
    store = make_store(passes=[single_pass(1), single_pass(2, 20, import_guid="b")])
    export_within_night_passes(
        spark, store.folder, str(tmp_path / "out"), import_guid="b"
    )
    assert [(row["id"], row["species"]) for row in read_csv_rows(tmp_path / "out")] == [
        ("2", "Taxon 10")
    ]
