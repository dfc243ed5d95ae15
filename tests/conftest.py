"""Shared fixtures: the Spark session, test datasets and a store factory."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from refrange import Store, build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import RUN_TIME, TAXA, TERMS, UPLOADERS, write_tables


@pytest.fixture(scope="session", autouse=True)
def pinned_run_time():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("REFRANGE_AS_OF", RUN_TIME.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Tests inspect a job's executed query plans, which Spark retains even without the UI.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "2000",
        # A time zone with DST and a large UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def misdated_dir(tmp_path_factory) -> str:
    """Write the edge-case dataset with ``day_of_year`` inconsistent with the date on many nights."""
    tables = generate_edge_case_tables(seed=7)
    nights = [
        row | {"day_of_year": row["day_of_year"] + row["id"] % 3 * 20}
        for row in tables["nights"]
    ]
    return write_tables(
        tmp_path_factory.mktemp("misdated"), **tables | {"nights": nights}
    )


@pytest.fixture(params=["typical_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over two complete datasets: a realistic one and a small edge-case one."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def make_store(spark, tmp_path_factory):
    """Return a factory that builds a store from lists of rows, with default taxa, terms and uploaders."""

    def create_store(**tables) -> Store:
        lookup_tables = {"taxa": TAXA, "terms": TERMS, "uploaders": UPLOADERS}
        return Store(
            spark,
            write_tables(
                tmp_path_factory.mktemp("store"), **{**lookup_tables, **tables}
            ),
        )

    return create_store
