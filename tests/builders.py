"""Row builders with sensible defaults, so tests only specify the relevant fields. All names are fictional."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from refrange.schemas import MEASURE, TABLE_SCHEMAS

RUN_TIME = datetime(2024, 11, 1)
ARRIVAL_TIME = datetime(2024, 10, 15, 9, 30)
SURVEY_DATE = date(2023, 6, 1)
DEFAULT_COORDINATES = {"easting": 412_500, "northing": 134_500}


def taxon(id, parent_id=None, meaning=None, **others):
    """Build a taxon row: a preferred name by default, or a synonym of the taxon whose ID is ``meaning``."""
    defaults = {
        "id": id,
        "taxon_meaning_id": meaning or id,
        "taxon_list_id": 1,
        "parent_id": parent_id,
        "preferred": meaning is None,
        "external_key": f"K{meaning or id}",
        "taxon": f"Taxon {id}",
        "preferred_taxon": f"Taxon {meaning or id}",
    }
    return defaults | others


# Group 1 contains genera 2 and 3. Genus 4 and species 15 have no parent. 20 and 21 are synonyms.
TAXA = [
    *[taxon(id) for id in (1, 4, 15)],
    *[
        taxon(id, parent)
        for id, parent in {2: 1, 3: 1, 10: 2, 11: 2, 12: 3, 13: 4, 14: 4}.items()
    ],
    taxon(20, meaning=10),
    taxon(21, meaning=4),
]
EXTERNAL_KEYS_BY_ID = {row["id"]: row["external_key"] for row in TAXA}
TERMS = [
    {"id": id, "termlist": termlist, "term": term, "sort_order": id, "preferred": True}
    for id, termlist, term in [
        (101, "pass_definition", "Short gap"),
        (102, "pass_definition", "Long gap"),
        (201, "detector_make", "Écho"),
        (202, "detector_make", "Other"),
        (301, "linear_feature", "Hedge"),
        (401, "anthropogenic_feature", "Other"),
        (501, "rainfall", "Dry"),
        (502, "rainfall", "Mist"),
        (503, "rainfall", "MIST"),
    ]
]
UPLOADERS = [
    {"id": 1, "surname": "System"},
    {"id": 7, "surname": "Quill", "first_name": "Ash"},
]
PUBLIC_ATTRIBUTES = [
    {"id": 1, "owner_type": "sample", "column_name": "detector_model"},
    {"id": 2, "owner_type": "sample", "column_name": "rainfall_id"},
    {"id": 3, "owner_type": "occurrence", "column_name": "passes"},
    {"id": 4, "owner_type": "sample"},
    {"id": 5, "owner_type": "occurrence"},
]

_SHARED_DEFAULTS = {
    "sensitivity": 1,
    "date_start": SURVEY_DATE,
    "pass_definition_id": 101,
    "detector_make_id": 201,
    "detector_model": "M1",
    "roost_within_25m": False,
    "activity_elevated_by_roost": False,
    "created_on": ARRIVAL_TIME,
    "updated_on": ARRIVAL_TIME,
    "created_by_id": 7,
    "updated_by_id": 7,
    "import_guid": "a",
}
_SHARED_CELL_DEFAULTS = {
    "import_guid": "a",
    "species": "Taxon 10",
    "sensitivity": "open",
    "date_start": "01/06/2023",
    "pass_definition": "Short gap",
    "detector_make": "Écho",
    "detector_model": "M1",
}


def night(id, taxon_id=15, passes=1, **others):
    row = {
        **_SHARED_DEFAULTS,
        **DEFAULT_COORDINATES,
        "id": id,
        "taxa_taxon_list_id": taxon_id,
        "external_key": EXTERNAL_KEYS_BY_ID.get(taxon_id),
        "entered_sref": "SU 12 34",
        "entered_sref_system": "OSGB",
        "passes": passes,
        "passes_summed": passes,
        "autogenerated": False,
        **others,
    }
    return {"day_of_year": row["date_start"].timetuple().tm_yday, **row}


def single_pass(id, taxon_id=15, bats=1, **others):
    return {
        **_SHARED_DEFAULTS,
        "id": id,
        "taxa_taxon_list_id": taxon_id,
        "lat": 51.5,
        "lon": -2.25,
        "number_of_bats": bats,
        "pass_time": "22:00:00",
        "detector_identity": "D1",
        "processed": False,
        **others,
    }


def candidate(id, passes, **others):
    return {
        **DEFAULT_COORDINATES,
        "id": id,
        "external_key": "K15",
        "species": "Taxon 15",
        "date_start": SURVEY_DATE,
        "passes": passes,
        "pass_definition_id": 101,
        "entered_sref": "SU 12 34",
        **others,
    }


def public_sample(id, **others):
    location = {"sref": "SU 12 34", "sref_system": "OSGB"}
    dates = {"date_start": SURVEY_DATE, "date_end": SURVEY_DATE, "date_type": "D"}
    return {
        "id": id,
        "website_id": 1,
        "survey_id": 1,
        **location,
        **dates,
        "record_status": "C",
        **others,
    }


def public_occurrence(id, sample_id, **others):
    destination = {"website_id": 1, "survey_id": 1, "record_status": "C"}
    return {
        "id": id,
        "sample_id": sample_id,
        "taxa_taxon_list_id": 15,
        **destination,
        **others,
    }


def upload(import_guid="a", kind="nights", **others):
    return {
        "import_guid": import_guid,
        "kind": kind,
        "created_on": ARRIVAL_TIME,
        "created_by_id": 7,
        **others,
    }


def night_line(line_no, **cells):
    location = {"entered_sref": "SU 12 34", "entered_sref_system": "OSGB"}
    return {
        **_SHARED_CELL_DEFAULTS,
        **location,
        "line_no": line_no,
        "passes": "5",
        **cells,
    }


def pass_line(line_no, **cells):
    detection = {
        "lat": "51.5",
        "lon": "-2.25",
        "pass_time": "22:00",
        "number_of_bats": "1",
        "detector_identity": "D1",
    }
    return {**_SHARED_CELL_DEFAULTS, **detection, "line_no": line_no, **cells}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file with the table's schema. Fields not in the schema are ignored."""
    decimal_cols = {
        field.name for field in TABLE_SCHEMAS[table] if field.dataType == MEASURE
    }
    converted_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_cols and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(converted_rows, to_arrow_schema(TABLE_SCHEMAS[table])),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)
