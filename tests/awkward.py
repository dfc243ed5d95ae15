"""Generate a small, complete set of tables covering the edge cases their constraints allow.

Rows are near-duplicates that differ in a field or two, with boundary values for every rule. The taxonomy has
cycles, duplicate keys and meanings with zero or two preferred names. All data, including the deliberately
malformed cells, is synthetic.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta

from tests import builders
from tests.builders import ARRIVAL_TIME, taxon

TAXA = [
    *builders.TAXA,
    taxon(30, 10),
    taxon(31, 30),
    taxon(32, 31, external_key=None),
    taxon(33, 32, preferred_taxon=None),
    taxon(40, 41),
    taxon(41, 40),
    taxon(42, 42),
    taxon(50, 21),
    taxon(51, 999),
    taxon(52, meaning=998),
    taxon(53, 3, meaning=13, preferred=True, preferred_taxon="Second name"),
    taxon(54, 2, external_key="K12"),
    taxon(60, taxon_list_id=2, taxon=" taxon 10\t", external_key="K10"),
]
TAXON_IDS = [10, 10, 11, 20, 2, 777, *[row["id"] for row in TAXA]]
EXTERNAL_KEYS = [None, "K10", "K10", "K2", "K12", "K13", "OLD"]
IMPORT_GUIDS = [None, "", "a", "b", "c", "d", "e", "f", "É", "😀"]
NAMES = [None, "", "Pond", "pond", "Pond; east", "Tŷ", "😀", "￮"]
DAY_OFFSETS = (0, 28, 29, 30, 59, 151, 152, 181, 182, 334, 335, 364, 520, 730)
DATES = [date(2023, 1, 1) + timedelta(days) for days in DAY_OFFSETS]
EASTINGS = [
    None,
    -1,
    0,
    409_999,
    410_000,
    412_500,
    412_650,
    412_750,
    412_751,
    472_500,
    512_500,
    699_999,
    700_000,
]
NORTHINGS = [
    None,
    -10_001,
    134_500,
    134_700,
    134_701,
    214_499,
    214_500,
    334_500,
    1_299_999,
    1_300_000,
]
TEMPERATURES = [None, 0, 10, 12, 12.01, -99.99]
WINDS = [None, -1, 0, 2, 3]
ARRIVAL_TIMES = [
    ARRIVAL_TIME + timedelta(seconds=seconds)
    for seconds in (0, 1, 300, 600, 900.5, 4000)
]

SHARED_CHOICES = {
    "taxa_taxon_list_id": TAXON_IDS,
    "sensitivity": [1, 2, 3],
    "date_start": DATES,
    "pass_definition_id": [101] * 8 + [102, 999],
    "detector_make_id": [201, 202, 999],
    "detector_model": ["M1", "m1", ""],
    "detector_height_m": [None, 0, 0.5],
    "roost_within_25m": [True, False],
    "activity_elevated_by_roost": [True, False],
    "roost_species": [None, "", "Taxon 10"],
    "linear_feature_adjacent_id": [None, -1, 301],
    "linear_feature_25m_id": [None, 0, 301],
    "anthropogenic_feature_25m_id": [None, 401],
    "temperature_c": TEMPERATURES,
    "rainfall_id": [None, 501],
    "wind_speed_mph": WINDS,
    "group_id": [None, 0],
    "created_on": ARRIVAL_TIMES,
    "created_by_id": [1, 7, 8, 9, 404],
    "import_guid": IMPORT_GUIDS,
    "method_of_classification": [None, "", "x"],
    "site_name": [None, "", "x"],
}
NIGHT_CHOICES = {
    **SHARED_CHOICES,
    "entered_sref": ["SU 12 34", "SU1234", "su1234", "51.1N 1.8W"],
    "entered_sref_system": ["OSGB", "4326", "osgb"],
    "easting": EASTINGS,
    "northing": NORTHINGS,
    "geom": [
        None,
        {"x": None, "y": 6.6e6},
        {"x": -2e5, "y": 6.6e6},
        {"x": 0.0, "y": 0.0},
    ],
    "notes": [None, "", ' a, "b"\\\r\n'],
    "location_name": NAMES,
}
PASS_CHOICES = {
    **SHARED_CHOICES,
    "external_key": EXTERNAL_KEYS,
    "lat": [51.5, 52.0, 49.0, 62.0, 0.0, -0.0, 90.0, 90.00001, -3.5],
    "lon": [-2.25, -0.0005, 0.0, 4.0, -10.0, 180.0, -200.5],
    "detector_identity": ["D1", "d1", ""],
}
FILTER_CHOICES = {
    "filter_spatial_km": [None, None, 100, 100, 200, 0, -5, 1, 5000],
    "filter_date": [None, False, True, True],
    "filter_detector_make_id": [None, None, None, 201, 202],
    "filter_temp": [None, False, False, True],
    "filter_wind": [None, False, False, True],
}
CELL_CHOICES = {
    "species": [
        None,
        " TAXON 11 ",
        "Taxon 10",
        "Taxon 20",
        "Taxon 11",
        "Taxon 32",
        "Nobody",
    ],
    "sensitivity": [None, "", "10 km Buffer", "SENSITIVE\t", "2", "1.0", "secret"],
    "date_start": [
        None,
        "1-6-2023",
        "2020/2/29",
        "29/02/2023",
        "2023-06-01 21:00",
        "1/6/23",
        "1/6/2023 ",
    ],
    "pass_definition": [None, "\r\n", "long GAP", "Other"],
    "detector_make": [None, "éCHO", "Echo", "other"],
    "detector_model": [None, " ", ' M, "2"\n\\ '],
    "detector_height_m": ["", "1.005", "-1.005", "99.99", "99.991", ".5", "5.", "1e1"],
    "roost_within_25m": [None, "Y", " true ", "no", "2"],
    "linear_feature_25m": [None, "hedge", "Other"],
    "anthropogenic_feature_adjacent": ["other", "Hedge"],
    "temperature_c": ["45", "45.001", "-99.99", "-100", "+5", "NaN"],
    "rainfall": ["dry", "mist"],
    "wind_speed_mph": ["007", "-3", "2147483647", "2147483648", "٣", "3.0"],
}
NIGHT_CELL_CHOICES = {
    **CELL_CHOICES,
    "entered_sref": [
        None,
        "su",
        "JM 99 99",
        "JN00",
        "SI12",
        "SU123",
        "SU123456789012",
        "51.5N 2.25W",
        "95N 1W",
        "0,0",
    ],
    "entered_sref_system": [None, "osgb", "4326", "4326", "WGS"],
    "passes": [None, "0", "-1", "1,204", "1.5"],
    "notes": [None, "", '"', 'a,\r\n"b" \\', "null"],
}
PASS_CELL_CHOICES = {
    **CELL_CHOICES,
    "lat": [None, "90", "-90.0", "90.1", "51,5"],
    "lon": ["180", "-180.01", "0", "Infinity"],
    "pass_time": [None, "0:00", "7:05:09", "23:59:59", "24:00", "7:5", "12:60", "9pm"],
    "number_of_bats": [None, "0", "3", "x"],
    "detector_identity": [None, " D2 "],
    "site_name": NAMES,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    keys_by_id = {row["id"]: row["external_key"] for row in TAXA}

    def sample_values(choices: dict[str, list]) -> dict:
        return {name: rng.choice(options) for name, options in choices.items()}

    def generate_variants(
        base_row: dict,
        choices: dict[str, list],
        size: int,
        weighted_cols: tuple[str, ...],
    ) -> list[dict]:
        rows = [base_row]
        while len(rows) < size:
            mutated_cols = rng.choices(
                [*choices, *weighted_cols * 5], k=rng.choice([0, 1, 1, 2, 3])
            )
            rows.append(
                rng.choice(rows)
                | sample_values({name: choices[name] for name in mutated_cols})
            )
        return rows

    def populate_night(id: int, row: dict) -> dict:
        key = (
            keys_by_id.get(row["taxa_taxon_list_id"])
            if rng.random() < 0.8
            else rng.choice(EXTERNAL_KEYS)
        )
        count = math.floor(rng.paretovariate(0.8)) - rng.choice([0, 0, 0, 2])
        total = rng.choice([count, count, count, count + 3, None])
        metadata = {
            "autogenerated": rng.random() < 0.15,
            "occurrence_id": 9000 + id if rng.random() < 0.2 else None,
        }
        day = {"day_of_year": row["date_start"].timetuple().tm_yday}
        definition_override = (
            {"pass_definition_id": 101} if row["import_guid"] in ("a", "b", "É") else {}
        )
        counts = {"passes": count, "passes_summed": total}
        return (
            row
            | metadata
            | day
            | definition_override
            | counts
            | {"id": id, "external_key": key}
        )

    base_night = builders.night(1, 10, temperature_c=10, wind_speed_mph=0)
    rows = generate_variants(
        base_night,
        NIGHT_CHOICES,
        900,
        ("taxa_taxon_list_id", "taxa_taxon_list_id", "import_guid"),
    )
    rng.shuffle(rows)
    nights = [populate_night(id, row) for id, row in enumerate(rows[:700], 1)]
    new_nights = [
        populate_night(id, row)
        for id, row in enumerate(rows[700:], 670)
        if row["import_guid"] not in ("c", "d")
    ]

    times = ["00:00:00", "11:59:59", "12:00:00", "21:30:00", "21:30:00", "23:59:59"]
    per_pass_choices = {
        "pass_time": times,
        "number_of_bats": [0, 1, 1, 4],
        "processed": [None, True, True, False, False],
    }
    passes = []
    pass_templates = generate_variants(
        builders.single_pass(1, 10), PASS_CHOICES, 150, ("import_guid", "date_start")
    )
    for id, row in enumerate(pass_templates * 4, 1):
        row = row | sample_values(per_pass_choices) | {"id": id}
        is_linked = rng.random() < (0.9 if row["processed"] else 0.1)
        passes.append(
            row
            | {
                "night_id": (
                    rng.choice([*range(1, 60), 680, 5000]) if is_linked else None
                )
            }
        )
    for import_guid, microseconds in (("b", 0), ("c", 1), ("e", 1)):
        arrival_time = datetime(2024, 10, 31, 23, 55, 0, microseconds)
        passes.append(
            builders.single_pass(
                len(passes) + 1, import_guid=import_guid, created_on=arrival_time
            )
        )

    def sample_request_fields() -> dict:
        source_night = rng.choice(nights)
        context_cols = (
            "import_guid",
            "date_start",
            "location_name",
            "easting",
            "northing",
        )
        night_fields = {
            name: source_night.get(name)
            for name in (*context_cols, "temperature_c", "wind_speed_mph")
        }
        grid_ref = rng.choice(
            ["SU1234", "SU1234", "SU1234", "su1234", "SU1250034500", None]
        )
        return (
            night_fields
            | sample_values(FILTER_CHOICES)
            | {"night_id": source_night["id"], "grid_ref": grid_ref}
        )

    for row in nights:
        row["map_sq_10km_id"] = rng.choice([None, 1, 2, 404])
    scope_choices = {"uploader_id": [None, 7, 8, 404], "map_sq_10km_id": [None, 1, 404]}
    kinds = ["import", "pass_import", "sample", "night", "listing"] * 25
    candidate_choices = {
        "external_key": EXTERNAL_KEYS[1:],
        "pass_definition_id": [101, 101, 102],
        "species": [None, "100% bat"],
    }

    def generate_upload_lines(
        build_line: Callable, choices: dict[str, list], import_guids: str
    ) -> list[dict]:
        lines = [
            build_line(
                line_no,
                import_guid=rng.choice(import_guids),
                **sample_values(dict(rng.sample(list(choices.items()), 2))),
            )
            for line_no in range(1, 600)
        ]
        return lines + rng.sample(lines, 40)

    file_values = {
        "taxon_list_id": 1,
        "entered_sref_system": "4326",
        "pass_definition_id": 102,
        "sensitivity": 3,
    }
    squares = [(415_000, 135_000, 10_000)] * 2 + [
        (405_000, 135_000, 2000),
        (352_500, 54_500, 10_000),
    ]
    same_name_uploader = {**builders.UPLOADERS[1], "id": 8}
    blank_name_uploader = {"id": 9, "surname": "", "first_name": ""}
    requests = [
        sample_request_fields()
        | sample_values(scope_choices)
        | {"id": id, "kind": kind}
        for id, kind in enumerate(kinds)
    ]
    return {
        "taxa": TAXA,
        "terms": [
            *builders.TERMS,
            {"id": 504, "termlist": "rainfall", "term": "Hail", "preferred": True},
        ],
        "uploaders": [*builders.UPLOADERS, same_name_uploader, blank_name_uploader],
        "map_squares": [
            {"id": id, "x": x, "y": y, "size": size}
            for id, (x, y, size) in enumerate(squares, 1)
        ],
        "nights": nights,
        "new_nights": new_nights,
        "passes": passes,
        "analysis_requests": requests,
        "candidates": [
            builders.candidate(
                id,
                id % 7,
                **sample_request_fields(),
                **sample_values(candidate_choices),
            )
            for id in range(150)
        ],
        "uploads": [
            builders.upload("m", taxon_list_id=1),
            builders.upload("n", **file_values),
            builders.upload("o", sensitivity=100),
            builders.upload("p", "passes", **file_values),
            builders.upload("q", "passes", taxon_list_id=2),
        ],
        "night_uploads": generate_upload_lines(
            builders.night_line, NIGHT_CELL_CHOICES, "mmnnoy"
        ),
        "pass_uploads": generate_upload_lines(
            builders.pass_line, PASS_CELL_CHOICES, "pppqz"
        ),
        **_generate_target_tables(rng),
    }


def _generate_target_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Generate the public tables with overlapping sample and occurrence IDs and many dangling foreign keys."""
    ids = range(9001, 9701)
    values = [
        {"attribute_id": rng.choice([1, 2, 3, 4, 5, 99]), "owner_id": rng.choice(ids)}
        for _ in range(2000)
    ]
    return {
        "public_attributes": builders.PUBLIC_ATTRIBUTES,
        "public_samples": [builders.public_sample(id) for id in rng.sample(ids, 500)],
        "public_occurrences": [
            builders.public_occurrence(id, rng.choice(ids))
            for id in rng.sample(ids, 600)
        ],
        "public_values": [
            row | {"id": id, "value": "1"} for id, row in enumerate(values)
        ],
    }
