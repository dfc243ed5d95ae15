"""Schemas for all tables, and the column groups used as grouping, join and deduplication keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
DOUBLE = DoubleType()
MEASURE = DecimalType(4, 2)
FINGERPRINT = BinaryType()


def layout(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(
    schema: StructType, without: tuple[str, ...] = ()
) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema if field.name not in without}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and dropping extra columns."""
    if df.schema == schema:
        return df
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type.simpleString()}) AS {name}"
            for name, data_type in get_column_types(schema).items()
        ]
    )


POINT = layout(x=DOUBLE, y=DOUBLE)

_SETUP_FIELDS = dict(
    pass_definition_id=LONG,
    detector_make_id=LONG,
    detector_model=STRING,
    detector_height_m=MEASURE,
    roost_within_25m=BOOLEAN,
    activity_elevated_by_roost=BOOLEAN,
    roost_species=STRING,
    linear_feature_adjacent_id=LONG,
    linear_feature_25m_id=LONG,
    anthropogenic_feature_adjacent_id=LONG,
    anthropogenic_feature_25m_id=LONG,
    temperature_c=MEASURE,
    rainfall_id=LONG,
    wind_speed_mph=INT,
)
_META_FIELDS = dict(
    method_of_classification=STRING, analysis_software_used=STRING, site_name=STRING
)
_AUDIT_FIELDS = dict(
    group_id=LONG,
    created_on=TIMESTAMP,
    created_by_id=LONG,
    updated_on=TIMESTAMP,
    updated_by_id=LONG,
    import_guid=STRING,
)
_FILTER_FIELDS = dict(
    filter_spatial_km=INT,
    filter_date=BOOLEAN,
    filter_detector_make_id=LONG,
    filter_temp=BOOLEAN,
    filter_wind=BOOLEAN,
)

# Recording setup and environmental conditions.
SETUP = tuple(_SETUP_FIELDS)
# Call classification metadata and the site name.
META = tuple(_META_FIELDS)
# Filter options that select the nights a target is compared with.
FILTER_COLUMNS = tuple(_FILTER_FIELDS)
# Grouping key for rolling up passes into a night row, excluding the night itself.
SERIES = (
    "taxa_taxon_list_id",
    "external_key",
    "lat",
    "lon",
    "sensitivity",
    "detector_identity",
    *SETUP,
    *META,
    "group_id",
    "created_by_id",
    "updated_by_id",
    "import_guid",
)
# Natural key of a night row: identifies the observation regardless of id, import or count.
RECORD = (
    *SETUP,
    "location_name",
    "entered_sref",
    "entered_sref_system",
    "easting",
    "northing",
    "date_start",
    "taxa_taxon_list_id",
    "autogenerated",
)
# Columns that determine a night's cohort membership.
COHORT_COLUMNS = (
    "pass_definition_id",
    "easting",
    "northing",
    "day_of_year",
    "detector_make_id",
    "temperature_c",
    "wind_speed_mph",
)
# Maps each label to its vocabulary. The stored column is the label name with an "_id" suffix.
TERMLIST_BY_LABEL = {
    "pass_definition": "pass_definition",
    "detector_make": "detector_make",
    "linear_feature_adjacent": "linear_feature",
    "linear_feature_25m": "linear_feature",
    "anthropogenic_feature_adjacent": "anthropogenic_feature",
    "anthropogenic_feature_25m": "anthropogenic_feature",
    "rainfall": "rainfall",
}
SETUP_LABELS = tuple(name.removesuffix("_id") for name in SETUP)
LINE_KEY = ("import_guid", "line_no")

# Values of the sensitivity column.
PUBLIC, BLURRED, PRIVATE = 1, 2, 3

PASSES = layout(
    id=LONG,
    taxa_taxon_list_id=LONG,
    external_key=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    sensitivity=INT,
    number_of_bats=INT,
    date_start=DATE,
    pass_time=STRING,
    detector_identity=STRING,
    **_SETUP_FIELDS,
    night_id=LONG,
    **_AUDIT_FIELDS,
    processed=BOOLEAN,
    **_META_FIELDS,
)
NIGHTS = layout(
    id=LONG,
    taxa_taxon_list_id=LONG,
    external_key=STRING,
    entered_sref=STRING,
    entered_sref_system=STRING,
    easting=INT,
    northing=INT,
    geom=POINT,
    map_sq_10km_id=LONG,
    sensitivity=INT,
    date_start=DATE,
    day_of_year=INT,
    passes=LONG,
    passes_summed=LONG,
    **_SETUP_FIELDS,
    notes=STRING,
    occurrence_id=LONG,
    **_AUDIT_FIELDS,
    autogenerated=BOOLEAN,
    location_name=STRING,
    **_META_FIELDS,
)
# Night columns that are maintained by jobs and are therefore absent from uploads and edits.
MAINTAINED_COLUMNS = (
    "map_sq_10km_id",
    "passes_summed",
    "occurrence_id",
    "autogenerated",
)
NEW_NIGHTS = layout(**get_column_types(NIGHTS, without=MAINTAINED_COLUMNS))

NIGHT_UPLOAD_COLUMNS = (
    "species",
    "entered_sref",
    "entered_sref_system",
    "sensitivity",
    "date_start",
    "passes",
    *SETUP_LABELS,
    "notes",
)
PASS_UPLOAD_COLUMNS = (
    "species",
    "lat",
    "lon",
    "sensitivity",
    "date_start",
    "pass_time",
    "number_of_bats",
    "detector_identity",
    *SETUP_LABELS,
    *META,
)
NIGHT_LINES = layout(
    import_guid=STRING, line_no=INT, **dict.fromkeys(NIGHT_UPLOAD_COLUMNS, STRING)
)
PASS_LINES = layout(
    import_guid=STRING, line_no=INT, **dict.fromkeys(PASS_UPLOAD_COLUMNS, STRING)
)
UPLOADS = layout(
    import_guid=STRING,
    kind=STRING,
    file_name=STRING,
    created_on=TIMESTAMP,
    created_by_id=LONG,
    taxon_list_id=LONG,
    entered_sref_system=STRING,
    pass_definition_id=LONG,
    sensitivity=INT,
)
ANALYSIS_REQUESTS = layout(
    id=LONG,
    kind=STRING,
    import_guid=STRING,
    grid_ref=STRING,
    date_start=DATE,
    location_name=STRING,
    night_id=LONG,
    easting=INT,
    northing=INT,
    temperature_c=MEASURE,
    wind_speed_mph=INT,
    uploader_id=LONG,
    map_sq_10km_id=LONG,
    **_FILTER_FIELDS,
)
CANDIDATES = layout(
    id=LONG,
    external_key=STRING,
    species=STRING,
    date_start=DATE,
    passes=INT,
    pass_definition_id=LONG,
    entered_sref=STRING,
    easting=INT,
    northing=INT,
    temperature_c=MEASURE,
    wind_speed_mph=INT,
    **_FILTER_FIELDS,
)

_PUBLIC_LOCATION_FIELDS = dict(sref=STRING, sref_system=STRING, location_name=STRING)
_PUBLIC_SAMPLE = layout(
    id=LONG,
    website_id=LONG,
    survey_id=LONG,
    date_start=DATE,
    date_end=DATE,
    date_type=STRING,
    **_PUBLIC_LOCATION_FIELDS,
    privacy_precision=INT,
    record_status=STRING,
)
_SESSION = layout(
    session_key=FINGERPRINT,
    import_guid=STRING,
    started_on=TIMESTAMP,
    ended_on=TIMESTAMP,
    settled_on=TIMESTAMP,
    pass_rows=LONG,
)
_COMPARISON_COLUMNS = (
    *COHORT_COLUMNS,
    "taxa_taxon_list_id",
    "external_key",
    "passes_summed",
    "import_guid",
)
_RANGE_POINT = dict(
    external_key=STRING, pass_definition_id=LONG, x=LONG, y=LONG, day=INT, value=LONG
)
_RANGE_SUMMARY = layout(exact=BOOLEAN, square=LONG, **_RANGE_POINT, weight=LONG)
_LIVE_NIGHT = layout(
    first_pass_id=LONG,
    night=DATE,
    **{name: PASSES[name].dataType for name in SERIES},
    pass_rows=LONG,
    passes=LONG,
)
_TAXON_TOTAL = layout(
    total_key=FINGERPRINT,
    first_night_id=LONG,
    taxon_id=LONG,
    import_guid=STRING,
    date_start=DATE,
    own_passes=LONG,
    passes_summed=LONG,
    autogenerated=BOOLEAN,
)

# Schema of every table a store can hold. For upserted tables, the first column is the key.
TABLE_SCHEMAS = {
    # Records and their lookup tables.
    "passes": PASSES,
    "nights": NIGHTS,
    "new_nights": NEW_NIGHTS,
    "taxa": layout(
        id=LONG,
        taxon_meaning_id=LONG,
        taxon_list_id=LONG,
        parent_id=LONG,
        preferred=BOOLEAN,
        external_key=STRING,
        taxon=STRING,
        preferred_taxon=STRING,
        default_common_name=STRING,
    ),
    "terms": layout(
        id=LONG, termlist=STRING, term=STRING, sort_order=INT, preferred=BOOLEAN
    ),
    "uploaders": layout(id=LONG, surname=STRING, first_name=STRING),
    "map_squares": layout(id=LONG, x=INT, y=INT, size=INT),
    # Uploads and their per-line validation results.
    "uploads": UPLOADS,
    "night_uploads": NIGHT_LINES,
    "pass_uploads": PASS_LINES,
    "accepted_night_lines": layout(id=LONG, import_guid=STRING, line_no=INT),
    "accepted_pass_lines": layout(id=LONG, import_guid=STRING, line_no=INT),
    "rejected_night_lines": layout(
        **get_column_types(NIGHT_LINES), reasons=ArrayType(STRING)
    ),
    "rejected_pass_lines": layout(
        **get_column_types(PASS_LINES), reasons=ArrayType(STRING)
    ),
    "rejected_nights": layout(
        **get_column_types(NEW_NIGHTS), reasons=ArrayType(STRING)
    ),
    # Imports pending maintenance, and imports rebuilt since their last report.
    "pending_imports": layout(import_guid=STRING),
    "rebuilt_imports": layout(import_guid=STRING),
    # Per-import metadata: partition index, pending work, night change feed and nights shared with other imports.
    "import_parts": layout(import_hash=LONG, part=LONG),
    "import_status": layout(
        import_guid=STRING,
        last_created_on=TIMESTAMP,
        last_night_id=LONG,
        waiting=LONG,
        out_of_range=LONG,
    ),
    "changed_imports": layout(import_guid=STRING, number=LONG),
    "shared_nights": layout(night_id=LONG, import_guid=STRING),
    "retracted_imports": layout(
        import_guid=STRING,
        superseded_by=STRING,
        nights_removed=LONG,
        passes_removed=LONG,
        occurrences_removed=LONG,
    ),
    # Sensitive nights deleted by a rebuild. Passes that still reference one never roll up into a less restricted row.
    "privacy_marks": layout(id=LONG, sensitivity=INT),
    # Nights deduplicated according to the rules of each report type.
    "merged_records": layout(
        record=LONG,
        report=STRING,
        **{name: NIGHTS[name].dataType for name in _COMPARISON_COLUMNS},
        outdone_before=INT,
        outdone_after=INT,
    ),
    # Aggregated counts for each taxon's reference range, their recent deltas, and each night's contribution.
    "range_summaries": _RANGE_SUMMARY,
    "range_changes": _RANGE_SUMMARY,
    "summarised_nights": layout(id=LONG, import_guid=STRING, **_RANGE_POINT),
    # Analysis requests and results.
    "analysis_requests": ANALYSIS_REQUESTS,
    "candidates": CANDIDATES,
    "candidate_scores": layout(
        candidate_id=LONG, filtercount=LONG, percentile=INT, activity_level=STRING
    ),
    "reported_imports": layout(
        import_guid=STRING, analysable=BOOLEAN, scored=LONG, report_folder=STRING
    ),
    # Public outputs of the publication run and the live feed.
    "published_samples": _PUBLIC_SAMPLE,
    "published_occurrences": layout(
        id=LONG,
        sample_id=LONG,
        website_id=LONG,
        survey_id=LONG,
        taxa_taxon_list_id=LONG,
        date_start=DATE,
        **_PUBLIC_LOCATION_FIELDS,
        sensitivity_precision=INT,
        record_status=STRING,
    ),
    "published_attributes": layout(
        owner_id=LONG, owner_type=STRING, attribute=STRING, term_id=LONG, value=STRING
    ),
    "published_nights": layout(
        night_id=LONG,
        taxa_taxon_list_id=LONG,
        date_start=DATE,
        passes=LONG,
        **_PUBLIC_LOCATION_FIELDS,
        sensitivity_precision=INT,
    ),
    # Tables of the receiving database, which uses its own attribute ids.
    "public_samples": _PUBLIC_SAMPLE,
    "public_occurrences": layout(
        id=LONG,
        sample_id=LONG,
        website_id=LONG,
        survey_id=LONG,
        taxa_taxon_list_id=LONG,
        sensitivity_precision=INT,
        record_status=STRING,
    ),
    "public_values": layout(
        id=LONG, attribute_id=LONG, owner_id=LONG, term_id=LONG, value=STRING
    ),
    "public_attributes": layout(id=LONG, owner_type=STRING, column_name=STRING),
    # Private publication state and audit logs.
    "withdrawals": layout(occurrence_id=LONG, night_id=LONG, reason=STRING),
    "withdrawn_occurrences": layout(occurrence_id=LONG, night_id=LONG),
    "withdrawn_rows": layout(source_table=STRING, id=LONG, night_id=LONG),
    "sample_keys": layout(sample_key=FINGERPRINT, sample_id=LONG),
    "published_states": layout(occurrence_id=LONG, state=FINGERPRINT),
    "publication_log": layout(
        run_at=TIMESTAMP, night_id=LONG, action=STRING, occurrence_id=LONG
    ),
    "publication_failures": layout(night_id=LONG, reason=STRING),
    # Tables maintained by streaming jobs.
    "live_nights": _LIVE_NIGHT,
    "partial_live_nights": layout(
        **get_column_types(_LIVE_NIGHT), arrived_at=TIMESTAMP
    ),
    "taxon_totals": _TAXON_TOTAL,
    "partial_taxon_totals": layout(
        **get_column_types(_TAXON_TOTAL), arrived_at=TIMESTAMP
    ),
    "open_sessions": _SESSION,
    "finished_sessions": _SESSION,
    "count_distribution": layout(
        taxa_taxon_list_id=LONG, pass_definition_id=LONG, passes=LONG, nights=LONG
    ),
    "counted_nights": layout(
        id=LONG,
        taxa_taxon_list_id=LONG,
        pass_definition_id=LONG,
        passes=LONG,
        version=LONG,
    ),
}
# Tables of the receiving database, which may be stored in a separate public folder.
RECEIVER_TABLES = (
    "public_samples",
    "public_occurrences",
    "public_values",
    "public_attributes",
)

# Partitioning schemes for the tables that jobs update incrementally.
PARTITIONED_BY_IMPORT = (
    "nights",
    "passes",
    "merged_records",
    "summarised_nights",
    "accepted_night_lines",
    "accepted_pass_lines",
    "rejected_night_lines",
    "rejected_pass_lines",
    "live_nights",
    "taxon_totals",
    "finished_sessions",
)
PARTITIONED_BY_ID = {
    "public_samples": "id",
    "public_occurrences": "id",
    "public_values": "owner_id",
    "published_samples": "id",
    "published_occurrences": "id",
    "published_attributes": "owner_id",
    "published_states": "occurrence_id",
    "sample_keys": "sample_id",
    "published_nights": "night_id",
    "counted_nights": "id",
}
# Keys used in cross-partition lookups. Parquet Bloom filters let readers skip files with no matching key.
LOOKUP_KEY_BY_TABLE = {
    "nights": "id",
    "merged_records": "record",
    "range_summaries": "square",
    "import_parts": "import_hash",
    "public_occurrences": "sample_id",
    "published_occurrences": "sample_id",
}
# Sort order within each partition, chosen for data skipping on a table's common filters. Public rows are sorted by id
# because any other order could leak private values.
SORT_ORDER_BY_TABLE = {
    "nights": (
        "pass_definition_id",
        "external_key",
        "northing DIV 100000",
        "easting DIV 100000",
        "day_of_year",
        "id",
    ),
    "merged_records": (
        "report",
        "pass_definition_id",
        "northing DIV 100000",
        "easting DIV 100000",
        "day_of_year",
    ),
    "range_summaries": (
        "exact",
        "external_key",
        "pass_definition_id",
        "square",
        "day",
        "x",
        "y",
    ),
    "range_changes": (
        "exact",
        "external_key",
        "pass_definition_id",
        "square",
        "day",
        "x",
        "y",
    ),
    "passes": ("import_guid", "id"),
    "import_parts": ("import_hash",),
    **{table: (column,) for table, column in PARTITIONED_BY_ID.items()},
}


def partition_columns(table: str) -> tuple[str, ...]:
    """Return a table's partition columns. Passes are split by ``processed`` so that rollups can skip processed rows."""
    if table == "passes":
        return "part", "processed"
    return (
        ("part",)
        if table in PARTITIONED_BY_IMPORT or table in PARTITIONED_BY_ID
        else ()
    )
