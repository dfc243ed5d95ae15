"""Header mappings for uploaded CSV files, and helpers to read and write their lines as raw strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.schemas import INT, PASS_UPLOAD_COLUMNS, STRING, conform_to_schema, layout
from refrange.sources.csv_files import CSV_OPTIONS, read_csv, write_csv

# Maps each column name to its header on the recording form for nightly counts.
NIGHT_HEADERS = {
    "species": "Species",
    "entered_sref": "Location",
    "entered_sref_system": "Spatial Reference System",
    "sensitivity": "Sensitivity",
    "date_start": "Date",
    "passes": "Passes per night",
    "pass_definition": "Definition of pass",
    "detector_make": "Detector make",
    "detector_model": "Detector model",
    "detector_height_m": "Detector height",
    "roost_within_25m": "Within 25m of known roost",
    "activity_elevated_by_roost": "Activity elevated as known roost nearby",
    "roost_species": "Roost species",
    "linear_feature_adjacent": "Detector next to linear feature",
    "linear_feature_25m": "Detector <25m of linear feature",
    "anthropogenic_feature_adjacent": "Detector next to anthropogenic feature",
    "anthropogenic_feature_25m": "Detector <25m of anthropogenic feature",
    "temperature_c": "Sunset Temp (°C)",
    "rainfall": "Rainfall",
    "wind_speed_mph": "Sunset Wind speed (mph)",
    "notes": "Notes",
}
# Header spellings used on older versions of the form.
LEGACY_HEADERS = {
    "anthropogenic_feature_adjacent": "Detecto next to anthropogenic feature"
}
# Pass files are machine-generated and use the column names as headers.
PASS_HEADERS = {name: name for name in PASS_UPLOAD_COLUMNS}
# A landing folder combines many uploads into a few files, so each line records its source import and line number.
LINEAGE_HEADERS = {"import_guid": "Import", "line_no": "Line"}


def write_landing_lines(
    lines_df: DataFrame, folder: str, header_by_column: Mapping[str, str]
) -> None:
    """Write uploaded lines to a landing folder as CSV files with the given headers."""
    headers = {**LINEAGE_HEADERS, **header_by_column}
    write_csv(lines_df.select(*headers).toDF(*headers.values()), folder)


def read_landing_lines(
    spark: SparkSession, folder: str, header_by_column: Mapping[str, str]
) -> DataFrame:
    """Read a landing folder, keeping uploaded values as raw strings. A file with mismatched headers is an error."""
    headers = {**LINEAGE_HEADERS, **header_by_column}
    lines_df = read_csv(
        spark, folder, layout(**dict.fromkeys(headers.values(), STRING))
    ).toDF(*headers)
    return lines_df.withColumn("line_no", F.col("line_no").cast("int"))


def read_uploaded_file(
    spark: SparkSession,
    path: str,
    import_guid: str,
    header_by_column: Mapping[str, str],
) -> DataFrame:
    """Read one raw uploaded file, numbering its lines from 1 after the header.

    The file may use form headers or column names, in any case and order. Missing columns are filled with null.
    """
    raw_df = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    if len(raw_df.inputFiles()) != 1:
        raise ValueError(f"{path} must name exactly one file.")
    aliases = [
        *header_by_column.items(),
        *LEGACY_HEADERS.items(),
        *zip(header_by_column, header_by_column),
    ]
    column_by_header = {alias.casefold(): name for name, alias in aliases}
    if unknown_headers := [
        header
        for header in raw_df.columns
        if header.strip().casefold() not in column_by_header
    ]:
        raise ValueError(f"{path} has unknown headers: {', '.join(unknown_headers)}")
    renamed_df = raw_df.toDF(
        *[column_by_header[header.strip().casefold()] for header in raw_df.columns]
    )
    # The file is read as a single partition, so the generated ids are consecutive from 0.
    numbered_df = renamed_df.withColumns(
        {
            "import_guid": F.lit(import_guid),
            "line_no": F.monotonically_increasing_id() + 1,
        }
    )
    return conform_to_schema(
        numbered_df,
        layout(
            import_guid=STRING, line_no=INT, **dict.fromkeys(header_by_column, STRING)
        ),
    )
