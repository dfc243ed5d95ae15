"""DataFrames built from literal values: a single row of arguments, and the seed vocabularies for a new store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.functions.dates import timestamp_ntz_literal
from refrange.schemas import TABLE_SCHEMAS

# The standard terms of each vocabulary, in the order they appear on the recording form.
STANDARD_TERMS = {
    "pass_definition": (
        "Registration 15s",
        "Pass 1s gap",
        "Pass 2s gap",
        "Pulses",
        "Other",
    ),
    "detector_make": (
        "Batbox",
        "Ciel",
        "Courtpan",
        "Elekon",
        "Magenta",
        "Peersonic",
        "Pettersson",
        "Titley Scientific",
        "Wildlife Acoustics",
        "Other",
    ),
    "linear_feature": (
        "None",
        "Ditch",
        "Hedgerow",
        "Running water",
        "Standing water",
        "Treeline",
        "Woodland edge",
        "Other",
    ),
    "anthropogenic_feature": (
        "None",
        "Building",
        "Fenceline",
        "Major road",
        "Minor road",
        "Streetlight",
        "Wind turbine",
        "Other",
    ),
    "rainfall": ("Dry", "Drizzle", "Heavy", "Other"),
}


def create_standard_terms(spark: SparkSession) -> DataFrame:
    """Build a terms table from the standard vocabularies, whose id ranges start at 101, 201 and so on."""
    rows = [
        (100 * list_number + sort_order, termlist, term, sort_order, True)
        for list_number, (termlist, terms) in enumerate(STANDARD_TERMS.items(), 1)
        for sort_order, term in enumerate(terms, 1)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["terms"])


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Return a single-row DataFrame with the given column values and an ``id`` of 1."""
    columns = {
        name: (
            timestamp_ntz_literal(value)
            if isinstance(value, datetime)
            else F.lit(value)
        )
        for name, value in values.items()
    }
    return spark.range(1, 2, numPartitions=1).withColumns(columns)
