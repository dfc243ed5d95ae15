"""Legacy schema versions of archived nights and passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refrange.schemas import (
    META,
    NIGHTS,
    PASSES,
    POINT,
    TABLE_SCHEMAS,
    STRING,
    get_column_types,
    conform_to_schema,
    layout,
)
from refrange.sources.filesystem import Folder

_PASSES_WITH_MAP_REFERENCE = layout(
    **get_column_types(PASSES, without=META),
    entered_sref=STRING,
    entered_sref_system=STRING,
    geom=POINT,
)

ARCHIVE_SCHEMAS = {
    "nights": {
        1: layout(**get_column_types(NIGHTS, without=("location_name", *META))),
        2: layout(**get_column_types(NIGHTS, without=META)),
        3: layout(**get_column_types(NIGHTS, without=("site_name",))),
        4: NIGHTS,
    },
    "passes": {
        1: _PASSES_WITH_MAP_REFERENCE,
        2: _PASSES_WITH_MAP_REFERENCE,
        3: layout(**get_column_types(PASSES, without=("site_name",))),
        4: PASSES,
    },
}


def archive_path(archive_folder: str, table: str, version: int) -> str:
    return f"{archive_folder}/{table}/layout_{version}"


def read_archive(
    spark: SparkSession, archive_folder: str, table: str
) -> dict[int, DataFrame]:
    """Return a table's archived rows conformed to the current schema, keyed by their original schema version."""
    dfs_by_version = {
        version: conform_to_schema(
            spark.read.schema(schema).parquet(path), TABLE_SCHEMAS[table]
        )
        for version, schema in ARCHIVE_SCHEMAS[table].items()
        if Folder(spark, path := archive_path(archive_folder, table, version)).exists()
    }
    if not dfs_by_version:
        raise FileNotFoundError(f"{archive_folder} holds no archived {table}.")
    return dfs_by_version
