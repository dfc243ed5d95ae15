"""CSV exports. They contain private rows, so the output folder needs the same access controls as the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.operators.listings import label_nights, label_passes
from refrange.sources.csv_files import write_csv
from refrange.sources.store import read_tables
from refrange.sources.workspace import make_folder_path


def export_nights(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Export all nights with readable labels, ordered by id, and return the exported rows."""
    nights = label_nights(
        *read_tables(spark, data_dir, "nights", "taxa", "terms", "uploaders")
    )
    write_csv(
        nights,
        output_folder or make_folder_path(spark, "nights-export"),
        order_by=["id"],
    )
    return nights


def export_within_night_passes(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    import_guid: str | None = None,
) -> DataFrame:
    """Export the individual passes of one import or all imports, ordered by import and id."""
    passes = label_passes(*read_tables(spark, data_dir, "passes", "taxa"))
    if import_guid is not None:
        passes = passes.filter(F.col("import_guid") == import_guid)
    write_csv(
        passes,
        output_folder or make_folder_path(spark, "passes-export"),
        order_by=["import_guid", "id"],
    )
    return passes
