"""Migrate archived nights and passes to the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.schemas import INT, META, TABLE_SCHEMAS, get_column_types, layout
from refrange.sources.old_layouts import read_archive
from refrange.sources.workspace import side_by_side


def migrate_archive(
    spark: SparkSession, archive_folder: str, output_folder: str
) -> DataFrame:
    """Write an archive's nights and passes to a new store, then read back and return the migrated rows.

    Columns missing from a legacy schema become null, and retired columns are dropped. Older passes had a map
    reference instead of latitude and longitude; those missing either coordinate go to ``rejected_passes.parquet``.
    """
    has_coordinates = F.isnotnull("lat") & F.isnotnull("lon")

    def write_partition(table: str, schema_version: int, df: DataFrame) -> None:
        df.write.parquet(f"{output_folder}/{table}.parquet/layout={schema_version}")

    def read_migrated_table(table: str) -> DataFrame:
        reader = spark.read.schema(
            layout(**get_column_types(TABLE_SCHEMAS[table]), layout=INT)
        )
        return reader.parquet(f"{output_folder}/{table}.parquet").withColumn(
            "source_table", F.lit(table)
        )

    with side_by_side(spark) as submit:
        for schema_version, nights in read_archive(
            spark, archive_folder, "nights"
        ).items():
            submit(write_partition, "nights", schema_version, nights)
        for schema_version, passes in read_archive(
            spark, archive_folder, "passes"
        ).items():
            submit(
                write_partition,
                "passes",
                schema_version,
                passes.filter(has_coordinates),
            )
            submit(
                write_partition,
                "rejected_passes",
                schema_version,
                passes.filter(~has_coordinates).withColumn(
                    "reason", F.lit("no position")
                ),
            )
    migrated = read_migrated_table("nights").unionByName(
        read_migrated_table("passes"), allowMissingColumns=True
    )
    return migrated.select(
        "source_table", "id", "layout", "date_start", "location_name", *META
    )
