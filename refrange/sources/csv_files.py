"""CSV reader and writer that round-trip values losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refrange.sources.workspace import make_unique_name

# RFC 4180 quoting, which spreadsheets and R expect.
CSV_OPTIONS = {"header": True, "escape": '"'}
# Multiline CSV files are not splittable, so cap the file size to limit the work per read task.
ROWS_PER_FILE = 100_000


def write_csv(
    df: DataFrame,
    folder: str,
    order_by: Sequence[str] = (),
    folder_per: str | None = None,
) -> None:
    """Write CSV files with headers to a new folder. Read in filename order, the rows are sorted by ``order_by``.

    ``folder_per`` partitions the output into one subfolder per value of that column. The sort range-partitions on
    all sort columns, so a very large subfolder is still written by many tasks.
    """
    partition_by = [folder_per] if folder_per else []
    if partition_by or order_by:
        df = df.orderBy(*partition_by, *[F.asc_nulls_last(name) for name in order_by])
    df.write.partitionBy(partition_by).options(
        **CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(folder)


def reader_options() -> dict[str, str | bool]:
    """Return options that validate headers, fail on malformed input and distinguish a quoted ``""`` from null."""
    # Spark reads both quoted and unquoted empty fields as null unless nullValue is a string absent from the data.
    null_sentinel = make_unique_name("null")
    return {
        **CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": null_sentinel,
    }


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**reader_options()).csv(folder)
