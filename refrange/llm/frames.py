"""Helpers for adding result columns to a DataFrame without column name collisions."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from refrange.llm.texts import CHUNK_BYTES, iter_chunks
from refrange.sources.workspace import make_unique_name


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_column(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def columns_except(df: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return the column names of ``df`` whose lower-case form is not in ``excluded``."""
    return [name for name in df.columns if name.lower() not in excluded]


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``working_cols``."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unwrap_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_rows`` and append ``result_cols``, replacing columns of the same name."""
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in columns_except(df.select("row.*"), result_cols)
    )
    return df.select(
        *passthrough_cols, *(value.alias(name) for name, value in result_cols.items())
    )


def with_text_results(
    df: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each chunk of texts and add the result columns defined by ``schema``, without a shuffle.

    Only the text column is sent to Python, with nulls replaced by empty strings.
    """
    prepare_workers(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def to_struct(values: Mapping[str, object]) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(values[field.name], field.type) for field in fields],
            fields=fields,
        )

    @F.arrow_udf(result_schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(to_struct, map(compute, iter_chunks(texts)))
            # Python workers are reused across tasks, and their allocators would otherwise retain peak memory.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    # Wrap the UDF in a generator (inline) so that a downstream filter on its results does not evaluate it again.
    result_cols = F.inline(F.array(compute_batches(text_column(text))))
    return df.select(*map(column, columns_except(df, result_schema.names)), result_cols)


def with_batch_results(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Mapping[str, object]],
    schema: str,
) -> DataFrame:
    """Add result columns like ``with_text_results``, passing ``compute`` one Arrow array per column in ``inputs``."""
    prepare_workers(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    @F.arrow_udf(result_schema)
    def compute_batch(*batch: pa.Array) -> pa.Array:
        values = compute(*batch)
        return pa.StructArray.from_arrays(
            [pa.array(values[field.name], field.type) for field in fields],
            fields=fields,
        )

    return df.select(
        *map(column, columns_except(df, result_schema.names)),
        F.inline(F.array(compute_batch(*inputs))),
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the session's Arrow batch size at about one chunk.

    An executor holds several off-heap copies of each batch, and Spark's default limit is 32 times as high.
    """
    ship_library(spark.sparkContext)
    max_batch_bytes = min(spark._jconf.arrowMaxBytesPerBatch(), CHUNK_BYTES * 15 // 16)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_batch_bytes)


@lru_cache(maxsize=1)
def ship_library(context: SparkContext) -> None:
    """Zip this library and distribute it to the executors once, so it does not need to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    staging_dir = Path(SparkFiles.getRootDirectory(), make_unique_name("outbox"))
    staging_dir.mkdir()
    with zipfile.ZipFile(
        staging_dir / f"{make_unique_name(package_dir.name)}.zip", "w"
    ) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    context.addPyFile(archive.filename)
