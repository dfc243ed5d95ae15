"""Assign ids and row numbers without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrange.operators.joins import (
    id_block,
    repartition_by_block,
    is_small,
    join_copartitioned,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from refrange.sources.workspace import materialize

# Enough buckets to keep each per-bucket sort small, even with a trillion rows in total.
ID_BUCKETS = 1 << 20
# The offset between consecutive partitions in ``monotonically_increasing_id``.
_ROWS_PER_TASK = 1 << 33


def get_max_id(*tables: DataFrame, at_least: int = 0) -> int:
    """Return the maximum id in single-column ``tables``, or ``at_least``. Files with no id above it are skipped."""
    ids = reduce(DataFrame.union, tables).toDF("id")
    return ids.filter(F.col("id") > at_least).agg(F.max("id")).first()[0] or at_least


def with_new_ids(
    df: DataFrame,
    key_cols: Sequence[str],
    above: int,
    id_col: str = "id",
    lanes: int = ID_BUCKETS,
) -> DataFrame:
    """Assign each row a unique id greater than ``above``. ``key_cols`` must uniquely identify the rows.

    Rows are hashed into ``lanes`` buckets with interleaved id sequences; fewer buckets leave fewer gaps. Unlike
    hashes, these ids cannot collide; unlike partition counters, they are deterministic across task retries.
    """
    row_idx = (
        F.row_number()
        .over(Window.partitionBy("lane").orderBy(F.xxhash64(*key_cols), *key_cols))
        .cast("long")
        - 1
    )
    bucketed = df.withColumn("lane", F.pmod(F.xxhash64(*key_cols), lanes))
    return bucketed.withColumn(
        id_col, row_idx * lanes + F.col("lane") + (above + 1)
    ).drop("lane")


def with_secondary_ids(
    df: DataFrame,
    key_cols: Sequence[str],
    above: int,
    id_col: str,
    lanes: int = ID_BUCKETS,
) -> DataFrame:
    """Like ``with_new_ids``, for wide records that already have an ``id`` and are cheap to read twice.

    Only ids and key hashes are shuffled by bucket. Full records stay clustered by id, so they compress several
    times better in this shuffle and all downstream ones.
    """
    if is_small(df):
        return with_new_ids(df, key_cols, above, id_col, lanes)
    hashed = df.withColumns(
        {"own_id": F.coalesce("id", F.lit(0)), "key_hash": F.xxhash64(*key_cols)}
    )
    join_keys = ["own_id", "key_hash"]
    bucket = F.pmod("key_hash", lanes)
    num_partitions = estimate_num_partitions(df)
    bucket_window = Window.partitionBy(bucket).orderBy("key_hash", "own_id")
    row_idx = F.row_number().over(bucket_window).cast("long") - 1
    # Number duplicates on both sides of the join so that each matches exactly one id.
    id_exprs = {
        id_col: row_idx * lanes + bucket + (above + 1),
        "copy": row_idx + 2 - F.rank().over(bucket_window),
    }
    ids = repartition_by_block(
        hashed.select(*join_keys).withColumns(id_exprs),
        id_block("own_id"),
        num_partitions,
    )
    duplicate_num = (
        F.row_number()
        .over(Window.partitionBy(*join_keys, "task").orderBy("own_id"))
        .cast("long")
    )
    numbered = repartition_by_block(
        hashed.drop(id_col), id_block("own_id"), num_partitions
    ).withColumn("copy", duplicate_num)
    return join_copartitioned(numbered, ids, [*join_keys, "copy"], "inner").drop(
        *join_keys, "copy"
    )


def materialize_with_ids(df: DataFrame, above: int) -> DataFrame:
    """Materialize ``df`` and assign each row a unique ``id`` greater than ``above``, without a shuffle.

    Ids come from per-partition counters. They are stable once materialized, but may differ between runs.
    """
    numbered = materialize(df.withColumn("id", F.monotonically_increasing_id()))
    num_partitions = get_max_id(numbered.select("id")) // _ROWS_PER_TASK + 1
    return numbered.withColumn(
        "id",
        F.expr(
            f"id % {_ROWS_PER_TASK} * {num_partitions} + id DIV {_ROWS_PER_TASK} + {above + 1}"
        ),
    )


def with_row_number(
    df: DataFrame, order_col: str, output_col: str = "position"
) -> DataFrame:
    """Add a global row number starting at 1, ordered by a unique numeric ``order_col``.

    Values are split into quantile buckets, one per shuffle partition. Each bucket is numbered
    independently and offset by the total row count of the preceding buckets.
    """
    num_buckets = max(get_shuffle_partitions(df), 2)
    quantiles = df.approxQuantile(
        order_col, [i / num_buckets for i in range(1, num_buckets)], 0.1 / num_buckets
    ) or [0.0]
    splits = [float("-inf"), *sorted(set(quantiles)), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="range"
    ).transform(df)
    sizes = dict(bucketed.groupBy("range").count().collect())
    offsets = list(
        accumulate((sizes.get(bucket, 0) for bucket in range(len(splits))), initial=0)
    )
    bucket_row_num = (
        F.row_number().over(Window.partitionBy("range").orderBy(order_col)).cast("long")
    )
    return bucketed.withColumn(
        output_col, F.get(F.lit(offsets), F.col("range").cast("int")) + bucket_row_num
    ).drop("range")
