"""Join helpers: null-safe joins, hot key salting and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

# Map lookups are linear scans, so a hash join is faster above this size.
MAX_MAP_ENTRIES = 100
# A longer IN list would bloat the query plan and allow little file skipping.
MAX_IN_LIST_VALUES = 500
# The sampling fraction for hot key detection, and the estimated row count above which a key is hot.
HOT_KEY_SAMPLE, HOT_KEY_ROWS = 0.01, 10_000
# Keys outside the top few hundred have too small a share of the rows to cause stragglers.
MAX_HOT_KEYS = 500
# Records can be up to 40 times larger in memory than on disk.
FILE_BYTES_PER_TASK = 4 << 20
# Ids that differ only in this many low-order bits belong to the same block.
ID_BLOCK_BITS = 10
_UNKNOWN_BYTES = 2**63 - 1


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on null-safe key equality and an optional ``where`` condition, keeping the left side's key columns.

    With null-safe keys, Spark reshuffles an aggregated side instead of reusing its partitioning.
    This lets adaptive query execution (AQE) split a skewed partition across tasks.
    """
    aliases = {name: f"other_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    condition = condition if where is None else condition & where
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_salted(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "id",
) -> DataFrame:
    """Null-safe join a large, possibly skewed ``df`` to a ``summary`` with few rows per key."""
    if fits_broadcast(summary):
        return join_null_safe(df, summary, on, how)
    return shuffle_join_salted(df, summary, on, how, spread_by)


def shuffle_join_salted(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str = "id",
    where: Column | None = None,
) -> DataFrame:
    """Like ``join_salted``, for a ``summary`` too large to broadcast and with an optional ``where`` condition.

    AQE detects skew by size in bytes and misses duplicate rows because they compress so well, so hot keys
    are detected by sampling instead. Their rows are salted by ``spread_by`` across all tasks, and their
    summary rows are replicated for each salt. Sampling affects only load balancing, never the result.
    """
    if not (hot_key_hashes := _find_hot_key_hashes(df, on, spread_by)):
        return join_null_safe(df, summary, on, how, where)
    salted, replicated = _add_salt(
        df, summary, F.xxhash64(*on).isin(hot_key_hashes), spread_by
    )
    return join_null_safe(salted, replicated, [*on, "salt"], how, where).drop("salt")


def join_salted_blocks(
    df: DataFrame, summary: DataFrame, key: str, block: Column, how: str
) -> DataFrame:
    """Like ``join_salted`` for a non-null ``key``, but keep each small ``block`` of keys together unless it is hot."""
    if fits_broadcast(summary):
        return df.join(summary, key, how)
    salted, replicated = _add_salt(
        df,
        summary,
        F.xxhash64(block).isin(_find_hot_key_hashes(df, [block], "id")),
        "id",
    )
    return join_in_blocks(
        salted, replicated, [key, "salt"], F.struct(block, "salt"), how
    ).drop("salt")


def _add_salt(
    df: DataFrame, summary: DataFrame, is_hot: Column, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    num_salts = F.when(is_hot, 4 * get_shuffle_partitions(df)).otherwise(1)
    salted = df.withColumn("salt", F.pmod(F.hash(spread_by), num_salts))
    return salted, summary.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def _find_hot_key_hashes(
    df: DataFrame, on: Sequence[Column | str], spread_by: str
) -> list[int]:
    # Hash-based sampling is deterministic across task retries and can be pushed down to the scan.
    sampled = df.filter(F.xxhash64(spread_by).between(0, int(HOT_KEY_SAMPLE * 2**64)))
    counts = sampled.groupBy(F.xxhash64(*on).alias("key")).count()
    hot_keys = counts.filter(F.col("count") > HOT_KEY_ROWS * HOT_KEY_SAMPLE).orderBy(
        F.desc("count")
    )
    return [row.key for row in hot_keys.take(MAX_HOT_KEYS)]


def fits_broadcast(df: DataFrame, fan_out: int = 1) -> bool:
    """Return whether ``fan_out`` times the estimated size of ``df`` is within the session's broadcast threshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes * fan_out <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input file size of ``df`` is within the session's broadcast threshold.

    Spark estimates a column's size as its share of the compressed file size. For wide records this puts ids at
    under a byte each, so it would collect over ten million of them on the driver.
    """
    return sum(_input_bytes(df)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _input_bytes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]


def shuffle_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent Spark from broadcasting ``df``, unless it ``is_small``."""
    return df if is_small(df) else df.hint("merge")


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate a partition count at which each partition of the largest input table of ``dfs`` fits in memory."""
    known_sizes = [
        size for df in dfs for size in _input_bytes(df) if size < _UNKNOWN_BYTES
    ]
    return max(
        get_shuffle_partitions(dfs[0]),
        max(known_sizes, default=0) // FILE_BYTES_PER_TASK,
    )


def repartition_for_aggregation(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a large ``df`` to bound partition size before a high-cardinality aggregation on ``key_cols``.

    Otherwise each scan task would partially aggregate its entire input, which may be millions of rows.
    """
    return (
        df if is_small(df) else df.repartition(estimate_num_partitions(df), *key_cols)
    )


def join_by_id(
    left: DataFrame, right: DataFrame, on: Sequence[str] = ("id",), how: str = "inner"
) -> DataFrame:
    """Inner, left or anti join two potentially large tables. The first join key must be a nearly unique id."""
    if is_small(right):
        return left.join(right, list(on), how)
    if is_small(left) and fits_broadcast(left):
        return left.join(prefilter_by_batch(right, left, on[0]), list(on), how)
    return join_in_blocks(left, right, on, id_block(on[0]), how)


def id_block(id_col: str) -> Column:
    """Return a block number shared by adjacent ids, whose rows were usually ingested together and are similar."""
    return F.shiftright(F.col(id_col).cast("long"), ID_BLOCK_BITS)


def join_in_blocks(
    left: DataFrame, right: DataFrame, on: Sequence[str], block: Column, how: str
) -> DataFrame:
    """Shuffle join with each ``block`` of keys colocated, since similar rows only compress well when adjacent."""
    num_partitions = estimate_num_partitions(left, right)
    return join_copartitioned(
        repartition_by_block(left, block, num_partitions),
        repartition_by_block(right, block, num_partitions),
        on,
        how,
    )


def repartition_by_block(
    df: DataFrame, block: Column, num_partitions: int
) -> DataFrame:
    """Hash partition by ``block``, storing the partition id in the ``task`` column."""
    return df.withColumn("task", F.pmod(F.hash(block), num_partitions)).repartitionById(
        num_partitions, F.col("task")
    )


def join_copartitioned(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join tables that are already co-partitioned by ``task``, without another shuffle."""
    if how == "left_anti":
        # Spark would push an anti join below the repartition, adding an extra shuffle.
        flagged = join_copartitioned(
            left, right.select(*on, "task", F.lit(True).alias("has_match")), on, "left"
        )
        return flagged.filter("has_match IS NULL").select(*left.drop("task").columns)
    return left.join(right.hint("merge"), [*on, "task"], how).drop("task")


def broadcast_if_small(
    lookup: DataFrame, source: DataFrame, fan_out: int = 1
) -> DataFrame:
    """Add a broadcast or merge hint to ``lookup``, which has at most ``fan_out`` rows per row of ``source``.

    The size check uses ``source`` because Spark knows the size of a stored table but misestimates derived
    ones: it multiplies sizes across joins and ignores ``explode``.
    """
    return lookup.hint("broadcast" if fits_broadcast(source, fan_out) else "merge")


def prefilter_by_batch(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows of a large ``table`` that match ``batch`` on ``column``.

    An outer or anti join cannot broadcast its preserved side, so even a small batch would shuffle the whole
    table. If the batch is small enough, a broadcast semi join first filters the table during the scan.
    """
    if not fits_broadcast(batch):
        return table
    return table.join(
        batch.select(column).distinct().hint("broadcast"), column, "left_semi"
    )


def with_lookup_values(
    df: DataFrame, lookup: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each name in ``keys`` by looking up its key in a key-value table with unique keys.

    A tiny table is inlined in the plan as a map literal. A larger one is joined once per key.
    """
    key_type, value_type = (field.dataType for field in lookup.schema)
    lookup = lookup.toDF("lookup_key", "lookup_value").filter("lookup_key IS NOT NULL")
    entries = lookup.take(MAX_MAP_ENTRIES + 1)
    if len(entries) <= MAX_MAP_ENTRIES:
        lookup_map = F.create_map(
            *[F.lit(item) for entry in entries for item in entry]
        ).cast(MapType(key_type, value_type))
        return df.withColumns(
            {name: F.try_element_at(lookup_map, key) for name, key in keys.items()}
        )
    for name, key in keys.items():
        joined = df.join(lookup, key == F.col("lookup_key"), "left")
        df = joined.withColumn(name, F.col("lookup_value")).drop(
            "lookup_key", "lookup_value"
        )
    return df


def filter_by_values(
    df: DataFrame, values_df: DataFrame, column: str, also: Column | None = None
) -> DataFrame:
    """Keep rows whose ``column`` value appears in ``values_df``, or that satisfy the ``also`` condition.

    A short list of values becomes an IN filter, so Parquet predicate pushdown can skip most of a large table.
    """
    value_rows = values_df.select(column).take(MAX_IN_LIST_VALUES + 1)
    if len(value_rows) <= MAX_IN_LIST_VALUES:
        in_list = F.col(column).isin(
            {value for (value,) in value_rows if value is not None}
        )
        return df.filter(in_list if also is None else in_list | also)
    if also is None:
        return df.join(values_df.select(column), column, "left_semi")
    flagged = df.join(
        values_df.select(column, F.lit(True).alias("is_wanted")).distinct(),
        column,
        "left",
    )
    return flagged.filter(F.col("is_wanted") | also).drop("is_wanted")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fan_out(df: DataFrame, *key_cols: str) -> DataFrame:
    """Spread a small ``df`` across all shuffle partitions before a fan-out join.

    AQE sizes partitions by their input and would otherwise coalesce these rows into one.
    """
    return df.repartition(get_shuffle_partitions(df), *key_cols)
