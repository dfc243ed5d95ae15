"""Partition a corpus into sorted shards of roughly equal byte size by histogram sort, using only built-in functions.

Histogram sort (Kale and Krishnan, 1993) finds the splitters before moving any rows. It generates candidate splitters
(*probes*), counts the exact bytes below each, and refines the probes wherever a splitter is not yet within tolerance.
Only these aggregates are collected to the driver. The rows are then shuffled once.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrange.llm.frames import column, text_column, unwrap_rows, wrap_rows
from refrange.operators.joins import get_shuffle_partitions
from refrange.sources.workspace import materialize

# Bytes per record in a shard file, in addition to the text.
RECORD_OVERHEAD = 8
PROBES_PER_SPLITTER = 32

# A sort key is the order value times this constant, plus a hash of the row's key as a tiebreaker.
_TIEBREAK_RANGE = 10**18
_SORT_KEY_TYPE = "decimal(38, 0)"


class _Bucket(NamedTuple):
    """Statistics for the rows between two adjacent probes."""

    least: int
    greatest: int
    size: int
    rows: int


class _Splitter(NamedTuple):
    sort_key: int
    rows_before: int
    bytes_before: int


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    order: Column | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 byte length, 0 if null, plus 8) and zero-based ``shard`` and ``slot`` columns.

    Rows are sorted by the integer expression ``order``, nulls first. It defaults to a hash of the text, which
    randomises the order and keeps duplicates adjacent. Rows with equal ``order`` share a shard unless they exceed the
    shard size, in which case they are split by ``key_col``; rows equal in both are never split. Each boundary deviates
    from its target byte offset by at most ``tolerance`` times the shard size, or by half of the unsplittable group at
    that boundary. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    order = (
        F.xxhash64(text_column(text_col))
        if order is None
        else F.coalesce(order.cast("long"), F.lit(-(2**63)))
    )
    sort_key = order.cast("decimal(19, 0)") * F.lit(_TIEBREAK_RANGE) + F.pmod(
        F.xxhash64(column(key_col)), F.lit(_TIEBREAK_RANGE)
    )
    size = F.octet_length(text_column(text_col)).cast("long") + RECORD_OVERHEAD
    keyed = wrap_rows(documents, sort_key=sort_key.cast(_SORT_KEY_TYPE), size=size)

    # A shard may be too large for one task to sort, so subdivide it into ranges.
    ranges_per_shard = math.ceil(4 * get_shuffle_partitions(documents) / n_shards)
    splitters = _find_splitters(
        materialize(keyed.drop("row")), n_shards, ranges_per_shard, tolerance
    )
    range_starts = [0, *(splitter.rows_before for splitter in splitters)]
    first_slots = [
        start - range_starts[i - i % ranges_per_shard]
        for i, start in enumerate(range_starts)
    ]
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("sort_key", "size")) - 1
    )
    return unwrap_rows(
        _with_range(keyed, [splitter.sort_key for splitter in splitters]),
        size=F.col("size"),
        shard=F.floor(F.col("range") / ranges_per_shard).cast("int"),
        slot=F.get(_array_literal(first_slots, "long"), "range") + index_in_range,
    )


def write_shards(sharded: DataFrame, output_folder: str) -> None:
    """Write Parquet to a new folder, partitioned by shard, without another shuffle. Files are sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_folder
    )


def _find_splitters(
    keys: DataFrame, n_shards: int, ranges_per_shard: int, tolerance: float
) -> list[_Splitter]:
    """Return the splitter at the start of each range except the first."""
    buckets = _count_buckets(keys, [])
    if not (total := sum(bucket.size for bucket in buckets)):
        return []
    shard_targets = [total * i // n_shards for i in range(1, n_shards)]
    shard_splitters, buckets = _refine_splitters(
        keys,
        buckets,
        shard_targets,
        tolerance * total / n_shards,
        heaviest_whole=total / n_shards,
    )
    # Boundaries within a shard only balance task load, so they can be approximate and can split any group.
    shard_bounds = pairwise(
        [0, *(splitter.bytes_before for splitter in shard_splitters), total]
    )
    range_targets = [
        low + (high - low) * i // ranges_per_shard
        for low, high in shard_bounds
        for i in range(ranges_per_shard)
    ]
    return _refine_splitters(
        keys,
        buckets,
        range_targets[1:],
        total / n_shards / ranges_per_shard / 2,
        heaviest_whole=0,
    )[0]


def _refine_splitters(
    keys: DataFrame,
    buckets: list[_Bucket],
    targets: Sequence[int],
    tolerance_bytes: float,
    heaviest_whole: float,
) -> tuple[list[_Splitter], list[_Bucket]]:
    """Return a splitter near each target byte offset, and the final buckets, whose edges include the splitters."""
    oversized_groups: set[int] = set()

    def can_split(bucket: _Bucket) -> bool:
        min_order = bucket.least // _TIEBREAK_RANGE
        max_order = bucket.greatest // _TIEBREAK_RANGE
        if min_order == max_order and bucket.size > heaviest_whole:
            oversized_groups.add(min_order)
        return min_order < max_order or (
            min_order in oversized_groups and bucket.least < bucket.greatest
        )

    while True:
        bytes_before = list(accumulate((bucket.size for bucket in buckets), initial=0))
        rows_before = list(accumulate((bucket.rows for bucket in buckets), initial=0))
        edges = [*(bucket.least for bucket in buckets), buckets[-1].greatest + 1]
        splitters, probes, converged = [], set(), True
        for target in targets:
            bucket_index = min(bisect_right(bytes_before, target), len(buckets)) - 1
            nearest_edge = min(
                bucket_index,
                bucket_index + 1,
                key=lambda edge: abs(bytes_before[edge] - target),
            )
            splitters.append(
                _Splitter(
                    edges[nearest_edge],
                    rows_before[nearest_edge],
                    bytes_before[nearest_edge],
                )
            )
            probes.update(edges[bucket_index : bucket_index + 2])
            if abs(bytes_before[nearest_edge] - target) > tolerance_bytes and can_split(
                buckets[bucket_index]
            ):
                probes.update(_generate_probes(buckets[bucket_index]))
                converged = False
        if converged:
            return splitters, buckets
        buckets = _count_buckets(keys, sorted(probes))


def _generate_probes(bucket: _Bucket) -> list[int]:
    """Return evenly spaced sort keys that split a bucket, aligned to order values if it spans more than one."""
    unit = (
        _TIEBREAK_RANGE
        if bucket.least // _TIEBREAK_RANGE < bucket.greatest // _TIEBREAK_RANGE
        else 1
    )
    low = bucket.least // unit
    high = bucket.greatest // unit
    return [
        (high - (high - low) * i // PROBES_PER_SPLITTER) * unit
        for i in range(PROBES_PER_SPLITTER)
    ]


def _count_buckets(keys: DataFrame, probes: Sequence[int]) -> list[_Bucket]:
    grouped = _with_range(keys, probes).groupBy("range")
    rows = (
        grouped.agg(F.min("sort_key"), F.max("sort_key"), F.sum("size"), F.count("*"))
        .drop("range")
        .collect()
    )
    return sorted(_Bucket(*map(int, row)) for row in rows)


def _with_range(df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Add ``range``, the number of sorted ``boundaries`` at or below ``sort_key``, using binary search."""
    boundary_array = _array_literal(boundaries, _SORT_KEY_TYPE)
    df = df.withColumn("range", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = F.col("range") + (1 << bit)
        should_advance = F.get(boundary_array, candidate - 1) <= F.col("sort_key")
        df = df.withColumn(
            "range", F.when(should_advance, candidate).otherwise(F.col("range"))
        )
    return df


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid a slow JVM call per element."""
    return F.from_json(F.lit(str(list(values))), f"array<{element_type}>")
