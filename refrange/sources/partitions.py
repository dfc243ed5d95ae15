"""Assign table rows to partitions, and read and write partitioned tables.

Partition size is bounded, so the partition count grows with the data while the cost of a single update does not.

- Record tables are partitioned by import. Imports fill partitions in arrival order, and a large import gets a
  dedicated partition. The ``import_parts`` table maps each import to its partition; assignments never change.
- Public tables are partitioned by id range.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.operators.joins import (
    MAX_IN_LIST_VALUES,
    fits_broadcast,
    shuffle_join_salted,
    filter_by_values,
)
from refrange.schemas import (
    LONG,
    LOOKUP_KEY_BY_TABLE,
    PARTITIONED_BY_ID,
    PARTITIONED_BY_IMPORT,
    SORT_ORDER_BY_TABLE,
    TABLE_SCHEMAS,
    get_column_types,
    conform_to_schema,
    layout,
    partition_columns,
)
from refrange.sources.filesystem import Folder
from refrange.sources.workspace import materialize

if TYPE_CHECKING:
    from pyspark.sql.types import StructType

    from refrange.sources.store import Transaction, Store

# Config key for the rows per partition in a new store. The default scales with the number of shuffle partitions.
ROWS_SETTING = "spark.refrange.rowsPerPart"
ROWS_PER_SHUFFLE_PARTITION = 2000
# Allows parallel writes even when a store starts with very little data.
MIN_INITIAL_PARTITIONS = 8
# Target number of records for a task to sort and write, unless a single partition holds more.
ROWS_PER_TASK = 200_000

# A subset of a table's partitions, or None for all of them.
PartitionIds = Sequence[int] | None

_SIZE_MARKER_PREFIX = "_rows_per_part-"


def get_rows_per_partition(store: Store, fix: bool = False) -> int:
    """Return the store's partition size. ``fix`` persists it as an empty marker folder, which overrides the config."""
    if marker := Folder(store.spark, store.folder).last_name(f"{_SIZE_MARKER_PREFIX}*"):
        return int(marker.removeprefix(_SIZE_MARKER_PREFIX))
    default_size = ROWS_PER_SHUFFLE_PARTITION * int(
        store.spark.conf.get("spark.sql.shuffle.partitions")
    )
    partition_size = int(store.spark.conf.get(ROWS_SETTING, str(default_size)))
    if fix:
        Folder(
            store.spark, f"{store.folder}/{_SIZE_MARKER_PREFIX}{partition_size}"
        ).create()
    return partition_size


def parts_of(store: Store, table: str, df: DataFrame) -> PartitionIds:
    if table in PARTITIONED_BY_ID and store.has_written(table):
        partitions_df = df.select(
            _id_range_partition(table, get_rows_per_partition(store))
        )
    elif table in PARTITIONED_BY_IMPORT and store.note("parts_filled") is not None:
        partitions_df = filter_by_values(
            store.read("import_parts"),
            df.select(_import_hash()).distinct(),
            "import_hash",
        )
    else:
        return None
    return sorted(partitions_df.select("part").distinct().toArrow()["part"].to_pylist())


def get_partition_folders(
    partition_ids: PartitionIds, subfolder: str = ""
) -> list[str] | None:
    """Return the folder of each partition, or its ``subfolder`` if given. None means the whole table."""
    if partition_ids is None:
        return [f"*/{subfolder}"] if subfolder else None
    return [
        f"part={partition_id}/{subfolder}".rstrip("/") for partition_id in partition_ids
    ]


def parse_partition_ids(folders: Sequence[str]) -> PartitionIds:
    """Parse the partition ids from folder paths relative to the table root."""
    return (
        sorted({int(folder.split("/")[0].removeprefix("part=")) for folder in folders})
        if all(folders)
        else None
    )


def scan(store: Store, table: str, partition_ids: PartitionIds) -> DataFrame:
    """Read a written table, or the given partitions of it, including the ``part`` column.

    Spark lists every folder of a table before pruning partitions, and plans with their total size. When only a few
    partitions are needed, their paths are therefore passed to the reader directly.
    """
    spark = store.spark
    table_path = f"{store.folder}/{table}"
    reader = spark.read.schema(_storage_schema(table)).option("basePath", table_path)

    def load_files() -> DataFrame:
        if partition_ids is None or len(partition_ids) > MAX_IN_LIST_VALUES:
            return reader.parquet(table_path)
        paths = [
            f"{table_path}/{folder}"
            for folder in filter(
                Folder(spark, table_path).has,
                get_partition_folders(sorted(set(partition_ids))),
            )
        ]
        return (
            reader.parquet(*paths)
            if paths
            else conform_to_schema(
                spark.range(0).select(), _storage_schema(table)
            ).limit(0)
        )

    df = store.journal.undisturbed(load_files)
    return df if partition_ids is None else df.filter(_partition_filter(partition_ids))


def write(store: Store, table: str, df: DataFrame, folder: str) -> None:
    partition_cols = partition_columns(table)
    sort_order = SORT_ORDER_BY_TABLE.get(table, ())
    df = df.to(_storage_schema(table))
    writer = (
        df.sortWithinPartitions(*partition_cols, *map(F.expr, sort_order))
        if sort_order
        else df
    ).write.partitionBy(*partition_cols)
    if table in LOOKUP_KEY_BY_TABLE:
        # Readers skip Parquet pages using min/max statistics, so each partition should have many pages.
        writer = writer.option(
            "parquet.page.row.count.limit",
            min(max(get_rows_per_partition(store) // 32, 100), 20_000),
        )
        writer = writer.option(
            f"parquet.bloom.filter.enabled#{LOOKUP_KEY_BY_TABLE[table]}", True
        )
    writer.option("parquet.bloom.filter.adaptive.enabled", True).parquet(folder)


class _PartitionIndex(NamedTuple):
    """``imports`` maps each import to its partition and, if counted, its row count. ``rows`` is the total count."""

    imports: DataFrame
    rows: int


class Partitioner:
    """Assigns the rows of a transaction to partitions and registers new imports in ``import_parts``."""

    def __init__(self, txn: Transaction) -> None:
        self._change, self._lock = txn, threading.Lock()
        self._entered: list[DataFrame] = []
        self._lookups: dict[tuple, _PartitionIndex] = {}

    def dealt_out(
        self,
        table: str,
        df: DataFrame,
        partition_ids: PartitionIds,
        new_df: DataFrame | None,
    ) -> DataFrame:
        """Add ``part`` and repartition by it. Rows must come from ``partition_ids`` or from an import in ``new_df``."""
        if not partition_columns(table):
            return df
        partition_size = get_rows_per_partition(self._change.home(table), fix=True)
        # Unlike a plain repartition, a rebalance splits a skewed partition across many tasks.
        if table in PARTITIONED_BY_ID:
            return df.withColumn(
                "part", _id_range_partition(table, partition_size)
            ).hint("rebalance", "part")
        index = self._directory(df, partition_ids, new_df, partition_size)
        if index.rows > ROWS_PER_TASK:
            return _repartition_for_write(df, index, partition_size)
        return _with_partition_id(df, index.imports.drop("rows")).hint(
            "rebalance", "part"
        )

    def dealt_alike(
        self,
        table: str,
        partition_ids: PartitionIds,
        new_df: DataFrame,
        *dfs: DataFrame,
    ) -> list[DataFrame]:
        """Co-partition ``dfs`` so that rows with the same id (the first column) and import get the same ``task``."""
        partition_size = get_rows_per_partition(self._change.home(table), fix=True)
        return [
            _repartition_for_write(
                df,
                self._directory(df, partition_ids, new_df, partition_size),
                partition_size,
            )
            for df in dfs
        ]

    def _directory(
        self,
        df: DataFrame,
        partition_ids: PartitionIds,
        new_df: DataFrame | None,
        partition_size: int,
    ) -> _PartitionIndex:
        cache_key = (
            (new_df, None if partition_ids is None else tuple(partition_ids))
            if new_df
            else (df, ())
        )
        with self._lock:
            # Cache the lookup, since tables written together usually need the same one.
            if cache_key not in self._lookups:
                self._lookups[cache_key] = self._look_up(*cache_key, partition_size)
            return self._lookups[cache_key]

    def _look_up(
        self, new_df: DataFrame, partition_ids: PartitionIds, partition_size: int
    ) -> _PartitionIndex:
        """Look up the partition of each import in ``partition_ids`` or ``new_df``, assigning one if it has none."""
        store = self._change.store
        fill_level = self._change.notes.get("parts_filled")
        hashes_df = new_df.select(_import_hash(), F.lit(True).alias("is_new"))
        for table in ("nights", "passes"):
            if fill_level is None or partition_ids is None:
                hashes_df = hashes_df.union(
                    store.read(table).select(_import_hash(), F.lit(False))
                )
            elif len(
                partition_ids
            ) * partition_size > ROWS_PER_TASK and store.has_written(table):
                hashes_df = hashes_df.union(
                    store.read(table, partition_ids).select(
                        _import_hash(), F.lit(False)
                    )
                )
        sizes_df = hashes_df.groupBy("import_hash").agg(
            F.expr("greatest(count_if(is_new), count_if(NOT is_new)) AS rows")
        )
        index_df = materialize(
            sizes_df.join(
                self._known(sizes_df, partition_ids),
                "import_hash",
                "left" if partition_ids == () else "full",
            )
        )

        is_large = F.col("rows") >= partition_size
        unassigned_df = index_df.filter("part IS NULL")
        small_import_rows = F.when(F.isnull("part") & ~is_large, F.col("rows"))
        num_unassigned, shared_rows, total_rows = index_df.agg(
            F.count_if(F.isnull("part")), F.sum(small_import_rows), F.sum("rows")
        ).first()
        if not num_unassigned:
            return _PartitionIndex(index_df, total_rows or 0)
        # Hashing the imports across the required number of partitions avoids a sort and a running total.
        partitions_needed = max(
            (shared_rows or 0) / partition_size,
            MIN_INITIAL_PARTITIONS if fill_level is None else 0,
        )
        shared_partition = F.floor(
            (fill_level or 0)
            + F.shiftrightunsigned("import_hash", 11) / 2**53 * partitions_needed
        )
        assigned_partition = F.when(
            is_large, F.col("import_hash").bitwiseOR(-(2**63))
        ).otherwise(shared_partition)
        self._entered.append(
            unassigned_df.select("import_hash", assigned_partition.alias("part"))
        )
        (self._change.replace if fill_level is None else self._change.append)(
            "import_parts", self._entered[-1]
        )
        self._change.notes["parts_filled"] = (fill_level or 0) + partitions_needed
        self._change.notes["imports_placed"] = (
            self._change.notes.get("imports_placed", 0) + num_unassigned
        )
        return _PartitionIndex(
            index_df.withColumn("part", F.coalesce("part", assigned_partition)),
            total_rows,
        )

    def _known(self, imports_df: DataFrame, partition_ids: PartitionIds) -> DataFrame:
        store = self._change.store
        assignments_df = store.read("import_parts").filter(
            F.lit(store.has_written("import_parts"))
        )
        # Filtering to the requested imports costs an extra job, which pays off once the table outgrows one partition.
        if partition_ids is not None and self._change.notes.get(
            "imports_placed", 0
        ) > get_rows_per_partition(store):
            assignments_df = filter_by_values(
                assignments_df,
                imports_df,
                "import_hash",
                also=_partition_filter(partition_ids),
            )
        for pending_df in self._entered:
            assignments_df = assignments_df.union(pending_df)
        return assignments_df


def _repartition_for_write(
    df: DataFrame, index: _PartitionIndex, partition_size: int
) -> DataFrame:
    """Add ``part`` and assign each partition to one ``task``, splitting oversized imports across several tasks.

    Adaptive query execution would size the tasks by compressed bytes, leaving each to sort millions of records.
    """
    num_tasks = max(index.rows // ROWS_PER_TASK + 1, MIN_INITIAL_PARTITIONS)
    num_slices = F.greatest(
        F.ceil(F.col("rows") / max(partition_size, ROWS_PER_TASK)), F.lit(1)
    ).cast("int")
    assigned_df = _with_partition_id(
        df, index.imports.select("import_hash", "part", num_slices.alias("slices"))
    )
    task_id = F.pmod(
        F.pmod("part", num_tasks)
        + F.pmod(F.hash(_first_non_import_column(df)), "slices"),
        num_tasks,
    )
    return assigned_df.withColumn("task", task_id.cast("int")).repartitionById(
        num_tasks, F.col("task")
    )


def _with_partition_id(df: DataFrame, index_df: DataFrame) -> DataFrame:
    df = df.withColumn("import_hash", _import_hash())
    if fits_broadcast(index_df):
        joined_df = df.join(index_df.hint("broadcast"), "import_hash", "left")
    else:
        joined_df = shuffle_join_salted(
            df,
            index_df,
            ["import_hash"],
            "left",
            spread_by=_first_non_import_column(df),
        )
    return joined_df.withColumn(
        "part",
        F.coalesce("part", F.raise_error("An import is missing from import_parts.")),
    )


def _first_non_import_column(df: DataFrame) -> str:
    return next(name for name in df.columns if name != "import_guid")


def _import_hash() -> Column:
    """Hash ``import_guid``, including null. A collision only makes two imports share a partition."""
    return F.xxhash64("import_guid").alias("import_hash")


def _id_range_partition(table: str, partition_size: int) -> Column:
    # Distant id ranges share a partition, so that sparse ids cannot create one folder each.
    return F.expr(
        f"pmod(coalesce({PARTITIONED_BY_ID[table]}, 0) DIV {partition_size}, {max(partition_size // 100, 64)}) AS part"
    )


def _partition_filter(partition_ids: Sequence[int]) -> Column:
    return F.expr(
        f"part IN ({', '.join(f'{partition_id}L' for partition_id in partition_ids)})"
        if partition_ids
        else "false"
    )


def _storage_schema(table: str) -> StructType:
    return (
        layout(**get_column_types(TABLE_SCHEMAS[table]), part=LONG)
        if partition_columns(table)
        else TABLE_SCHEMAS[table]
    )
