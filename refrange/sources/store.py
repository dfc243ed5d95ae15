"""A folder of plain, partitioned Parquet tables, which any reader can open without this library.

A job writes the partitions that it modifies to a staging folder, and ``journal`` then moves them into place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.operators.joins import (
    fits_broadcast,
    is_small,
    join_by_id,
    join_copartitioned,
)
from refrange.schemas import RECEIVER_TABLES, TABLE_SCHEMAS, conform_to_schema
from refrange.sources import partitions
from refrange.sources.arrivals import record_arrival
from refrange.sources.filesystem import Folder
from refrange.sources.journal import Journal, Staging
from refrange.sources.partitions import PartitionIds
from refrange.sources.workspace import make_folder_path, side_by_side


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return Store.open(spark, folder).read_all(*tables)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return Store.open(spark, folder).read(table)


class Store:
    """The tables in ``folder``. Reads fall back to seed data in ``<table>.parquet`` until a job writes ``<table>/``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.journal = Journal(spark, self.folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Store:
        """Open an existing store. Raise if it is missing, so that a mistyped path is not read as empty tables."""
        if not Folder(spark, str(folder)).exists():
            raise FileNotFoundError(f"There is no store at {folder}.")
        return cls(spark, folder)

    @classmethod
    def copy_of(
        cls, spark: SparkSession, source: str, folder: str | None = None
    ) -> Store:
        """Create a copy-on-write clone of ``source``, or reopen the clone left by an earlier run."""
        store = cls(spark, folder or make_folder_path(spark, "store"))
        origin = Folder(spark, cls.open(spark, source).folder).qualified()
        target = Folder(spark, store.folder)
        if origin not in (store.note("origin"), target.qualified()):
            if any(
                name.removesuffix(".parquet") in (*TABLE_SCHEMAS, "_journal")
                for name in target.names("*")
            ):
                raise ValueError(
                    f"{store.folder} holds another store, so it cannot become a copy of {source}."
                )
            with store.commit() as txn:
                txn.notes["origin"] = origin
        return store

    def read(self, table: str, partition_ids: PartitionIds = None) -> DataFrame:
        """Read a table with its declared schema, pruned to ``partition_ids`` if possible. A missing table is empty."""
        origin = self.note("origin")
        seed_path = f"{self.folder}/{table}.parquet"
        if self.has_written(table):
            return partitions.scan(self, table, partition_ids).to(TABLE_SCHEMAS[table])
        if Folder(self.spark, seed_path).exists():
            return (
                self.spark.read.schema(TABLE_SCHEMAS[table])
                .parquet(seed_path)
                .to(TABLE_SCHEMAS[table])
            )
        return (
            Store(self.spark, origin).read(table)
            if origin
            else conform_to_schema(self.spark.range(0), TABLE_SCHEMAS[table]).limit(0)
        )

    def read_all(self, *tables: str) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def read_near(self, table: str, df: DataFrame) -> DataFrame:
        return self.read(table, self.parts_of(table, df))

    def parts_of(self, table: str, df: DataFrame) -> PartitionIds:
        """Return the partitions that hold the imports or ids in ``df``.

        An import has the same partition id in every table partitioned by import.
        """
        return partitions.parts_of(self, table, df)

    def has_written(self, table: str) -> bool:
        return Folder(self.spark, f"{self.folder}/{table}").exists()

    def note(self, key: str) -> str | float | None:
        """Return a metadata value committed by an earlier job, such as a stream's progress."""
        return self.journal.notes().get(key)

    @contextmanager
    def commit(self, public_store: Store | None = None) -> Iterator[Transaction]:
        """Commit the block's writes atomically. ``public_store`` holds the receiving database's tables."""
        with side_by_side(self.spark) as submit:
            txn = Transaction(self, public_store or self, submit)
            yield txn
            for table in txn.staging.only_appended():
                if (
                    not txn.home(table).has_written(table)
                    and (seed_df := txn.read(table)).inputFiles()
                ):
                    txn.rewrite(table, seed_df)
        self.journal.record(txn.staging, txn.notes)


class Transaction:
    """The writes of one commit, which run concurrently. Reads see the tables as they were before the transaction."""

    def __init__(self, store: Store, public_store: Store, start: Callable) -> None:
        self.store = store
        self.public = public_store
        self._start = start
        self.staging = Staging(store.journal, public_store.folder)
        self.notes = dict(self.staging.notes_before)
        self._dealer = partitions.Partitioner(self)

    def home(self, table: str) -> Store:
        return self.public if table in RECEIVER_TABLES else self.store

    def read(self, table: str, partition_ids: PartitionIds = None) -> DataFrame:
        return self.home(table).read(table, partition_ids)

    def read_all(self, *tables: str) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def read_near(self, table: str, df: DataFrame) -> DataFrame:
        return self.home(table).read_near(table, df)

    def append(self, table: str, df: DataFrame, new: DataFrame | None = None) -> None:
        df = conform_to_schema(df, TABLE_SCHEMAS[table])
        record_arrival(self, table, df)
        self._write(table, [], lambda: self._dealer.dealt_out(table, df, [], new))

    def replace(self, table: str, df: DataFrame | None) -> None:
        """Overwrite a table with ``df``, or truncate it if ``df`` is None."""
        if df is None:
            Folder(
                self.store.spark, self.staging.add(self.home(table).folder, table, None)
            ).create()
        else:
            record_arrival(
                self, table, conform_to_schema(df, TABLE_SCHEMAS[table]), alone=True
            )
            self.rewrite(table, df)

    def upsert(
        self, table: str, df: DataFrame, scope_df: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, matching only within its own partitions, or those of ``scope_df`` if given.

        For nights, ``scope_df`` pairs each ``id`` with its target import and with any import it is moving out of.
        """
        if not df.isEmpty():
            df, partition_ids = conform_to_schema(df, TABLE_SCHEMAS[table]), self.home(
                table
            ).parts_of(table, scope_df or df)
            record_arrival(
                self, table, scope_df if scope_df and table == "nights" else df
            )
            existing_df = self.read(table, partition_ids)
            key = TABLE_SCHEMAS[table].names[0]
            if table == "nights" and not is_small(df):
                self._upsert_many(
                    table,
                    df,
                    (scope_df or df).select("id", "import_guid"),
                    partition_ids,
                )
            elif (
                table == "nights"
                and self.store.has_written(table)
                and not is_small(existing_df)
            ):
                # Unchanged nights are not repartitioned. The next maintenance run compacts these partitions.
                unchanged_df = partitions.scan(self.store, table, partition_ids).join(
                    df.hint("broadcast"), key, "left_anti"
                )
                self._write(
                    table,
                    partitions.get_partition_folders(partition_ids),
                    lambda: unchanged_df,
                )
                self._write(
                    table, [], lambda: self._dealer.dealt_out(table, df, [], df)
                )
            else:
                unchanged_df = (
                    join_by_id(existing_df, df, how="left_anti")
                    if key == "id"
                    else existing_df.join(df, key, "left_anti")
                )
                self.rewrite(table, unchanged_df.union(df), partition_ids, new=df)

    def _upsert_many(
        self, table: str, df: DataFrame, keys_df: DataFrame, partition_ids: PartitionIds
    ) -> None:
        """Upsert a large batch in one shuffle by anti-joining the replaced keys inside each partition's write task."""
        partition_ids = partition_ids if self.home(table).has_written(table) else None
        existing_df, keys_df = (
            side_df.withColumn("is_old", F.lit(True))
            for side_df in (self.read(table, partition_ids), keys_df)
        )
        combined_df = existing_df.union(df.withColumn("is_old", F.lit(False)))

        def merge() -> DataFrame:
            copartitioned_dfs = self._dealer.dealt_alike(
                table, partition_ids, df, combined_df, keys_df
            )
            return join_copartitioned(*copartitioned_dfs, ["id", "is_old"], "left_anti")

        self._write(table, partitions.get_partition_folders(partition_ids), merge)

    def update(self, table: str, changes_df: DataFrame, column: str) -> None:
        """Set ``column`` to its value in ``changes_df``, including null, for records that match on id and import.

        Changes too large to broadcast are joined inside the write tasks, which takes a single shuffle.
        """
        changes_df = changes_df.select(
            "id", "import_guid", F.struct(column).alias("changed")
        )

        def apply_update(joined_df: DataFrame) -> DataFrame:
            return joined_df.withColumn(
                column, F.nvl2("changed", f"changed.{column}", column)
            )

        if is_small(changes_df):
            self.amend(
                table,
                changes_df,
                lambda df, updates_df: apply_update(
                    df.join(updates_df.drop("import_guid"), "id", "left")
                ),
            )
            return
        partition_ids = (
            self.home(table).parts_of(table, changes_df)
            if self.home(table).has_written(table)
            else None
        )

        def merge() -> DataFrame:
            df, updates_df = self._dealer.dealt_alike(
                table,
                partition_ids,
                changes_df,
                self.read(table, partition_ids),
                changes_df,
            )
            return apply_update(
                join_copartitioned(
                    df, updates_df.select("id", "task", "changed"), ["id"], "left"
                )
            )

        self._write(table, partitions.get_partition_folders(partition_ids), merge)

    def remove(self, table: str, deletes_df: DataFrame, *join_keys: str) -> None:
        self.amend(
            table,
            deletes_df,
            lambda df, keys_df: df.join(keys_df, list(join_keys), "left_anti"),
        )

    def amend(
        self,
        table: str,
        changes_df: DataFrame,
        join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` using ``join_fn``.

        No rows are shuffled if the changes are small enough to broadcast.
        """
        store = self.home(table)
        partition_ids = store.parts_of(table, changes_df)
        if not (store.has_written(table) and fits_broadcast(changes_df)):
            self.rewrite(
                table,
                join_fn(store.read(table, partition_ids), changes_df),
                partition_ids,
                new=changes_df,
            )
        elif partition_ids != []:
            df = join_fn(
                partitions.scan(store, table, partition_ids),
                changes_df.hint("broadcast"),
            )
            self._write(
                table, partitions.get_partition_folders(partition_ids), lambda: df
            )

    def rewrite(
        self,
        table: str,
        df: DataFrame,
        partition_ids: PartitionIds = None,
        new: DataFrame | None = None,
        within: str = "",
    ) -> None:
        """Overwrite the rows that ``read`` returns for ``partition_ids``, or only those in the subfolder ``within``.

        Pass ``new`` to avoid computing ``df`` twice. It must cover every import in ``df`` that the partitions did not
        already hold.
        """
        df = conform_to_schema(df, TABLE_SCHEMAS[table])
        if not self.home(table).has_written(table):
            unchanged_df = (
                self.read(table).filter(f"({within}) IS NOT TRUE") if within else None
            )
            df, partition_ids, within = (
                df.union(unchanged_df) if unchanged_df else df,
                None,
                "",
            )
        self._write(
            table,
            partitions.get_partition_folders(partition_ids, within),
            lambda: self._dealer.dealt_out(table, df, partition_ids, new),
        )

    def _write(
        self,
        table: str,
        replaced_folders: list[str] | None,
        build_df: Callable[[], DataFrame],
    ) -> None:
        store = self.home(table)
        staging_path = self.staging.add(store.folder, table, replaced_folders)
        self._start(lambda: partitions.write(store, table, build_df(), staging_path))
