"""Incremental aggregation whose cost scales with the batch size rather than the length of the history.

Each batch is aggregated separately and appended to a table of partial sums. Once an import is idle, its partial sums
are merged into the totals table, which has one row per group. Stored totals are read and rewritten only when late
rows arrive for an import that was already merged, and then only in that import's partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.functions.dates import timestamp_ntz_literal
from refrange.operators.joins import join_salted
from refrange.operators.rollup import QUIET_PERIOD
from refrange.schemas import TABLE_SCHEMAS, conform_to_schema
from refrange.sources.partitions import PartitionIds
from refrange.sources.store import Transaction, Store
from refrange.sources.workspace import materialize


@dataclass(frozen=True)
class RunningTotals:
    """Running totals for ``table``. ``totals`` maps columns to aggregate functions; the rest are grouping keys."""

    table: str
    totals: Mapping[str, Callable[[str], Column]]

    def add(self, txn: Transaction, df: DataFrame, now: datetime) -> None:
        txn.append(
            self._partial,
            self._summed(df).withColumn("arrived_at", timestamp_ntz_literal(now)),
        )
        txn.notes[self._partial] = txn.notes.get(self._partial) or now.isoformat()

    def current(self, store: Store) -> DataFrame:
        """Return the totals as of the latest batch, including unmerged partial sums."""
        totals_df = store.read(self.table)
        if not store.note(self._partial):
            return totals_df
        return self._summed(
            totals_df.union(store.read(self._partial).drop("arrived_at"))
        )

    def fold_quiet(self, store: Store, now: datetime) -> None:
        """Merge the partial sums of imports idle for ``QUIET_PERIOD`` into the totals, at most once per period."""
        pending_since = store.note(self._partial)
        if (
            not pending_since
            or datetime.fromisoformat(pending_since) > now - QUIET_PERIOD
        ):
            return
        with store.commit() as txn:
            ready_df, pending_df = txn.read(self._partial), None
            active_df = ready_df.filter(
                F.col("arrived_at") > timestamp_ntz_literal(now - QUIET_PERIOD)
            ).select("import_guid")
            if not active_df.isEmpty():
                active_df = materialize(active_df.distinct())
                ready_df, pending_df = (
                    self._of_imports(ready_df, active_df, how)
                    for how in ("left_anti", "left_semi")
                )
            txn.replace(self._partial, pending_df)
            txn.notes[self._partial] = now.isoformat() if pending_df else None
            partition_ids = self._parts_holding(store, ready_df)
            combined_df = txn.read(self.table, partition_ids).unionByName(
                ready_df.drop("arrived_at")
            )
            txn.rewrite(
                self.table, self._summed(combined_df), partition_ids, new=ready_df
            )

    def _parts_holding(self, store: Store, df: DataFrame) -> PartitionIds:
        """Return the partitions that already hold totals for any import in ``df``."""
        if not store.has_written(self.table):
            return None
        imports_df = materialize(df.select("import_guid").distinct())
        return store.parts_of(
            self.table,
            self._of_imports(
                store.read_near(self.table, imports_df), imports_df, "left_semi"
            ),
        )

    @property
    def _partial(self) -> str:
        """The name of the partial sums table, also the metadata key for the time since which a merge is pending."""
        return f"partial_{self.table}"

    def _summed(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            *[
                name
                for name in TABLE_SCHEMAS[self.table].names
                if name not in self.totals
            ]
        )
        aggregated_df = grouped.agg(
            *[agg_fn(name).alias(name) for name, agg_fn in self.totals.items()]
        )
        return conform_to_schema(aggregated_df, TABLE_SCHEMAS[self.table])

    def _of_imports(self, df: DataFrame, imports_df: DataFrame, how: str) -> DataFrame:
        return join_salted(
            df,
            imports_df,
            ["import_guid"],
            how,
            spread_by=TABLE_SCHEMAS[self.table].names[0],
        )
