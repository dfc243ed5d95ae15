"""Two small tracking tables that let jobs find pending work without scanning the full history.

Any transaction that adds passes or nights also updates these tables.

- ``import_status`` lists the imports whose passes are unprocessed or still arriving. Maintenance removes completed
  imports, so a run that finds nothing ready reads no other table.
- ``changed_imports`` is a sequence-numbered change feed of the imports whose nights were added, edited or rebuilt. Each
  reader tracks its own offset.
"""

from __future__ import annotations

from datetime import datetime
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.operators import rollup

if TYPE_CHECKING:
    from refrange.sources.store import Transaction, Store

_CHANGE_COUNTER_KEY = "night_changes"


def record_arrival(
    txn: Transaction, table: str, df: DataFrame, alone: bool = False
) -> None:
    """Update the tracking tables for a write of ``df`` to ``table``. Set ``alone`` if it overwrites the table."""
    if table == "nights":
        record_changes(txn, df)
    elif table == "passes" and txn.store.has_written("import_status") and not alone:
        txn.append("import_status", rollup.compute_pass_stats(df))
    elif table == "passes":
        txn.replace(
            "import_status",
            rollup.compute_pass_stats(df if alone else df.union(txn.read("passes"))),
        )


def read_import_status(store: Store) -> DataFrame:
    """Read ``import_status``, or compute it by scanning ``passes`` if no job has written it yet."""
    if store.has_written("import_status"):
        return store.read("import_status")
    return rollup.compute_pass_stats(store.read("passes"))


def find_open_imports(store: Store, as_of: datetime) -> DataFrame:
    """Return one row per import that may need maintenance, with its ``settled`` flag and ``ready`` pass count."""
    return rollup.with_readiness(
        rollup.merge_pass_stats(read_import_status(store)), as_of
    )


def record_changes(txn: Transaction, imports: DataFrame) -> None:
    sequence_number = txn.notes[_CHANGE_COUNTER_KEY] = (
        txn.notes.get(_CHANGE_COUNTER_KEY, 0) + 1
    )
    txn.append(
        "changed_imports",
        imports.select(
            "import_guid", F.lit(sequence_number).alias("number")
        ).distinct(),
    )


def read_changed_nights(txn: Transaction, reader: str) -> DataFrame:
    """Return a superset of the nights changed since ``advance_reader_offsets`` was last called for this reader.

    A reader with no stored offset gets all nights.
    """
    if not has_reader_offset(txn, reader):
        return txn.read("nights")
    if is_caught_up(txn.store, reader):
        return txn.read("nights").limit(0)
    return txn.read_near("nights", read_changed_imports(txn, reader))


def read_changed_imports(txn: Transaction, reader: str) -> DataFrame:
    unread_changes = txn.read("changed_imports").filter(
        F.col("number") > txn.notes[f"seen by {reader}"]
    )
    return unread_changes.select("import_guid").distinct()


def has_reader_offset(txn: Transaction, reader: str) -> bool:
    return f"seen by {reader}" in txn.notes


def is_caught_up(store: Store, reader: str) -> bool:
    metadata = store.journal.notes()
    return metadata.get(f"seen by {reader}") == metadata.get(_CHANGE_COUNTER_KEY, 0)


def advance_reader_offsets(txn: Transaction, *readers: str) -> None:
    txn.notes |= {
        f"seen by {reader}": txn.notes.get(_CHANGE_COUNTER_KEY, 0) for reader in readers
    }
