"""Batch jobs, grouped by purpose.

A job that takes ``(spark, data_dir)`` treats the store in that folder as read-only. Table changes are applied
to a copy of the store at ``store_folder``, and output files are written to ``output_folder``.
Both default to a new folder under ``spark.checkpoint.dir``. A function that takes a ``Store`` works in place.

A ``.sql`` file next to a job defines the same result in plain SQL, and the tests compare the job against it.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from refrange.operators.numbering import get_max_id
from refrange.sources.arrivals import read_import_status
from refrange.sources.store import Transaction, Store

HIGHEST_NIGHT_ID = "highest_night_id"


def run_time(as_of: datetime | None = None) -> datetime:
    """Return ``as_of``, falling back to ``REFRANGE_AS_OF`` (used to replay a past run), then the current UTC time."""
    if as_of:
        return as_of
    if env_as_of := os.environ.get("REFRANGE_AS_OF"):
        return datetime.fromisoformat(env_as_of)
    return datetime.now(timezone.utc).replace(tzinfo=None)


def read_nights_since_watermark(store: Store) -> DataFrame:
    """Read a superset of the nights added since maintenance last recorded the id high watermark.

    All nights added since then belong to pending imports.
    """
    if store.note(HIGHEST_NIGHT_ID) is None:
        return store.read("nights")
    return store.read_near("nights", store.read("pending_imports"))


def last_night_id(store: Store, status: DataFrame | None = None) -> int:
    """Return the highest stored, queued or referenced night id. Supply ``status`` to avoid re-aggregating passes."""
    id_dfs = read_nights_since_watermark(store).select("id"), store.read(
        "new_nights"
    ).select("id")
    referenced_ids = (status or read_import_status(store)).select("last_night_id")
    return get_max_id(
        *id_dfs, referenced_ids, at_least=store.note(HIGHEST_NIGHT_ID) or 0
    )


def get_high_watermark(txn: Transaction, watermark_key: str, *ids: DataFrame) -> int:
    """Update and return the id high watermark. Each scan starts from the previous watermark, skipping older files."""
    txn.notes[watermark_key] = get_max_id(
        *ids, at_least=txn.notes.get(watermark_key, 0)
    )
    return txn.notes[watermark_key]
