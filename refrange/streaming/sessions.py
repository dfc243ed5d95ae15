"""Sessionize uploads to signal when an import has finished loading.

A session is a sequence of an import's rows with no gap of more than five minutes between arrivals. Spark's session
windows require a watermark, which drops late data. Session state is kept in two tables instead, so a late row
extends or merges the sessions it belongs to, and their completion records are corrected.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refrange.functions.dates import timestamp_ntz_literal
from refrange.functions.keys import fingerprint
from refrange.operators.joins import join_null_safe
from refrange.operators.rollup import QUIET_PERIOD
from refrange.plans import run_time
from refrange.sources.store import Transaction, Store
from refrange.sources.workspace import materialize
from refrange.streaming.runner import Source, start

_LATEST_ARRIVAL_KEY = "upload_sessions_latest_arrival"


def start_upload_sessions(
    source: Source, store: Store, clock: Callable[[], datetime] = run_time
) -> StreamingQuery:
    """Start a query that maintains one row in ``finished_sessions`` per finished session.

    While files are arriving, only a later event time (not ahead of ``clock``) closes a session, because its remaining
    rows may still be in the backlog. When a polling query is idle, sessions time out based on ``clock`` alone.
    """

    def process_batch(txn: Transaction, passes: DataFrame) -> None:
        _merge_batch(txn, passes, clock())

    def close_sessions() -> None:
        close_idle_sessions(store, clock())

    return start(
        "upload_sessions",
        source.read(store.spark, "passes"),
        source,
        store,
        process_batch,
        when_idle=close_sessions,
    )


def close_idle_sessions(store: Store, as_of: datetime) -> None:
    """Close sessions that have timed out by ``as_of``, without waiting for a later row to advance event time."""
    is_expired = F.col("settled_on") <= timestamp_ntz_literal(as_of)
    with store.commit() as txn:
        open_sessions = txn.read("open_sessions")
        if not open_sessions.filter(is_expired).isEmpty():
            txn.append("finished_sessions", open_sessions.filter(is_expired))
            txn.replace("open_sessions", open_sessions.filter(~is_expired))


def all_sessions(store: Store) -> DataFrame:
    finished_sessions, open_sessions = store.read_all(
        "finished_sessions", "open_sessions"
    )
    return finished_sessions.union(open_sessions).drop("session_key")


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored passes' arrivals as a stream and return all sessions, both finished and open."""
    store = Store.copy_of(spark, data_dir)
    source = Source.replaying(store.read("passes").select("import_guid", "created_on"))
    start_upload_sessions(source, store).awaitTermination()
    return all_sessions(store)


def _merge_batch(txn: Transaction, passes: DataFrame, now: datetime) -> None:
    finished_sessions = txn.read_near("finished_sessions", passes)
    spans = materialize(
        _sessionize_spans(passes, txn.read("open_sessions"), finished_sessions)
    )
    latest_arrival = (
        spans.filter(F.col("ended_on") <= timestamp_ntz_literal(now))
        .agg(F.max("ended_on"))
        .first()[0]
        or datetime.min
    )
    latest_arrival = max(
        latest_arrival,
        datetime.fromisoformat(
            txn.store.note(_LATEST_ARRIVAL_KEY) or latest_arrival.isoformat()
        ),
    )
    sessions = _aggregate_spans(spans, "import_guid", "session").withColumns(
        {
            "session_key": fingerprint("import_guid", "started_on"),
            "settled_on": F.col("ended_on") + QUIET_PERIOD,
        }
    )
    is_expired = F.col("settled_on") < timestamp_ntz_literal(latest_arrival)
    txn.replace("open_sessions", sessions.filter(~is_expired))
    txn.append("finished_sessions", sessions.filter(is_expired))
    if not (reopened := spans.filter("signalled")).isEmpty():
        txn.remove("finished_sessions", reopened, "session_key")
    txn.notes[_LATEST_ARRIVAL_KEY] = latest_arrival.isoformat()


def _sessionize_spans(
    passes: DataFrame, open_sessions: DataFrame, finished_sessions: DataFrame
) -> DataFrame:
    """Assign a ``session`` number to spans from the batch, the open sessions and any affected finished sessions.

    Rows in the same five-minute tumbling window always share a session, so the batch is pre-aggregated to one span
    per window. However large an import is, the window functions see at most one new row per five minutes.
    """
    time_bucket = F.window("created_on", f"{QUIET_PERIOD.seconds} seconds").alias(
        "slot"
    )
    arrivals = passes.select("import_guid", time_bucket, "created_on")
    arrivals = arrivals.selectExpr(
        "*", "created_on AS started_on", "created_on AS ended_on", "1 AS pass_rows"
    )
    batch_spans = _aggregate_spans(arrivals, "import_guid", "slot").drop("slot")
    finished_spans = join_null_safe(
        finished_sessions,
        batch_spans.select("import_guid"),
        ["import_guid"],
        "left_semi",
    )
    spans = batch_spans.unionByName(open_sessions, allowMissingColumns=True).withColumn(
        "signalled", F.lit(False)
    )
    spans = spans.unionByName(finished_spans.withColumn("signalled", F.lit(True)))

    import_window = Window.partitionBy("import_guid").orderBy("started_on")
    max_previous_end = F.max("ended_on").over(
        import_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "follows_gap", F.col("started_on") > max_previous_end + QUIET_PERIOD
        )
        .withColumn("session", F.count_if("follows_gap").over(import_window))
        .withColumn(
            "untouched",
            F.bool_and("signalled").over(Window.partitionBy("import_guid", "session")),
        )
        .filter("NOT untouched")
    )


def _aggregate_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    return spans.groupBy(*group_cols).agg(
        F.min("started_on").alias("started_on"),
        F.max("ended_on").alias("ended_on"),
        F.sum("pass_rows").alias("pass_rows"),
    )
