"""Streaming scoring of manually entered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refrange.operators.candidates import score_candidates
from refrange.sources.store import Transaction, Store
from refrange.streaming.runner import Source, start


def start_candidate_scores(source: Source, store: Store) -> StreamingQuery:
    """Score each micro-batch against the current ``nights`` table and append the results to ``candidate_scores``."""

    def score_batch(txn: Transaction, candidates: DataFrame) -> None:
        txn.append(
            "candidate_scores", score_candidates(candidates, store.read("nights"))
        )

    return start(
        "candidate_scores",
        source.read(store.spark, "candidates"),
        source,
        store,
        score_batch,
    )


def stream_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the candidates as a stream and return their scores."""
    store = Store.copy_of(spark, data_dir)
    start_candidate_scores(
        Source.replaying(store.read("candidates")), store
    ).awaitTermination()
    return store.read("candidate_scores")
