"""File stream sources and exactly-once micro-batch writes to a store."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refrange.operators.joins import get_shuffle_partitions
from refrange.plans.maintenance.layout import MOST_SMALL_FILES, merge_crowded
from refrange.schemas import TABLE_SCHEMAS, conform_to_schema
from refrange.sources.csv_files import reader_options
from refrange.sources.filesystem import Folder
from refrange.sources.store import Transaction, Store
from refrange.sources.workspace import make_folder_path, short_lived_interims

REPLAY_BATCHES = 3
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Source:
    """An input directory and the settings of the streaming query that reads it."""

    folder: str
    files_per_batch: int = 1000
    # Trigger interval, such as "1 minute". If unset, the query processes the available files and stops.
    poll_every: str | None = None
    # Overrides the session's shuffle partition count, which is sized for full tables.
    partitions: int | None = None
    # "parquet", or "csv" with a header row of column names.
    file_format: str = "parquet"
    # Each batch adds files, so a partition is compacted once its small file count exceeds this threshold.
    most_small_files: int = MOST_SMALL_FILES

    @classmethod
    def replaying(cls, df: DataFrame, num_batches: int = REPLAY_BATCHES) -> Source:
        """Create a source that replays ``df`` unchanged in roughly ``num_batches`` micro-batches."""
        spark = df.sparkSession
        folder = make_folder_path(df.sparkSession, "arrivals")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(folder)
        Folder(spark, folder).remove_at_exit()
        num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
        partitions = min(
            max(num_files, spark.sparkContext.defaultParallelism),
            get_shuffle_partitions(df),
        )
        return cls(
            folder,
            files_per_batch=max(round(num_files / num_batches), 1),
            partitions=partitions,
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the input files as a streaming DataFrame with the declared schema of ``table``."""
        reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        options = reader_options() if self.file_format == "csv" else {}
        return reader.format(self.file_format).options(**options).load(str(self.folder))


def start(
    name: str,
    stream_df: DataFrame,
    source: Source,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], object],
    after_batch: Callable[[], object] | None = None,
    when_idle: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` and then ``after_batch`` for each micro-batch.

    Writes are idempotent because the batch ID is committed in the same transaction as the data. If the query stops
    between that commit and its checkpoint, Spark replays the batch and the write is skipped. A polling query
    calls ``when_idle`` on every trigger with no new data.
    """

    def commit_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if store.note(f"{name}_batch") == batch_id:
            return
        with store.commit() as txn:
            process_batch(txn, batch_df)
            txn.notes[f"{name}_batch"] = batch_id
        for table, folders in txn.staging.filled.items():
            merge_crowded(store, table, folders, source.most_small_files)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_interims():
            if when_idle and source.poll_every and batch_df.isEmpty():
                when_idle()
                return
            commit_batch_once(batch_df, batch_id)
            if after_batch:
                after_batch()

    if when_idle:
        # Spark only runs a batch when a source has new offsets. This heartbeat always advances but adds no rows.
        heartbeat = (
            store.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        stream_df = stream_df.union(
            conform_to_schema(heartbeat.filter("value < 0").select(), stream_df.schema)
        )
    trigger = (
        {"processingTime": source.poll_every}
        if source.poll_every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.folder}/_checkpoints/{name}"
    )
    with _QUERY_START_LOCK, _override_shuffle_partitions(
        store.spark, source.partitions
    ):
        return writer.trigger(**trigger).foreachBatch(handle_batch).start()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count, which a query copies from the session at startup."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, partitions or original_value)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)
