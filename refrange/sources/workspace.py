"""Intermediate results, stored under the shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from refrange.sources.filesystem import Folder

MAX_CONCURRENT_JOBS = 8

_temp_folders: ContextVar[list[Folder]] = ContextVar("short_lived")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one uses the folder in ``REFRANGE_WORK_DIR``, or else one in its SQL warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return (
        os.environ.get("REFRANGE_WORK_DIR")
        or spark.conf.get("spark.sql.warehouse.dir") + "/refrange-work"
    )


def make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def make_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{make_unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a temporary Parquet table, kept by default until the application exits.

    This truncates the lineage, lets several consumers reuse the result, and gives the planner accurate size
    statistics for choosing between a broadcast and a shuffle.
    """
    spark = rows.sparkSession
    path = make_folder_path(spark, "interim")
    rows.write.parquet(path)
    if (folders := _temp_folders.get(None)) is None:
        Folder(spark, path).remove_at_exit()
    else:
        folders.append(Folder(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> tuple[DataFrame, ...]:
    """Materialize independent DataFrames concurrently."""
    with side_by_side(dfs[0].sparkSession) as submit:
        futures = [submit(materialize, df) for df in dfs]
    return tuple(future.result() for future in futures)


@contextmanager
def short_lived_interims() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so that a stream does not accumulate them."""
    folders: list[Folder] = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(fn, *args)``, which runs independent Spark actions concurrently.

    This keeps cores busy while one action waits on straggler tasks. On exit, the block waits for all actions and
    raises the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:

        def submit(fn: Callable, *args: object) -> Future:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(fn), *args
                )
            )
            return futures[-1]

        yield submit
        # An action may submit others, so the list can grow during iteration.
        for future in futures:
            future.result()
