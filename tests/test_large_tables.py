"""Test driver load and shuffle behaviour for tables that are too large to broadcast."""

import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from refrange.catalogue import discover_jobs
from refrange.operators.numbering import with_new_ids, with_secondary_ids
from refrange.operators.rollup import link_passes, night_key, roll_up, with_night
from refrange.operators.taxonomy import populate_stubs
from refrange.plain_sql import load_job_queries
from tests.builders import (
    PUBLIC_ATTRIBUTES,
    RUN_TIME,
    night,
    public_occurrence,
    public_sample,
    single_pass,
)
from tests.support import QueryRecording, settings, values

NUM_RECORDS = 4000
# Files with NUM_RECORDS rows exceed this threshold, but Spark's size estimate for the ID column alone does not.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "20k"}


def generate_nights(start=0, **overrides):
    return [
        night(id, **{"import_guid": f"import {id // 100}", **overrides})
        for id in range(start, start + NUM_RECORDS)
    ]


def test_rows_written_per_task_are_bounded_regardless_of_compression(spark, make_store):
    template_df = (
        make_store(passes=[single_pass(1)]).read("passes").drop("id", "import_guid")
    )
    passes_df = spark.range(450_000).selectExpr(
        "id", "if(id < 300000, NULL, string(id DIV 1000)) AS import_guid"
    )
    store, rows_per_task = make_store(), Counter()
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ), store.commit() as txn:
        txn.replace("passes", passes_df.crossJoin(template_df))
    for file in Path(store.folder, "passes").rglob("*.parquet"):
        rows_per_task[file.name.split("-")[1]] += pq.ParquetFile(file).metadata.num_rows
    assert (
        sum(rows_per_task.values()) == 450_000
        and max(rows_per_task.values()) <= 200_000
    )


def test_secondary_ids_are_independent_of_table_size_and_unique_for_duplicates(spark):
    df = spark.range(NUM_RECORDS).selectExpr(
        "nullif(id % 3000, 7) AS id", "string(id % 10) AS import_guid"
    )
    expected = values(with_new_ids(df, df.columns, 50, "second", lanes=16))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert (
            values(with_secondary_ids(df, df.columns, 50, "second", lanes=16))
            == expected
        )


def test_integrity_check_does_not_broadcast_night_ids(spark, make_store):
    passes = [single_pass(id, night_id=id + 1) for id in range(NUM_RECORDS)]
    store = make_store(nights=[*generate_nights(), night(5)], passes=passes)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), QueryRecording(
        spark
    ) as recording:
        violations = values(discover_jobs()["check_integrity"](spark, store.folder))
    assert violations == [
        ("nights", 5, "id", 5),
        ("passes", NUM_RECORDS - 1, "night_id", NUM_RECORDS),
    ]
    assert recording.broadcast() == []


def test_link_passes_keeps_each_detector_night_in_one_partition(spark, make_store):
    rows = [
        single_pass(id, 10 + id % 5, detector_identity=str(id // 50))
        for id in range(NUM_RECORDS)
    ]
    passes_df = with_night(*make_store(passes=rows).read_all("passes", "taxa"))
    nights_df = roll_up(passes_df).select(
        night_key().alias("night_key"), F.col("first_pass_id").alias("id")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        linked = (
            link_passes(passes_df, nights_df, F.col("id") >= 50)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    expected = [
        (id, id // 50 * 50 + id % 5 if id >= 50 else None, id >= 50)
        for id in range(NUM_RECORDS)
    ]
    assert sorted((row.id, row.night_id, row.processed) for row in linked) == expected
    assert (
        len({(row.detector_identity, row.task) for row in linked}) == NUM_RECORDS // 50
    )


def test_populate_stubs_keeps_adjacent_night_ids_in_one_partition(spark, make_store):
    nights_df = make_store(nights=generate_nights()).read("nights")
    stubs_df = spark.range(NUM_RECORDS).selectExpr(
        "id", "id AS source_id", "false AS autogenerated"
    )
    with settings(
        spark, {**LOW_BROADCAST_THRESHOLD_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        populated_df = populate_stubs(stubs_df, nights_df, RUN_TIME)
        assert values(populated_df, *nights_df.columns) == values(nights_df)
        assert (
            len(
                set(
                    values(
                        populated_df.selectExpr(
                            "id DIV 1024 AS block", "spark_partition_id() AS task"
                        )
                    )
                )
            )
            == 4
        )
