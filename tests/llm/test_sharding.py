"""Sharding produces balanced, sorted shards with contiguous slots in a single shuffle."""

import random
import re
import zlib
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from refrange.llm.queries import shard_assignments
from refrange.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import get_executed_plan, values


def get_shard_sizes(sharded_df):
    slots_by_shard = defaultdict(list)
    sizes = defaultdict(int)
    for shard, slot, size in values(sharded_df, "shard", "slot", "size"):
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return sizes


def test_shard_sizes_are_balanced_when_most_rows_are_duplicates(spark):
    rng = random.Random(1)
    texts = [
        *["é" * 50] * 3000,
        *(f"{i}" + "x" * rng.randrange(200) for i in range(3000)),
    ]
    sharded_df = assign_shards(documents(spark, texts), 7)
    sizes = get_shard_sizes(sharded_df)
    mean_size = sum(len(text.encode()) + 8 for text in texts) / 7
    assert sorted(sizes) == list(range(7))
    assert all(
        abs(size - mean_size) <= 2 * 0.002 * mean_size for size in sizes.values()
    )
    plan = get_executed_plan(sharded_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)
    assert values(sharded_df) == values(
        assign_shards(documents(spark, texts).repartition(5), 7)
    )


def test_shards_match_naive_sort_and_split_between_duplicate_groups(spark):
    rng = random.Random(2)
    texts = [
        text
        for group in range(60)
        for text in [f"text {group}" * rng.randint(1, 3)] * rng.randint(1, 40)
    ]
    sharded_df = assign_shards(documents(spark, texts), 5, tolerance=0)
    rows = values(
        sharded_df.withColumn("hash", F.xxhash64("text")), "hash", "size", "shard"
    )
    groups = [list(group) for _, group in groupby(rows, key=lambda row: row[0])]
    offsets = [0, *accumulate(sum(size for _, size, _ in group) for group in groups)]
    bounds = [
        min(offsets, key=lambda offset: abs(offset - offsets[-1] * shard // 5))
        for shard in range(1, 5)
    ]
    assert [{row[2] for row in group} for group in groups] == [
        {bisect_right(bounds, offset)} for offset in offsets[:-1]
    ]


def test_report_includes_sizes_and_checksums_and_colocates_duplicates(
    spark, typical_dir
):
    source = pq.read_table(f"{typical_dir}/documents.parquet").to_pydict()
    texts = sorted(
        (doc_id, (text or "").encode())
        for doc_id, text in zip(source["doc_id"], source["text"])
    )
    rows = values(
        shard_assignments(spark, typical_dir), "doc_id", "size", "text_crc32", "shard"
    )
    assert [row[:3] for row in rows] == [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts
    ]
    assert len({row[1:] for row in rows}) == len({text for _, text in texts})


def test_shards_follow_custom_order_with_skewed_sort_key(spark, tmp_path):
    docs_df = spark.range(600).selectExpr("id AS doc_id", "'same size' AS text")
    sort_key = F.expr(
        "if(doc_id = 0, NULL, if(doc_id < 590, doc_id - 300, shiftleft(1L, int(doc_id) - 537)))"
    )
    write_shards(assign_shards(docs_df, 6, order=sort_key), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "doc_id", "shard", "slot") == [
        (doc_id, *divmod(doc_id, 100)) for doc_id in range(600)
    ]


@pytest.mark.parametrize("shards", [1, 24])
def test_assigns_slots_to_all_edge_case_and_duplicate_rows_in_small_input(
    spark, shards
):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    total_bytes = sum(len((text or "").encode()) + 8 for text in EDGE_CASE_TEXTS)
    assert (
        sum(get_shard_sizes(assign_shards(docs_df.union(docs_df), shards)).values())
        == 2 * total_bytes
    )
