"""Test product quantization against a naive reference implementation that uses Python integers."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refrange.llm import vector_codes
from refrange.llm.queries import compressed_vectors
from refrange.llm.vector_codes import (
    Codebooks,
    DictionaryEncodedBlock,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    read_codebooks,
    write_codebooks,
)
from tests.support import values

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def nearest(subvector, codebook):
    """Return the squared distance and index of the nearest centroid, breaking ties by lowest index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), i)
        for i, centroid in enumerate(codebook)
    )


def compute_report_naive(rows, num_subspaces=8, num_centroids=16, iterations=6):
    """Compute the expected report for (vec_id, vector, label) rows, sorted by ID."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: row[:2])
    width = math.ceil(max(len(row[1]) for row in valid_rows) / num_subspaces)
    quantized = [
        [math.floor(4096 * x) for x in vector] + [0] * num_subspaces * width
        for _, vector, _ in valid_rows
    ]
    matches, components = [], []
    for start in range(0, num_subspaces * width, width):
        subvectors = [vector[start : start + width] for vector in quantized]
        codebook = subvectors[:num_centroids]
        for _ in range(iterations):
            assignments = [nearest(subvector, codebook)[1] for subvector in subvectors]
            for cluster in set(assignments):
                members = [
                    subvector
                    for subvector, assigned in zip(subvectors, assignments)
                    if assigned == cluster
                ]
                codebook[cluster] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        matches.append([nearest(subvector, codebook) for subvector in subvectors])
        components += [str(value) for centroid in codebook for value in centroid]
    encoded = [
        (bytes(index for _, index in pairs).hex(), sum(error for error, _ in pairs))
        for pairs in zip(*matches)
    ]
    error_by_label = Counter()
    for (_, _, label), (_, error) in zip(valid_rows, encoded):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    return sorted(
        (id, *result, error_by_label[label], digest)
        for (id, _, label), result in zip(valid_rows, encoded)
    )


def stored(folder, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    pq.write_table(table, folder / "embeddings.parquet")
    return str(folder)


def read_embedding_rows(folder):
    return list(
        zip(
            *pq.read_table(f"{folder}/embeddings.parquet", columns=SCHEMA.names)
            .to_pydict()
            .values()
        )
    )


def test_report_matches_naive_implementation(spark, typical_dir):
    assert values(compressed_vectors(spark, typical_dir)) == compute_report_naive(
        read_embedding_rows(typical_dir)
    )


def test_drops_invalid_vectors_pads_short_ones_and_breaks_ties_by_lowest_index(
    spark, tmp_path
):
    rng = random.Random(1)
    coarse = [
        [rng.choice([-1e-9, 0.0, 2 / 4096, -3 / 4096]) for _ in range(16)]
        for _ in range(60)
    ]
    invalid = [None, [None] * 16, [math.nan] * 16, [1.0, math.inf], [-math.inf] * 99]
    vectors = [*invalid, *[coarse[0]] * 5, *coarse, [], [0.5] * 3, [1000.0] * 17]
    rows = [(id, vector, rng.choice([None, 1, 2])) for id, vector in enumerate(vectors)]
    folder = stored(tmp_path, [*reversed(rows), rows[12], (13, coarse[-1], None)])
    assert values(compressed_vectors(spark, folder)) == compute_report_naive(
        read_embedding_rows(folder)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]], ids=["empty", "nothing usable"])
def test_report_is_empty_without_valid_vectors(spark, tmp_path, rows):
    assert values(compressed_vectors(spark, stored(tmp_path, rows))) == []


def test_small_input_uses_vectors_as_centroids_and_preserves_other_columns(spark):
    rows = [(None, [0.5, -0.25]), (1, [1.0, 2.0]), (2, [1e30, 0.0])]
    extra_cols = {
        name: F.lit("mine") for name in ("key", "vector", "a.b", "CODE", "error")
    }
    df = (
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        .coalesce(2)
        .withColumns(extra_cols)
    )
    codebooks = fit_codebooks(df, parts=2, iterations=1)
    encoded_df = encode_vectors(df, codebooks)
    assert encoded_df.columns == [
        "vec_id",
        "embedding",
        "key",
        "vector",
        "a.b",
        "code",
        "error",
    ]
    assert values(
        decode_vectors(encoded_df, codebooks),
        "vec_id",
        "key",
        "code",
        "error",
        "decoded",
    ) == [
        (None, "mine", b"\2\2", 0, [0.5, -0.25]),
        (1, "mine", b"\0\0", 0, [1.0, 2.0]),
        (2, "mine", b"\1\1", 0, [2.0**50, 0.0]),
    ]
    outliers_df = encode_vectors(
        df.withColumn("embedding", F.array(F.lit(-1e30), F.lit(0), F.lit(9))), codebooks
    )
    null_codes_df = outliers_df.withColumn("code", F.lit(None).cast("binary"))
    assert (
        values(decode_vectors(null_codes_df, codebooks), "error", "decoded")
        == [(None, None)] * 3
    )


@pytest.mark.parametrize("entries", [0, 2, 256])
def test_codebooks_round_trip_and_decode_only_valid_codes(spark, tmp_path, entries):
    original = Codebooks(np.arange(2 * entries).reshape(2, entries, 1), scale=2)
    write_codebooks(spark, original, str(tmp_path / "new"))
    codebooks = read_codebooks(spark, str(tmp_path / "new"))
    assert (codebooks.sha256(), codebooks.entries.shape, codebooks.scale) == (
        original.sha256(),
        (2, entries, 1),
        2,
    )

    codes = [None, b"", b"\0", b"\0\0\0", b"\0\1", b"\1\xff", b"\xff\0"]
    valid_codes = [
        code for code in codes if code and len(code) == 2 and max(code) < entries
    ]
    expected = {code: [code[0] / 2, (entries + code[1]) / 2] for code in valid_codes}
    encoded_df = spark.createDataFrame(pa.table({"code": codes})).coalesce(1)
    assert values(decode_vectors(encoded_df, codebooks)) == [
        (code, expected.get(code)) for code in codes
    ]


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([2, 2**31, 2**62]))
def test_block_distances_and_sums_are_exact_at_any_magnitude(data, max_abs):
    vectors = st.lists(
        st.lists(st.integers(-max_abs, max_abs), min_size=3, max_size=3),
        min_size=1,
        max_size=9,
    )
    centroids = data.draw(vectors)
    points = data.draw(vectors)
    codebooks = Codebooks(np.array([centroids]))
    block = DictionaryEncodedBlock.of(np.array(points))
    (assignments,), errors = codebooks.nearest(
        DictionaryEncodedBlock.from_row(**block.as_row().to_pylist()[0])
    )
    assert list(zip(errors, assignments)) == [
        nearest(point, centroids) for point in points
    ]
    totals, counts = codebooks.tally(block).reshape(2, -1, 3).sum(axis=1).tolist()
    assert (totals, counts) == (
        [sum(column) for column in zip(*points)],
        [len(points)] * 3,
    )


def test_blocks_are_filled_across_batches(monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 4)
    vectors = pa.array([[float(i)] for i in range(11)])
    blocks = list(
        vector_codes._iter_blocks(
            [vectors[:1], vectors[1:10], vectors[10:]], width=1, scale=1
        )
    )
    assert [block.dictionaries[0].tolist() for block in blocks] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9, 10],
    ]
