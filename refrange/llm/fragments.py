"""Range-partition documents' shingle sets by hash, and find the shingles that occur in multiple documents.

A *fragment* is a range of hash values, and a *segment* is one document's shingles within one fragment. The segments a
task sends to a fragment are shuffled as one packed row, as are the filtered segments sent back to a block of documents.
Rows use a byte-plane layout: the first byte of every value, then the second, and so on. This lets shuffle compression
remove the bytes the values have in common, and the savings grow as fragments get narrower and segments get shorter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.llm.frames import prepare_workers, with_text_results
from refrange.llm.texts import (
    NON_SPACE,
    Words,
    lengths_to_bounds,
    iter_chunks,
    reduce_runs,
    run_bounds,
    splitmix64,
    shingle_hashes,
)
from refrange.operators.joins import get_shuffle_partitions

HASH_BITS = 56
PARITY_WORDS = 4
# A task holds one fragment at a time, and needs about ten bytes of memory per byte of source text.
TEXT_BYTES_PER_FRAGMENT = 20 << 20
# No shingle outside the million most frequent can account for a millionth of the corpus.
MAX_HOT_SHINGLES = 1_000_000

_HOT_SAMPLE_OCCURRENCES = 16
_MAX_FREQUENCY_GRADE = 127
_PACKED_SCHEMA = "target int, segments binary, hashes binary"
# Summing ``size`` over a document's segments gives the size of its full shingle set.
_SEGMENT_DTYPE = np.dtype([("doc", "<i8"), ("shingles", "<i4"), ("size", "<i4")])


def find_shared_shingles(
    texts: DataFrame, shingle_size: int, hot_threshold: int
) -> DataFrame:
    """Return the shingle set ``size`` and the ``shared`` shingles of each ``doc`` whose ``text`` contains words.

    ``shared`` is sorted from rare to common, because the bits above each shingle's hash hold a document frequency
    grade. Each shared shingle flips one bit of ``parity``, so the Hamming distance between two parities is a lower
    bound on the number of differing shingles. Hot shingles, which occur in about ``hot_threshold`` documents or more,
    are salted across all fragments to avoid skew.
    """
    prepare_workers(texts.sparkSession)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_partitions = get_shuffle_partitions(texts)
    num_fragments = num_partitions * math.ceil(
        text_bytes / TEXT_BYTES_PER_FRAGMENT / num_partitions
    )
    hot_hashes = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(texts, shingle_size, hot_threshold)
    )

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc"].to_numpy()
            for chunk in iter_chunks(batch["text"]):
                yield _split_into_segments(
                    doc_ids[: len(chunk)],
                    *_build_shingle_sets(chunk, shingle_size),
                    num_fragments,
                    hot_hashes.value,
                )
                doc_ids = doc_ids[len(chunk) :]

    def filter_shared(fragment: pa.Table) -> pa.Table:
        return pa.table(
            _find_shared_in_fragment(
                *_unpack_segments(fragment), num_fragments, hot_hashes.value
            )
        )

    def merge_block(block: pa.Table) -> pa.Table:
        return _merge_segments(*_unpack_segments(block))

    by_fragment = (
        texts.mapInArrow(split_batches, _PACKED_SCHEMA)
        .repartitionById(num_partitions, "target")
        .groupBy("target")
    )
    by_block = (
        by_fragment.applyInArrow(filter_shared, _PACKED_SCHEMA)
        .repartitionById(num_partitions, "target")
        .groupBy("target")
    )
    return by_block.applyInArrow(
        merge_block, "doc long, size long, shared array<long>, parity array<long>"
    )


def _find_hot_shingles(
    texts: DataFrame, shingle_size: int, hot_threshold: int
) -> np.ndarray:
    """Estimate the hot shingles from a sample. Sampling affects only load balancing, never correctness."""

    def compute_shingles(chunk: pa.Array) -> dict[str, pa.Array]:
        text_idx, hashes = _build_shingle_sets(chunk, shingle_size)
        return {
            "shingles": pa.ListArray.from_arrays(
                np.searchsorted(text_idx, np.arange(len(chunk) + 1)), hashes
            )
        }

    sampled = texts.filter(
        F.pmod(F.xxhash64("doc"), max(hot_threshold // _HOT_SAMPLE_OCCURRENCES, 1)) == 0
    )
    shingles = with_text_results(
        sampled, "text", compute_shingles, "shingles array<long>"
    ).select(F.explode("shingles"))
    frequent = (
        shingles.groupBy("col")
        .count()
        .filter(F.col("count") >= _HOT_SAMPLE_OCCURRENCES)
    )
    return np.array(
        [row.col for row in frequent.orderBy(F.desc("count")).take(MAX_HOT_SHINGLES)],
        np.int64,
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, shingle hash) pairs as two parallel arrays."""
    text_idx, hashes = shingle_hashes(
        Words(pc.ascii_lower(texts), NON_SPACE), shingle_size
    )
    hashes = (hashes >> (64 - HASH_BITS)).view(np.int64)
    for start, end in pairwise(run_bounds(text_idx).tolist()):
        hashes[start:end].sort()
    unique_idx = run_bounds(text_idx, hashes)[:-1]
    return text_idx[unique_idx], hashes[unique_idx]


def _split_into_segments(
    doc_ids: np.ndarray,
    text_idx: np.ndarray,
    hashes: np.ndarray,
    num_fragments: int,
    hot_hashes: np.ndarray,
) -> pa.RecordBatch:
    doc_ids = doc_ids[text_idx]
    fragment_ids = hashes // -(-(1 << HASH_BITS) // num_fragments)
    hot_idx = np.flatnonzero(_is_in(hashes, hot_hashes))
    fragment_ids[hot_idx] = (
        splitmix64((hashes[hot_idx] + doc_ids[hot_idx]).view(np.uint64)) % num_fragments
    )
    order = np.argsort(
        fragment_ids.astype(np.min_scalar_type(num_fragments)), kind="stable"
    )
    bounds = run_bounds(fragment_ids[order], text_idx[order])
    starts = order[bounds[:-1]]
    doc_bounds = run_bounds(text_idx)
    # Store a document's set size with its first shingle, so its other segments can be dropped once they are empty.
    sizes = np.zeros(len(hashes), np.int32)
    sizes[doc_bounds[:-1]] = np.diff(doc_bounds)
    return _pack_segments(
        fragment_ids[starts],
        _build_segments(doc_ids[starts], np.diff(bounds), sizes[starts]),
        hashes[order],
    )


def _find_shared_in_fragment(
    segments: np.ndarray, hashes: np.ndarray, num_blocks: int, hot_hashes: np.ndarray
) -> pa.RecordBatch:
    """Grade shingles by document frequency, drop those unique to one document, and pack the segments by block."""
    order = np.argsort(hashes)
    occurrences = np.diff(run_bounds(hashes[order]))
    order = order[
        np.repeat(occurrences > 1, occurrences) | _is_in(hashes, hot_hashes)[order]
    ]
    doc_ids = np.repeat(segments["doc"], segments["shingles"])[order]
    hashes = hashes[order]

    order = np.argsort(doc_ids, kind="stable")
    bounds = run_bounds(doc_ids[order], hashes[order])
    doc_ids = doc_ids[order[bounds[:-1]]]
    hashes = hashes[order[bounds[:-1]]]
    # Rows with the same key may contribute the same shingle, so subtract the duplicates from the set size.
    overcount = np.diff(bounds) - 1
    sized = segments[segments["size"] > 0]
    size_segments = [
        _build_segments(sized["doc"], 0, sized["size"]),
        _build_segments(doc_ids[overcount > 0], 0, -overcount[overcount > 0]),
    ]

    _, inverse, doc_freqs = np.unique(hashes, return_inverse=True, return_counts=True)
    grades = np.minimum(np.ceil(4 * np.log2(doc_freqs)), _MAX_FREQUENCY_GRADE).astype(
        np.int64
    )[inverse]
    grades[_is_in(hashes, hot_hashes)] = _MAX_FREQUENCY_GRADE
    doc_ids = doc_ids[grades > 0]
    graded_hashes = (grades << HASH_BITS | hashes)[grades > 0]
    bounds = run_bounds(doc_ids)
    segments = np.concatenate(
        [_build_segments(doc_ids[bounds[:-1]], np.diff(bounds), 0), *size_segments]
    )
    block_ids = splitmix64(segments["doc"].astype(np.uint64)) % num_blocks
    order, hash_order = (
        np.argsort(ids, kind="stable")
        for ids in (block_ids, np.repeat(block_ids, segments["shingles"]))
    )
    return _pack_segments(block_ids[order], segments[order], graded_hashes[hash_order])


def _merge_segments(segments: np.ndarray, graded_hashes: np.ndarray) -> pa.Table:
    graded_hashes = graded_hashes[
        np.lexsort((graded_hashes, np.repeat(segments["doc"], segments["shingles"])))
    ]
    segments = segments[np.argsort(segments["doc"])]
    bounds = run_bounds(segments["doc"])
    set_bounds = lengths_to_bounds(segments["shingles"])[bounds]
    word_idx = (graded_hashes >> 6) % PARITY_WORDS
    masks = 1 << (graded_hashes & 63)
    parity = np.column_stack(
        [
            reduce_runs(masks * (word_idx == i), set_bounds, np.bitwise_xor)
            for i in range(PARITY_WORDS)
        ]
    )
    return pa.table(
        {
            "doc": segments["doc"][bounds[:-1]],
            "size": reduce_runs(segments["size"], bounds),
            "shared": pa.ListArray.from_arrays(set_bounds, graded_hashes),
            "parity": pa.ListArray.from_arrays(
                np.arange(len(set_bounds)) * PARITY_WORDS, parity.ravel()
            ),
        }
    )


def _build_segments(
    doc_ids: np.ndarray, shingle_counts: np.ndarray | int, sizes: np.ndarray | int
) -> np.ndarray:
    segments = np.empty(len(doc_ids), _SEGMENT_DTYPE)
    segments["doc"], segments["shingles"], segments["size"] = (
        doc_ids,
        shingle_counts,
        sizes,
    )
    return segments


def _pack_segments(
    targets: np.ndarray, segments: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    """Pack each run of consecutive segments with the same target into one row."""
    row_bounds = run_bounds(targets)
    return pa.record_batch(
        {
            "target": targets[row_bounds[:-1]].astype(np.int32),
            "segments": _to_byte_planes(segments, row_bounds),
            "hashes": _to_byte_planes(
                hashes, lengths_to_bounds(segments["shingles"])[row_bounds]
            ),
        }
    )


def _unpack_segments(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _from_byte_planes(table["segments"], _SEGMENT_DTYPE), _from_byte_planes(
        table["hashes"], np.dtype(np.int64)
    )


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(hashes, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _to_byte_planes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return pa.array(
        [planes[:, start:end].tobytes() for start, end in pairwise(bounds.tolist())],
        pa.binary(),
    )


def _from_byte_planes(rows: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    values = [
        np.frombuffer(row, np.uint8).reshape(dtype.itemsize, -1).T
        for row in rows.to_pylist()
    ]
    return np.ascontiguousarray(np.concatenate(values)).ravel().view(dtype)
