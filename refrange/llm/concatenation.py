"""Sequence packing: concatenate all documents into one token stream and split it into fixed-length sequences.

A document's global offset is a prefix sum, computed in two passes. The first tokenises the documents and records each
one's offset within its partition. The per-partition totals then give each partition's start offset. The second pass
adds the two offsets and splits the documents. Tokens are never shuffled, and the driver collects only one total per
partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.llm.frames import (
    column,
    columns_except,
    prepare_workers,
    text_column,
    with_batch_results,
)
from refrange.llm.texts import (
    lengths_to_bounds,
    iter_chunks,
    bounds_to_run_ids,
    utf8_buffers,
)
from refrange.llm.vocabularies import load_vocabulary
from refrange.sources.workspace import materialize

CAPACITY = 4096
# The offset table for this many partitions is about 50 MB.
MAX_BROADCAST_PARTITIONS = 2_000_000

_PIECE_FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = f"pieces array<struct<{', '.join(f'{name} long' for name in _PIECE_FIELDS)}, token_ids binary>>"


def concatenate_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = CAPACITY,
    text: str = "text",
) -> DataFrame:
    """Tokenise the documents, append ``eos_id`` to each, and pack them in row order into fixed-length sequences.

    Returns one row per piece (the part of a document within one sequence), with the document's columns except its
    text, plus ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (both contiguous from 0) and ``token_ids`` (little-endian uint32). These replace existing columns of the
    same name. Only the last sequence can be shorter than ``capacity``.

    A null or empty text produces only ``eos_id``. Duplicate rows are packed separately, and empty input returns no rows.
    """
    if (
        capacity < 1
        or not 0 <= eos_id < 1 << 31
        or not tokenizer_path.endswith(".json")
    ):
        raise ValueError(
            "Packing needs a positive capacity, a 31-bit end id and a tokenizer's .json file."
        )
    passthrough_cols = columns_except(
        documents, {text.lower(), *_PIECE_FIELDS, "token_ids"}
    )
    aliases = [f"carried_{index}" for index in range(len(passthrough_cols))]
    texts = documents.select(*map(column, passthrough_cols), text_column(text)).toDF(
        *aliases, "text"
    )
    # Materialize the first pass so that losing an executor cannot change the token order.
    tokenised = materialize(_tokenise_texts(texts, tokenizer_path, eos_id))

    def split_batch(packed_ids: pa.Array, doc_offsets: pa.Array) -> dict[str, pa.Array]:
        data, bounds = utf8_buffers(packed_ids.cast(pa.large_binary()))
        ids = np.frombuffer(data, _token_id_dtype(tokenizer_path, eos_id))
        return {
            "pieces": _split_at_sequence_bounds(
                ids, bounds // ids.itemsize, doc_offsets.to_numpy(), capacity
            )
        }

    global_offset = (F.col("partition_start") + F.col("before")).alias("place")
    with_offsets = tokenised.join(
        _compute_partition_offsets(tokenised), "partition"
    ).select(*aliases, "ids", global_offset)
    pieces = with_batch_results(
        with_offsets, [F.col("ids"), F.col("place")], split_batch, _PIECES_SCHEMA
    )
    return pieces.select(*aliases, F.inline("pieces")).toDF(
        *passthrough_cols, *_PIECE_FIELDS, "token_ids"
    )


def assemble_windows(
    pieces: DataFrame, pad_id: int, capacity: int = CAPACITY, key: str = "doc_id"
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with its unpadded ``length``, ``token_ids`` and ``boundaries``.

    ``boundaries`` lists each piece's ``offset``, ``length``, ``start`` and ``key`` in order, so a trainer can mask
    cross-document attention. A short sequence is padded with ``pad_id`` unless its length is a power of two.
    """
    boundary = F.struct("offset", "length", "start", column(key).alias("key")).alias(
        "boundary"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", boundary, "token_ids"))
    )
    length = F.col("length")
    pad_length = (
        F.when(F.bit_count(length) > 1, capacity - length).otherwise(0).cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .withColumns(
            {
                "token_ids": F.concat(token_ids, padding),
                "boundaries": F.col("pieces.boundary"),
            }
        )
        .drop("pieces")
    )


def _tokenise_texts(texts: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Replace each text with its token ``ids``, token count, ``partition`` and offset in that partition (``before``)."""
    prepare_workers(texts.sparkSession)

    @F.arrow_udf("ids binary, doc_tokens long, partition long, before long")
    def tokenise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
            ids, bounds = load_vocabulary(tokenizer_path).encode_texts(chunk)
            ids = np.insert(ids, bounds[1:], eos_id).astype(
                _token_id_dtype(tokenizer_path, eos_id)
            )
            bounds = bounds + np.arange(len(bounds))
            fields = [
                _to_binary_array(ids, bounds),
                np.diff(bounds),
                np.full(len(chunk), partition_id),
                offset + bounds[:-1],
            ]
            yield pa.StructArray.from_arrays(
                fields, names=["ids", "doc_tokens", "partition", "before"]
            )
            offset += len(ids)

    return texts.withColumn("text", tokenise.asNondeterministic()("text")).select(
        *texts.columns[:-1], "text.*"
    )


def _compute_partition_offsets(tokenised: DataFrame) -> DataFrame:
    totals = (
        tokenised.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("partition")
    )
    offsets = lengths_to_bounds(totals["tokens"].to_numpy())[:-1]
    offset_table = pa.table(
        {"partition": totals["partition"], "partition_start": offsets}
    )
    join_hint = (
        "broadcast" if len(offset_table) <= MAX_BROADCAST_PARTITIONS else "merge"
    )
    return tokenised.sparkSession.createDataFrame(offset_table).hint(join_hint)


def _split_at_sequence_bounds(
    ids: np.ndarray, bounds: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.Array:
    """Split documents into per-sequence pieces, given their ``bounds`` in ``ids`` and their global ``doc_offsets``."""
    doc_sizes = np.diff(bounds)
    piece_bounds = lengths_to_bounds(
        (doc_offsets + doc_sizes - 1) // capacity - doc_offsets // capacity + 1
    )
    doc_idx = bounds_to_run_ids(piece_bounds)
    doc_offset = doc_offsets[doc_idx]
    doc_size = doc_sizes[doc_idx]
    seq_id = doc_offset // capacity + np.arange(len(doc_idx)) - piece_bounds[doc_idx]
    start = np.maximum(doc_offset, seq_id * capacity)
    end = np.minimum(doc_offset + doc_size, (seq_id + 1) * capacity)
    token_ids = _to_binary_array(
        ids.astype("<u4"), np.append(bounds[doc_idx] + start - doc_offset, len(ids))
    )
    fields = [
        start - doc_offset,
        end - start,
        doc_size,
        seq_id,
        start % capacity,
        token_ids,
    ]
    pieces = pa.StructArray.from_arrays(fields, names=[*_PIECE_FIELDS, "token_ids"])
    return pa.ListArray.from_arrays(piece_bounds.astype(np.int32), pieces)


def _token_id_dtype(tokenizer_path: str, eos_id: int) -> np.dtype:
    """Return the dtype for storing token IDs between passes: uint16 if every ID fits, otherwise uint32."""
    return np.dtype(
        "<u2"
        if max(len(load_vocabulary(tokenizer_path).is_byte) - 1, eos_id) < 1 << 16
        else "<u4"
    )


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
