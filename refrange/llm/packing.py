"""Pack tokenised documents into as few training sequences as possible, splitting only those longer than a sequence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrange.llm.frames import (
    column,
    columns_except,
    unwrap_rows,
    with_text_results,
    wrap_rows,
)
from refrange.llm.packing_plan import PlacementRun, plan_packing
from refrange.llm.texts import lengths_to_bounds, bounds_to_run_ids
from refrange.llm.vocabularies import load_vocabulary
from refrange.operators.joins import get_shuffle_partitions
from refrange.sources.workspace import materialize

CAPACITY = 4096


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = CAPACITY,
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns one row per piece, with all document columns except the text, plus ``piece`` (zero-based index), ``start``
    (token offset in the document), ``length`` and ``token_ids`` (little-endian uint32 values). A null or empty
    text produces a single piece containing only ``eos_id``.
    """
    if not tokenizer_path.endswith(".json"):
        raise ValueError("Packing needs a .json file of the tokenizers library.")

    def split_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids, bounds = load_vocabulary(tokenizer_path).encode_texts(texts)
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
        bounds = bounds + np.arange(len(bounds))
        piece_bounds = lengths_to_bounds(-(-np.diff(bounds) // capacity))
        doc_index = bounds_to_run_ids(piece_bounds)
        piece_index = np.arange(len(doc_index)) - piece_bounds[doc_index]
        offsets = np.append(bounds[doc_index] + piece_index * capacity, len(ids))
        buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
        token_ids = pa.Array.from_buffers(
            pa.large_binary(), len(piece_index), buffers
        ).cast(pa.binary())
        fields = {
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": np.diff(offsets),
        }
        pieces = pa.record_batch({**fields, "token_ids": token_ids}).to_struct_array()
        return {
            "pieces": pa.ListArray.from_arrays(piece_bounds.astype(np.int32), pieces)
        }

    schema = (
        "pieces array<struct<piece int, start long, length long, token_ids binary>>"
    )
    passthrough_cols = columns_except(
        documents, {text.lower(), "piece", "start", "length", "token_ids"}
    )
    texts = documents.select(
        F.struct(*map(column, passthrough_cols)).alias("row"),
        column(text).alias("text"),
    )
    return with_text_results(texts, "text", split_batch, schema).select(
        "row.*", F.inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    large_threshold: float = 1 / 3,
    num_groups: int = 512,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Duplicate rows are placed separately.
    Pieces longer than ``large_threshold * capacity`` are rounded up to at most ``num_groups`` sizes; see
    ``packing_plan``. The table is packed globally, but only the length histogram is collected to the driver.
    """
    # Row IDs distinguish duplicate rows. Materialize them so they stay stable across task retries.
    with_ids = materialize(
        wrap_rows(
            pieces,
            length=F.col("length").cast("long"),
            serial=F.monotonically_increasing_id(),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(with_ids.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}."
        )
    plan = np.array(
        plan_packing(counts, capacity, large_threshold, num_groups), np.int64
    ).reshape(-1, len(PlacementRun._fields))
    runs = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=PlacementRun._fields)
    )
    assigned = (
        _rank_within_length(with_ids)
        .join(F.broadcast(runs), "length")
        .withColumn("turn", F.col("rank") - F.col("first_rank"))
        .filter("turn >= 0 AND turn < pieces")
    )
    return unwrap_rows(
        assigned,
        sequence_id=F.expr("first_sequence + turn DIV copies"),
        offset=F.expr("offset + turn % copies * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, concatenated ``token_ids`` and piece start ``offsets``."""
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.withColumns(
        {"token_ids": token_ids, "offsets": F.col("pieces.offset")}
    ).drop("pieces")


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length, salting the window with ``lane`` to avoid skew."""
    salted = pieces.withColumn(
        "lane", F.pmod(F.xxhash64("serial"), get_shuffle_partitions(pieces))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("serial")) - 1
    )
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("before") + rank_in_bucket
    )
