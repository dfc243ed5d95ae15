"""Product quantisation in exact integer arithmetic, compressing vectors to one byte per subvector.

After quantising to integers, a dimension has far fewer distinct values than a block has vectors, so each dimension of
a block is dictionary-encoded. Squared differences are computed once per dictionary value and centroid, and a vector's
distances are then just sums of table lookups.

Training encodes the blocks once. In each iteration a task emits one partial sum per centroid and dimension, regardless
of its input size. Integer sums are order-independent, so results are deterministic across partitionings and retries.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.llm.frames import column, prepare_workers, with_batch_results
from refrange.llm.texts import lengths_to_bounds, utf8_buffers
from refrange.sources.workspace import materialize

SCALE = 4096
# These limits keep dictionary indices within 16 bits and a block's integers within 16 MB.
BLOCK_ROWS, BLOCK_COMPONENTS = 1 << 15, 1 << 21
MAX_INTEGER = 1 << 62

_BLOCK_SCHEMA = "dictionaries array<binary>, places binary"
_CODEBOOKS_SCHEMA = pa.schema(
    {
        "scale": pa.int64(),
        "shape": pa.list_(pa.int64()),
        "components": pa.list_(pa.int64()),
    }
)
_LONG_LIMIT = 1 << 63


class DictionaryEncodedBlock(NamedTuple):
    """Integer vectors, dictionary-encoded per dimension. ``places`` holds the indices, shaped (dimension, vector)."""

    dictionaries: list[np.ndarray]
    places: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> DictionaryEncodedBlock:
        dictionaries, indices = zip(
            *(np.unique(values, return_inverse=True) for values in vectors.T)
        )
        return cls(list(dictionaries), np.array(indices, np.uint16))

    @classmethod
    def from_row(
        cls, dictionaries: list[bytes], places: bytes
    ) -> DictionaryEncodedBlock:
        values = [np.frombuffer(dictionary, "<i8") for dictionary in dictionaries]
        return cls(values, np.frombuffer(places, "<u2").reshape(len(values), -1))

    def as_row(self) -> pa.RecordBatch:
        dictionaries = [values.astype("<i8").tobytes() for values in self.dictionaries]
        return pa.record_batch(
            {
                "dictionaries": [dictionaries],
                "places": [self.places.astype("<u2").tobytes()],
            }
        )

    def magnitude(self) -> int:
        return max(int(np.abs(values).max()) for values in self.dictionaries)


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subvector. ``entries[part, entry]`` is an integer centroid in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int = SCALE

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Return the digest of all centroid components, as comma-separated decimals in row-major order."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def nearest(self, block: DictionaryEncodedBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid per (part, vector), lowest index on ties, and each vector's squared error."""
        max_diff = block.magnitude() + int(np.abs(self.entries).max())
        dtype = _integer_type(self.width * max_diff**2)
        assignments = []
        errors = np.zeros(block.places.shape[1], dtype)
        for part, codebook in enumerate(self.entries.astype(dtype)):
            distances = np.zeros((len(errors), len(codebook)), dtype)
            for dimension, components in enumerate(
                codebook.T, part * codebook.shape[1]
            ):
                lookup_table = (
                    block.dictionaries[dimension].astype(dtype)[:, None] - components
                ) ** 2
                distances += lookup_table.take(block.places[dimension], axis=0)
            assignments.append(distances.argmin(axis=1))
            errors += distances[np.arange(len(errors)), assignments[-1]]
        return np.array(assignments), errors

    def tally(self, block: DictionaryEncodedBlock) -> np.ndarray:
        """Return the sum and count of the block's values assigned to each centroid component."""
        parts, num_centroids, part_width = self.entries.shape
        stats = np.zeros(
            (2, parts, num_centroids, part_width),
            _integer_type(BLOCK_ROWS * block.magnitude()),
        )
        for part, assignments in enumerate(self.nearest(block)[0]):
            stats[1, part] = np.bincount(assignments, minlength=num_centroids)[:, None]
            for position, dimension in enumerate(
                range(part * part_width, (part + 1) * part_width)
            ):
                values = block.dictionaries[dimension].astype(stats.dtype)
                np.add.at(
                    stats[0, part, :, position],
                    assignments,
                    values[block.places[dimension]],
                )
        return stats.astype(object).reshape(2, -1)


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    num_centroids: int = 16,
    iterations: int = 6,
    scale: int = SCALE,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Fit a codebook for each of ``parts`` equal, contiguous subvectors, running Lloyd's algorithm on all vectors.

    Each component x is quantised to floor(``scale`` * x), clipped to +/-2^62. Vectors that are null or contain a null
    or non-finite component are excluded. The rest are zero-padded to a multiple of ``parts`` that fits the longest.
    Centroids are initialised from the vectors with the smallest keys, with nulls last and ties broken by vector value.
    With fewer vectors than ``num_centroids``, there is one centroid per vector, possibly none. Each iteration sets a
    centroid to the floored mean of its cluster; empty clusters keep their centroid. Rows are not deduplicated.
    """
    if parts < 1 or not 1 <= num_centroids <= 256:
        raise ValueError("There must be at least one part, and from 1 to 256 entries.")
    prepare_workers(vectors.sparkSession)
    valid_df = vectors.filter(_is_finite(vector)).select(
        column(key).alias("key"), column(vector).alias("vector")
    )
    part_width = math.ceil(
        (valid_df.agg(F.max(F.size("vector"))).first()[0] or 1) / parts
    )
    seed_rows = valid_df.orderBy(F.asc_nulls_last("key"), "vector").take(num_centroids)
    seeds = _quantise_vectors(
        pa.array([row.vector for row in seed_rows], pa.list_(pa.float64())),
        parts * part_width,
        scale,
    )
    codebooks = Codebooks(
        seeds.reshape(len(seed_rows), parts, part_width).swapaxes(0, 1), scale
    )
    if seed_rows and iterations:
        blocks = _materialize_blocks(valid_df.select("vector"), codebooks.width, scale)
        for _ in range(iterations):
            codebooks = _update_centroids(codebooks, blocks)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding"
) -> DataFrame:
    """Add ``code`` (a one-byte nearest-centroid index per subvector) and ``error`` (the squared distance).

    Ties go to the lowest index. Rows that training would exclude are dropped, and empty codebooks drop every row.
    Vectors are zero-padded or truncated to the codebooks' width. ``error`` is null if it overflows a 64-bit integer.
    """

    def encode(batch: pa.Array) -> dict[str, object]:
        results = [
            codebooks.nearest(block)
            for block in _iter_blocks([batch], codebooks.width, codebooks.scale)
        ]
        codes = np.concatenate([assignments.T for assignments, _ in results]).astype(
            np.uint8
        )
        errors = np.concatenate([errors for _, errors in results])
        in_range = errors < _LONG_LIMIT
        packed = pa.Array.from_buffers(
            pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes.tobytes())]
        )
        return {
            "code": packed,
            "error": pa.array(
                np.where(in_range, errors, 0).astype(np.int64), mask=~in_range
            ),
        }

    valid_df = vectors.filter(_is_finite(vector) & F.lit(codebooks.entries.size > 0))
    return with_batch_results(
        valid_df, [column(vector)], encode, "code binary, error long"
    )


def decode_vectors(
    encoded_df: DataFrame, codebooks: Codebooks, code: str = "code"
) -> DataFrame:
    """Add ``decoded``, the vector reconstructed from each code's centroids, in the original units.

    The result is null if the code is null, has the wrong length, or contains an out-of-range centroid index.
    """
    parts, num_centroids, _ = codebooks.entries.shape

    def decode(codes: pa.Array) -> dict[str, object]:
        data, offsets = utf8_buffers(codes.fill_null(b"").cast(pa.large_binary()))
        valid = np.diff(offsets) == parts
        assignments = data[offsets[:-1][valid, None] + np.arange(parts)].astype(
            np.int64
        )
        in_range = (assignments < num_centroids).all(axis=1)
        valid[np.flatnonzero(valid)] = in_range
        components = (
            codebooks.entries[np.arange(parts), assignments[in_range]].ravel()
            / codebooks.scale
        )
        bounds = lengths_to_bounds(valid * codebooks.width).astype(np.int32)
        return {
            "decoded": pa.ListArray.from_arrays(
                bounds, components, mask=pa.array(~valid)
            )
        }

    return with_batch_results(
        encoded_df, [column(code)], decode, "decoded array<double>"
    )


def write_codebooks(spark: SparkSession, codebooks: Codebooks, folder: str) -> None:
    """Write the codebooks to a new folder as one Parquet row, so later jobs can encode and decode with them."""
    centroids = codebooks.entries
    table = pa.table(
        [[codebooks.scale], [centroids.shape], [centroids.ravel()]],
        schema=_CODEBOOKS_SCHEMA,
    )
    spark.createDataFrame(table).write.parquet(folder)


def read_codebooks(spark: SparkSession, folder: str) -> Codebooks:
    scale, shape, components = (
        spark.read.parquet(folder).select(*_CODEBOOKS_SCHEMA.names).first()
    )
    return Codebooks(np.array(components, np.int64).reshape(shape), scale)


def _is_finite(vector: str) -> Column:
    # arrays_overlap returns null if nothing matches and the array contains a null, so those rows are filtered out too.
    non_finite = F.array(
        *(F.lit(value).cast("float") for value in (math.nan, math.inf, -math.inf))
    )
    return ~F.arrays_overlap(column(vector), non_finite)


def _integer_type(max_value: int) -> type:
    return np.int64 if max_value < _LONG_LIMIT else object


def _quantise_vectors(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Quantise each vector to a row of ``width`` integers, zero-padding or truncating as needed."""
    lengths = vectors.value_lengths().to_numpy()
    limit = MAX_INTEGER / scale
    values = np.floor(
        vectors.flatten().to_numpy().astype(np.float64).clip(-limit, limit) * scale
    ).astype(np.int64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    padded = np.zeros((len(lengths), width), np.int64)
    mask = np.arange(width) < lengths[:, None]
    padded[mask] = values[
        (lengths_to_bounds(lengths)[:-1, None] + np.arange(width))[mask]
    ]
    return padded


def _iter_blocks(
    batches: Iterable[pa.Array], width: int, scale: int
) -> Iterator[DictionaryEncodedBlock]:
    """Rebatch vectors into full blocks to amortise the cost of the lookup tables."""
    block_size = min(max(BLOCK_COMPONENTS // width, 1), BLOCK_ROWS)
    buffer, remaining = [], block_size
    for batch in batches:
        while len(batch):
            buffer.append(_quantise_vectors(batch[:remaining], width, scale))
            batch = batch[remaining:]
            remaining = remaining - len(buffer[-1])
            if not remaining:
                yield DictionaryEncodedBlock.of(np.concatenate(buffer))
                buffer, remaining = [], block_size
    if buffer:
        yield DictionaryEncodedBlock.of(np.concatenate(buffer))


def _materialize_blocks(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            block.as_row()
            for block in _iter_blocks((batch[0] for batch in batches), width, scale)
        )

    return materialize(vectors.mapInArrow(encode_partition, _BLOCK_SCHEMA))


def _update_centroids(codebooks: Codebooks, blocks: DataFrame) -> Codebooks:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = (
            codebooks.tally(DictionaryEncodedBlock.from_row(**row))
            for batch in batches
            for row in batch.to_pylist()
        )
        totals, counts = sum(stats, np.zeros((2, codebooks.entries.size), object))
        non_empty = np.flatnonzero(counts)
        totals = pa.array(totals[non_empty].tolist(), pa.decimal128(38, 0))
        counts = counts[non_empty].astype(np.int64)
        yield pa.record_batch(
            {"component": non_empty, "total": totals, "members": counts}
        )

    partial_sums = blocks.mapInArrow(
        aggregate_partition, "component long, total decimal(38, 0), members long"
    )
    centroids = codebooks.entries.flatten()
    for component, total, count in (
        partial_sums.groupBy("component").sum("total", "members").collect()
    ):
        centroids[component] = int(total) // count
    return Codebooks(centroids.reshape(codebooks.entries.shape), codebooks.scale)
