"""Count text units (code points, words or lines) and find their byte offsets using cached content-defined chunks.

A rolling hash picks chunk boundaries from the content rather than at fixed intervals, so duplicate passages produce
the same chunks at any position. Each chunk is summarised once, as the number of units that start inside it plus its
first and last bytes, which determine whether a unit starts at a chunk boundary. Prefix sums over the summaries give
each text's length and the chunk in which a given unit starts, so only that chunk is rescanned.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from refrange.llm.texts import (
    NON_SPACE,
    lengths_to_bounds,
    bounds_to_run_ids,
    reduce_runs,
    splitmix64,
    utf8_buffers,
)

# Rolling hash window in bytes. Also the minimum chunk size, except at the end of a text or of an oversized run.
WINDOW = 16
AVERAGE_CHUNK, LONGEST_CHUNK = 256, 2048
MAX_CACHE_BYTES = 16 << 20

# Whether a unit starts at a byte, given the previous byte. The first byte of a text always starts a unit.
UnitBoundaryRule = Callable[[np.ndarray, np.ndarray], np.ndarray]

_IS_WORD_BYTE = np.frombuffer(NON_SPACE, np.uint8).astype(bool)
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# Python's memory overhead per dict entry, excluding the chunk itself.
_ENTRY_BYTES = 120

# A word includes its trailing whitespace, and a line includes its line feed.
UNITS: dict[str, UnitBoundaryRule] = {
    "code_point": lambda prev_byte, byte: byte & 0xC0 != 0x80,
    "word": lambda prev_byte, byte: _IS_WORD_BYTE[byte] & ~_IS_WORD_BYTE[prev_byte],
    "line": lambda prev_byte, byte: prev_byte == ord("\n"),
}


def find_chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return each chunk's start offset, followed by the final end offset. Each text is chunked independently."""
    # Gear hash: hash = 2 * previous hash + table[byte]. Doubling the window computes all positions in four steps.
    hashes = _GEAR_TABLE.take(data)
    for step in (1 << power for power in range(WINDOW.bit_length() - 1)):
        hashes[step:] += hashes[:-step] << step
    cut_points = np.flatnonzero(hashes < (1 << WINDOW) // AVERAGE_CHUNK) + 1
    cut_points = cut_points[
        cut_points - text_bounds[np.searchsorted(text_bounds, cut_points) - 1] >= WINDOW
    ]
    bounds = np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= WINDOW], text_bounds
    )
    piece_bounds = lengths_to_bounds(-(-np.diff(bounds) // LONGEST_CHUNK))
    run_ids = bounds_to_run_ids(piece_bounds)
    return np.append(
        bounds[run_ids]
        + (np.arange(len(run_ids)) - piece_bounds[run_ids]) * LONGEST_CHUNK,
        len(data),
    )


class ChunkCache:
    """Cache of recently used chunk summaries, keyed by full content so hash collisions cannot cause false hits.

    When the current generation exceeds half of ``most_bytes``, the cache rotates and evicts the chunks not used since
    the previous rotation.
    """

    def __init__(self, unit: str, most_bytes: int = MAX_CACHE_BYTES) -> None:
        self.starts_unit = UNITS[unit]
        self.summarised = 0
        self._most_bytes = most_bytes
        self._recent_bytes = 0
        self._recent: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}

    def summaries(
        self, chunks: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's count of units starting after its first byte, its first byte and its last byte."""
        if self._recent_bytes > self._most_bytes // 2:
            self._older, self._recent, self._recent_bytes = self._recent, {}, 0
        new_entries = {
            chunk: self._older.get(chunk)
            for chunk in chunks
            if chunk not in self._recent
        }
        misses = [chunk for chunk, summary in new_entries.items() if summary is None]
        self._recent |= new_entries
        self._recent.update(zip(misses, self._summarise(misses)))
        self._recent_bytes += sum(map(len, new_entries)) + _ENTRY_BYTES * len(
            new_entries
        )
        packed = np.fromiter(map(self._recent.get, chunks), np.int64, len(chunks))
        return packed >> 16, packed >> 8 & 0xFF, packed & 0xFF

    def _summarise(self, chunks: list[bytes]) -> list[int]:
        self.summarised += len(chunks)
        data = np.frombuffer(b"".join(chunks), np.uint8)
        bounds = lengths_to_bounds(np.fromiter(map(len, chunks), np.int64))
        unit_starts = self.starts_unit(np.roll(data, 1), data)
        unit_starts[bounds[:-1]] = False
        first_bytes = data[bounds[:-1]].astype(np.int64)
        last_bytes = data[bounds[1:] - 1]
        return (
            reduce_runs(unit_starts, bounds) << 16 | first_bytes << 8 | last_bytes
        ).tolist()


class ChunkedTexts:
    """A batch of chunked texts. ``lengths`` holds each text's unit count, summed from its chunk summaries."""

    def __init__(self, texts: pa.Array, cache: ChunkCache) -> None:
        self._data, self._text_bounds = utf8_buffers(texts)
        self._starts_unit = cache.starts_unit
        self._bounds = find_chunk_bounds(self._data, self._text_bounds)
        content = self._data.tobytes()
        counts, first_bytes, last_bytes = cache.summaries(
            [content[start:end] for start, end in pairwise(self._bounds.tolist())]
        )
        first_chunks = np.searchsorted(self._bounds, self._text_bounds)
        self._at_seam = cache.starts_unit(np.roll(last_bytes, 1), first_bytes)
        self._at_seam[first_chunks[first_chunks < len(first_bytes)]] = True
        self._before_chunk = lengths_to_bounds(counts + self._at_seam)
        self._before_text = self._before_chunk[first_chunks]
        self.lengths = np.diff(self._before_text)

    def byte_offsets(self, unit_offsets: np.ndarray) -> np.ndarray:
        """Convert one unit offset per text to a byte offset, capped at the end of the text."""
        offsets = np.diff(self._text_bounds)
        in_range = np.flatnonzero(unit_offsets < self.lengths)
        target_units = self._before_text[in_range] + unit_offsets[in_range]
        chunk_idx = np.searchsorted(self._before_chunk, target_units, "right") - 1
        bounds = lengths_to_bounds(
            self._bounds[chunk_idx + 1] - self._bounds[chunk_idx]
        )
        positions = np.arange(bounds[-1]) + np.repeat(
            self._bounds[chunk_idx] - bounds[:-1], np.diff(bounds)
        )
        unit_starts = self._starts_unit(
            self._data[positions - 1], self._data[positions]
        )
        unit_starts[bounds[:-1]] = self._at_seam[chunk_idx]
        unit_starts = np.flatnonzero(unit_starts)
        target_idx = unit_starts[
            np.searchsorted(unit_starts, bounds[:-1])
            + target_units
            - self._before_chunk[chunk_idx]
        ]
        offsets[in_range] = positions[target_idx] - self._text_bounds[in_range]
        return offsets
