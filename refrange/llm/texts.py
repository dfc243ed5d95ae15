"""Vectorised text processing within a task, using flat byte and word arrays with per-text offsets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Intermediate arrays use about 30 times the chunk size in memory.
CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 8192

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def build_byte_classes(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first matching pattern, or to 0 (word separator) if none matches."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_SPACE = build_byte_classes(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]")
WORDS_AND_MARKS = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]", rb"[^\x20\x09-\x0d]")


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. A text over the limit gets its own slice."""
    texts = texts.cast(pa.large_string())
    _, bounds = utf8_buffers(texts)
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1 - start
        )
        n_rows = min(max(rows_within_limit, 1), CHUNK_ROWS)
        yield texts.slice(start, n_rows)
        start += n_rows


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and string offsets of a ``large_string`` array that has no nulls."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def reduce_runs(
    values: np.ndarray, bounds: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each run of ``values`` with ``ufunc`` (sum by default). Empty runs reduce to 0."""
    non_empty = bounds[1:] > bounds[:-1]
    reduced = ufunc.reduceat(values, bounds[:-1][non_empty])
    results = np.zeros(len(non_empty), reduced.dtype)
    results[non_empty] = reduced
    return results


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and the dictionary index of each input value."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit permutation in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """A batch of texts split into words: maximal runs of bytes in the same non-zero class (see ``build_byte_classes``).

    ``starts`` and ``ends`` are each word's byte offsets in ``data``. ``bounds`` delimits the words of each text.
    """

    def __init__(self, texts: pa.Array, byte_classes: bytes) -> None:
        self.data, self.text_bounds = utf8_buffers(texts)
        class_ids = np.frombuffer(self.data.tobytes().translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.text_bounds] = True
        self._cuts = np.flatnonzero(is_boundary)
        self._word_runs = np.flatnonzero(class_ids[self._cuts[:-1]] != 0)
        self.starts, self.ends = (
            self._cuts[self._word_runs],
            self._cuts[self._word_runs + 1],
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return bounds_to_run_ids(self.bounds)

    @cached_property
    def spellings(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words and the dictionary index of each word."""
        runs = pa.LargeStringArray.from_buffers(
            len(self._cuts) - 1, pa.py_buffer(self._cuts), pa.py_buffer(self.data)
        )
        return dictionary_encode(runs.take(self._word_runs))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across processes."""
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash byte ranges of ``data`` in 8-byte blocks."""
        lengths = ends - starts
        hashes = splitmix64(
            self._eight_bytes[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        long_spans = np.flatnonzero(lengths > 8)
        bounds = lengths_to_bounds((lengths[long_spans] - 1) // 8)
        run_ids = bounds_to_run_ids(bounds)
        offsets = 8 * (np.arange(len(run_ids)) - bounds[run_ids] + 1)
        spans = long_spans[run_ids]
        blocks = (
            self._eight_bytes[starts[spans] + offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[spans] - offsets, 8)]
        )
        hashes[long_spans] += reduce_runs(
            splitmix64(splitmix64(blocks) + offsets.view(np.uint64)), bounds
        )
        return hashes + lengths.view(np.uint64)

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each ``width``-word shingle. A shorter, non-empty text yields one shingle."""
    hashes = np.concatenate([words.hashes(), np.zeros(width, np.uint64)])
    remaining_words = words.bounds[1:][words.owners] - np.arange(len(words))
    shingles = np.zeros(len(words), np.uint64)
    for offset in range(width):
        shingles = splitmix64(
            shingles + hashes[offset : offset + len(words)] * (remaining_words > offset)
        )
    is_valid = remaining_words >= np.minimum(np.diff(words.bounds), width)[words.owners]
    return words.owners[is_valid], shingles[is_valid]
